"""Budget allocation: keep candidate lines until an order's budget is spent.

Candidates of an order are taken in sequence. One whose cost (quantity x
price) is below the remaining budget is kept; one that equals it is kept and
ends the order; the first one that exceeds it ends the order with its price
set to remaining / quantity, rounded to cents half-to-even (so an order can
end a cent off and a price can be 0.00).

Candidates are drawn in rounds, since it isn't known before how many an order
needs. Only orders with budget left take part in a round, which draws twice as
many for each as the one before. So few candidates are drawn in vain, and the
number of rounds grows with the logarithm of the longest order.

A round deals its orders to tasks by the number of candidates to come, so that a task
sorts about as many of them however many orders there are.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, tasks_for

FIRST_DRAW = 2


def allocate_in_rounds(budgets: DataFrame, draw: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Lines that spend each order's budget. ``budgets`` has ``order_id`` and ``budget``.

    ``draw`` adds ``quantity`` and ``price`` to numbered candidates (``order_id``, ``seq`` from
    1), always the same for the same number. Returns ``order_id``, ``seq``, ``quantity``, ``price``.
    """
    open_orders, first, width, rounds = materialize(budgets.select("order_id", "budget")), 1, FIRST_DRAW, []
    while True:
        numbers = F.explode(F.sequence(F.lit(first), F.lit(first + width - 1))).alias("seq")
        dealt = open_orders.repartition(tasks_for(open_orders, width), "order_id")
        kept = materialize(allocate_budget(draw(dealt.select("order_id", "budget", numbers))).drop("budget"))
        rounds.append(kept.select("order_id", "seq", "quantity", "price"))
        # An order goes on if its last candidate was kept without reaching the budget.
        open_orders = materialize(kept.where((F.col("seq") == first + width - 1) & ~F.col("ends"))
                                  .select("order_id", F.col("left").alias("budget")))
        if open_orders.isEmpty():
            return reduce(DataFrame.unionByName, rounds)
        first, width = first + width, 2 * width


def allocate_budget(candidates: DataFrame, order: str = "order_id", seq: str = "seq",
                    budget: str = "budget", quantity: str = "quantity", price: str = "price") -> DataFrame:
    """Return the kept candidate rows with their (possibly repriced) price, ``ends``, true for the
    one that spends the budget, and ``left``, what remains of it after the others."""
    w = Window.partitionBy(order).orderBy(seq).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cost = (F.col(quantity).cast("decimal(10,0)") * F.col(price)).cast("decimal(38,2)")
    running = candidates.withColumn("_spent", F.sum(cost).over(w)).withColumn("_before", F.col("_spent") - cost)
    kept = running.where(F.col("_before") < F.col(budget))
    repriced = F.when(F.col("_spent") <= F.col(budget), F.col(price)).otherwise(
        F.bround((F.col(budget) - F.col("_before")) / F.col(quantity), 2)).cast("decimal(10,2)")
    return (kept.withColumn(price, repriced).withColumn("ends", F.col("_spent") >= F.col(budget))
            .withColumn("left", (F.col(budget) - F.col("_spent")).cast("decimal(38,2)")).drop("_spent", "_before"))
