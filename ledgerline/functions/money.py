"""Money arithmetic on exact decimals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"
MONEY_SUM = "decimal(38,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents_half_even(amount: Column | str) -> Column:
    """Round a raw double amount to cents, halves to even, typed decimal(10,2).

    The double is first widened to its shortest decimal form (Spark casts a
    double to decimal through that form), so 2.675 counts as a half and
    rounds to 2.68 rather than following its binary expansion.
    NULL stays NULL; negative amounts keep their sign.
    """
    return F.bround(_col(amount).cast("decimal(38,18)"), 2).cast(MONEY)


def truncated_mean(total: Column | str, count: Column | str, scale: int = 6) -> Column:
    """Mean of a decimal sum over a count, truncated toward zero at ``scale``
    decimals (``avg`` would round half-up instead). NULL when the count is 0
    or the sum is NULL."""
    total, count = _col(total), _col(count)
    scaled = (total * F.lit(10 ** scale)).cast("decimal(38,0)")
    quotient = F.call_function("div", scaled, count)  # truncates toward zero
    step = F.lit(Decimal(1).scaleb(-scale))
    return F.when(count > 0, (quotient.cast("decimal(38,0)") * step).cast(f"decimal(38,{scale})"))


def line_amount(quantity: Column | str = "quantity", price: Column | str = "price") -> Column:
    """quantity x unit price as an exact decimal; NULL when either is NULL."""
    return (_col(quantity).cast("decimal(10,0)") * _col(price)).cast(MONEY_SUM)
