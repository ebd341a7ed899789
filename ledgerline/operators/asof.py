"""As-of lookup: attach to each row the latest period starting on or before
its time.

Each key's periods are gathered into one sorted array (a key holds a handful
of periods, so the array stays small) and joined to the rows on the key; the
matching period is then picked with array functions inside the row. The row
side is never sorted or shuffled on the key, so a hot key (one variant with a
large share of all order lines) costs nothing extra: Spark broadcasts the
period arrays when they fit its threshold, and otherwise uses a shuffle join
whose skewed partitions adaptive execution splits.

``merged_asof_lookup`` is for histories too long for that, such as all orders of a
reseller. It merges both sides in time order, in slices of a key's time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

SLICE_EVENTS = 1_000_000
MOST_SLICES = 256


def asof_lookup(left: DataFrame, right: DataFrame, by: str, left_time: str,
                right_time: str, tiebreak: str, payload: Sequence[str],
                prefix: str = "") -> DataFrame:
    """Attach ``payload`` columns of the ``right`` row with the greatest
    ``right_time`` on or before ``left.left_time`` (ties: greatest ``tiebreak``).

    The match is taken from one right row as a whole, so a NULL payload field
    is never filled from an older period. Rows with no qualifying period (or a
    NULL key or time) get NULLs. Right rows with a NULL key or time never match.
    """
    fields = [F.col(right_time).alias("_t"), F.col(tiebreak).alias("_k")] + [
        F.col(c).alias(c) for c in payload if c not in (right_time, tiebreak)]
    periods = (right.where(F.col(by).isNotNull() & F.col(right_time).isNotNull())
               .groupBy(by)
               .agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("_periods")))
    joined = left.join(periods, by, "left")
    eligible = F.filter("_periods", lambda p: p["_t"] <= F.col(left_time))
    match = F.try_element_at(eligible, F.lit(-1))
    out = joined.withColumn("_match", match)
    for c in payload:
        src = "_t" if c == right_time else "_k" if c == tiebreak else c
        out = out.withColumn(prefix + c, F.col("_match")[src])
    return out.drop("_periods", "_match")


def next_lookup(left: DataFrame, right: DataFrame, by: str, left_time: str, right_time: str, tiebreak: str,
                payload: Sequence[str], prefix: str) -> DataFrame:
    """Attach ``payload`` columns, named with ``prefix``, of the first ``right`` row that starts
    after ``left.left_time`` (ties: greatest ``tiebreak``); NULLs if there is none."""
    fields = [F.col(right_time).alias("_t"), (-F.col(tiebreak)).alias("_k"), *payload]
    periods = right.groupBy(by).agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("_periods"))
    later = F.get(F.filter("_periods", lambda p: p["_t"] > F.col(left_time)), F.lit(0))
    matched = left.join(periods, by, "left").withColumn("_match", later)
    return matched.select(*left.columns, *[F.col("_match")[c].alias(prefix + c) for c in payload])


def merged_asof_lookup(left: DataFrame, right: DataFrame, by: str, left_time: str, right_time: str, tiebreak: str,
                       payload: Sequence[str], on_missing: str = "keep", slice_events: int = SLICE_EVENTS) -> DataFrame:
    """:func:`asof_lookup` for keys with any number of ``right`` rows. Both times have the same type.

    Each distinct (key, time) of ``left`` is looked up once. These moments and the ``right`` rows are
    merged in order of time. A key with more than ``slice_events`` of them is cut at quantiles of its time, and
    the last row of each slice is carried into the next ones, so that no task needs the whole key.

    Rows without a match get NULLs (``on_missing="keep"``), are left out (``"drop"``) or stop the job (``"fail"``).
    """
    if on_missing not in ("keep", "drop", "fail"):
        raise ValueError(f"on_missing must be keep, drop or fail, not {on_missing!r}")
    found = (right.where(F.col(by).isNotNull() & F.col(right_time).isNotNull())
             .groupBy(F.col(by).alias("_by"), F.col(right_time).alias("_at"))
             .agg(F.max_by(F.struct(*payload), F.struct(tiebreak)).alias("_match")))
    asked = left.where(F.col(by).isNotNull() & F.col(left_time).isNotNull()).select(
        F.col(by).alias("_by"), F.col(left_time).alias("_at")).distinct()
    events = materialize(found.withColumn("_asks", F.lit(False)).unionByName(
        asked.withColumn("_asks", F.lit(True)), allowMissingColumns=True))
    # One row for each key of more than slice_events rows, so this is always small.
    cuts = F.broadcast(materialize(_time_cuts(events, slice_events)))
    sliced = events.join(cuts, "_by", "left").withColumn(
        "_slice", F.coalesce(F.size(F.filter("_cuts", lambda cut: cut <= F.col("_at"))), F.lit(0)))

    ends = sliced.where(F.col("_cuts").isNotNull() & ~F.col("_asks")).groupBy("_by", "_slice").agg(F.max_by("_match", "_at").alias("_end"))
    slices = cuts.select("_by", F.explode(F.sequence(F.lit(0), F.size("_cuts"))).alias("_slice"))
    earlier = Window.partitionBy("_by").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.join(ends, ["_by", "_slice"], "left").select("_by", "_slice", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))

    so_far = Window.partitionBy("_by", "_slice").orderBy("_at", "_asks").rowsBetween(Window.unboundedPreceding, 0)
    merged = sliced.drop("_cuts").withColumn("_match", F.last("_match", ignorenulls=True).over(so_far)).where("_asks")
    answers = merged.join(F.broadcast(carried), ["_by", "_slice"], "left").select(
        "_by", "_at", F.coalesce("_match", "_carried").alias("_match"))

    matched = left.join(answers, (F.col(by) == F.col("_by")) & (F.col(left_time) == F.col("_at")), "left")
    if on_missing == "drop":
        matched = matched.where(F.col("_match").isNotNull())
    match = F.col("_match")
    if on_missing == "fail":
        match = F.when(match.isNotNull(), match).otherwise(F.raise_error(F.concat(
            F.lit(f"no match for {by} "), F.coalesce(F.col(by).cast("string"), F.lit("NULL")))))
    return matched.withColumn("_match", match).select(*left.columns, *[F.col("_match")[c].alias(c) for c in payload])


def _time_cuts(events: DataFrame, slice_events: int) -> DataFrame:
    """For keys with more than ``slice_events`` rows, the times ``_cuts`` at which to cut them
    into slices of about that size, or into ``MOST_SLICES`` if that gives fewer."""
    long = events.groupBy("_by").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > slice_events)
    steps = [step / MOST_SLICES for step in range(1, MOST_SLICES)]
    spread = events.join(long, "_by").groupBy("_by").agg(F.percentile_approx("_at", steps).alias("_times"), F.first("_n").alias("_n"))
    every = F.greatest(F.lit(1), F.floor(F.lit(slice_events * MOST_SLICES) / F.col("_n"))).cast("int")
    return spread.select("_by", F.array_distinct(F.filter("_times", lambda _, place: (place + 1) % every == 0)).alias("_cuts"))
