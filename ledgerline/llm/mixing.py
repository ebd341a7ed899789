"""Interleaving sources so that every stretch of the mix keeps its target weights.

Each source's documents are cut into blocks of about ``block_chars`` characters.
In a Pfair schedule the j-th block of a source with weight w may be taken from
time ``floor((j-1)/w)`` on (its release) and must be taken by ``ceil(j/w)`` (its
deadline). Taking the released block with the earliest deadline in every time
slot keeps each source within one block of its exact share at all times.

With weights in whole slots of a frame, the schedule repeats after each frame. So
one frame is worked out when the query is planned, and every block finds its slot
by arithmetic and one small join. Nothing is simulated over the data. Once a
source has run out, its slots stay empty and the others keep their proportions.
A document longer than a block takes the slots of all the blocks it fills.

Sources too small for whole slots share one class, whose weight is the sum of theirs.
Inside it a source's text is stretched by the class's weight over its own, so that it
comes up at its own pace, within about one document of its exact share. As its first
document's place is drawn from its name, small sources don't all begin at once. This
takes a join for any number of sources.

Every row is kept, once. Null texts count as empty, null sources are a source of
their own, and equal rows take neighbouring places. An empty table gives an empty
result.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from .common import read_corpus, unpacked, whole_text

BLOCK_CHARS = 100_000
FRAME_SLOTS = 4096
LEAST_SLOTS = 16
FLATTENING = 0.5


def slots_per_frame(weights: Mapping[str, float], frame: int) -> dict[str, int]:
    """Whole slots for each weight, at least one, that add up to the frame."""
    total = sum(weights.values())
    exact = {s: max(1.0, w * frame / total) for s, w in weights.items()}
    slots = {s: int(x) for s, x in exact.items()}
    for source in sorted(exact, key=lambda s: (slots[s] - exact[s], s))[:max(0, frame - sum(slots.values()))]:
        slots[source] += 1
    most = max(slots, key=slots.get)
    slots[most] += frame - sum(slots.values())
    return slots


def pfair_frame(slots: Mapping[str, int], frame: int) -> list[tuple[str, int, int]]:
    """Which source's which block takes each slot: (source, block of the frame, slot)."""
    releases = [(0, source, 0) for source in slots]
    heapq.heapify(releases)
    ready, taken = [], []
    for now in range(frame):
        while releases and releases[0][0] <= now:
            _, source, block = heapq.heappop(releases)
            heapq.heappush(ready, (-(-(block + 1) * frame // slots[source]), source, block))
        _, source, block = heapq.heappop(ready)
        taken.append((source, block, now))
        if block + 1 < slots[source]:
            heapq.heappush(releases, ((block + 1) * frame // slots[source], source, block + 1))
    return taken


def name_of(source: Column) -> Column:
    """A key for each source, null among them."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("null"))


def text_volumes(docs: DataFrame) -> DataFrame:
    """Characters of each source, by part. Every row counts one more, so that empty
    texts take room too."""
    return (docs.select(name_of(F.col("source")).alias("name"), part_of(F.xxhash64("doc_id")), chars_of("text"))
            .groupBy("name", "part").agg(F.sum("chars").alias("chars")))


def chars_of(text: str) -> Column:
    return (F.length(whole_text(text)) + 1).cast("long").alias("chars")


def part_of(draw: Column) -> Column:
    """Ranges of the hash that orders a source's rows. As parts follow each other in that
    order, their number doesn't change any row's place."""
    parts = int(SparkSession.active().conf.get("spark.sql.shuffle.partitions"))
    return F.floor((draw / 2.0 ** 64 + 0.5) * parts).alias("part")


def flattened_weights(volumes: DataFrame, power: float = FLATTENING) -> DataFrame:
    """A weight for each source: its volume to the given power, which lifts small
    sources and holds back a dominant one."""
    return volumes.groupBy("name").agg(F.pow(F.sum("chars"), F.lit(power)).alias("weight"))


def lookup(spark: SparkSession, **columns: list) -> DataFrame:
    """A small table made of literals, to be broadcast."""
    rows = len(next(iter(columns.values())))
    place = (F.col("id") + 1).cast("int")
    return F.broadcast(spark.range(rows).select(*(F.element_at(F.lit(v), place).alias(k) for k, v in columns.items())))


def schedule(docs: DataFrame, weights: Mapping[str | None, float] | None = None, keep: Sequence[str] = ("*",),
             block_chars: int = BLOCK_CHARS, frame: int = FRAME_SLOTS) -> DataFrame:
    """The rows (their columns ``keep`` as the struct ``row``) with their ``block``
    within the source, its ``release`` and ``deadline``, the ``slot`` it takes, and
    their ``place`` within the source. For the small sources that share a class, block
    and place are those within the class.

    ``weights`` maps fewer sources than the frame has slots to positive numbers, and all
    other sources share a class whose weight is the smallest one given. By default every
    source has its weight from ``flattened_weights``, and those that come to fewer than
    ``LEAST_SLOTS`` slots share the class.
    """
    spark = docs.sparkSession
    volumes = materialize(text_volumes(docs))
    flat = flattened_weights(volumes)
    if weights is None:
        total = flat.agg(F.sum("weight")).first()[0] or 0.0
        own = {row["name"]: row["weight"] for row in flat.where(F.col("weight") * frame >= LEAST_SLOTS * total).collect()}
    else:
        own = {"null" if source is None else f"={source}": w for source, w in weights.items()}
    if any(w <= 0 for w in own.values()) or len(own) >= frame:
        raise ValueError("weights must be positive and fewer than the frame's slots")
    shared = flat.where(~F.col("name").isin(list(own))).agg(F.sum("weight")).first()[0] or 0.0
    least = min(own.values(), default=1.0)
    classes = own | {"rest": shared or least if weights is None else least}
    slots = slots_per_frame(classes, frame)
    names, turns, slot_numbers = (list(x) for x in zip(*pfair_frame(slots, frame)))
    shares = lookup(spark, known=list(slots), share=list(slots.values()))
    taken = lookup(spark, known=names, turn=turns, at=slot_numbers)
    # The class has whole slots; the stretch makes up for what rounding gave or took.
    rounding = slots["rest"] * sum(classes.values()) / (frame * classes["rest"])

    # Running lengths within parts of a source, so that a large source isn't one task.
    rows = docs.select(F.struct(*keep).alias("row"), name_of(F.col("source")).alias("name"), F.col("doc_id").alias("id"),
                       F.xxhash64("doc_id").alias("draw"), chars_of("text")).withColumn("part", part_of(F.col("draw")))
    before = Window.partitionBy("name", "part").orderBy("draw", "id", "chars").rowsBetween(Window.unboundedPreceding, -1)
    running = rows.withColumn("within", F.coalesce(F.sum("chars").over(before), F.lit(0)))
    earlier = Window.partitionBy("name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = (volumes.select("name", "part", F.coalesce(F.sum("chars").over(earlier), F.lit(0)).alias("first"))
             .join(flat, "name").join(shares.select(F.col("known").alias("name"), "known"), "name", "left")
             .select("name", "part", "first", F.coalesce("known", F.lit("rest")).alias("known"),
                     F.when(F.col("known").isNull(), shared * rounding / F.col("weight")).alias("stretch")))
    place = F.col("first") + F.col("within")
    start = F.xxhash64("name") / 2.0 ** 64 + 0.5
    blocks = (running.join(first, ["name", "part"])
              .withColumn("place", F.coalesce(F.floor((place + start * F.col("chars")) * F.col("stretch")), place))
              .withColumn("block", F.floor(F.col("place") / block_chars)))

    share, block = F.col("share"), F.col("block")
    return (blocks.join(shares, "known").withColumn("turn", block % share).join(taken, ["known", "turn"])
            .select("row", "block", F.floor(block * frame / share).alias("release"),
                    F.ceil((block + 1) * frame / share).alias("deadline"),
                    (F.floor(block / share) * frame + F.col("at")).alias("slot"), "place"))


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """All rows with their own columns, in the order of the mix."""
    return unpacked(schedule(docs, weights).orderBy("slot", "place", "row.doc_id"))


def mix_with_positions(docs: DataFrame) -> DataFrame:
    """The same with a column ``position``. Stored files may be read in any order; sorting
    by position and document id restores the mix."""
    mixed = schedule(docs).orderBy("slot", "place", "row.doc_id")
    return mixed.select("row.*", F.struct("slot", "place").alias("position"))


def source_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each stored document's block comes up in the mix."""
    planned = schedule(read_corpus(spark, base_dir), keep=("doc_id", "source"))
    return planned.select("row.*", "block", "release", "deadline", "slot", "place")
