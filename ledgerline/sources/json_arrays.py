"""JSON files that hold one array each, in any layout, read by many tasks.

A pretty-printed array has elements over many lines, and a compact one has no line
break at all, so lines can't be split among tasks. Files are cut after every ``}``
instead. What a piece means depends on all text before it: whether it starts inside a
string, and how many brackets are open there. Both follow from a running total. Each piece
tells what it does to that state, for either way it may start. Totals are built up within
runs of neighbouring pieces first, then from run to run. An element ends where only the
array's own bracket stays open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize

PIECE_END = "}"
FILE_END = r"^\s*(\[\s*)?\]\s*$"
# Two to this power is the greatest number of pieces in a run.
RUN_BITS = 12
# Tasks that sort pieces, for each task that reads files.
SORTING_TASKS = 4
RUN = ["file", "block", "run"]


def _opened(text: Column) -> Column:
    """Brackets that the text opens, less those it closes."""
    count = lambda signs: F.length(text) - F.length(F.translate(text, signs, ""))
    return count("[{") - count("]}")


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema("value string, source_file string").option("lineSep", PIECE_END).text(root)


def _pieces(lines: DataFrame) -> DataFrame:
    """The files' pieces with what they do to the scanner: ``flips`` (an odd number of
    quotes) and ``opens``, the brackets opened if it starts outside and inside a string."""
    bare = F.regexp_replace("value", r"(?s)\\.", "")
    without_strings = lambda text: F.regexp_replace(text, r'"[^"]*+("|$)', "")
    flips = F.length(F.regexp_replace(bare, '[^"]++', "")) % 2
    # A piece's closing bracket counts unless it ends inside a string.
    pieces = lines.select(
        "source_file", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), "value", flips.alias("flips"),
        F.array(_opened(without_strings(bare)) + flips - 1,
                _opened(without_strings(F.concat(F.lit('"'), bare))) - flips).alias("opens"))
    return pieces.withColumn("run", F.shiftright("place", RUN_BITS))


def _scanned(pieces: DataFrame, tasks: int) -> DataFrame:
    """Pieces with ``depth``, the brackets open after each. Only one row for each run of
    pieces is ordered over the whole file."""
    so_far = Window.partitionBy(*RUN).orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    inside = F.sum("flips").over(so_far) - F.col("flips")
    opened = lambda start: F.sum(F.get("opens", (F.col("inside") + start) % 2)).over(so_far)
    local = materialize(pieces.repartition(tasks, *RUN).withColumn("inside", inside)
                        .withColumn("opened", F.array(opened(0), opened(1))).drop("opens"))
    runs = local.groupBy(*RUN).agg(F.sum("flips").alias("flips"), F.max_by("opened", "place").alias("opened"))
    before = Window.partitionBy("file").orderBy("block", "run").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda value: F.coalesce(F.sum(value).over(before), F.lit(0))
    starts = runs.withColumn("starts_inside", total("flips") % 2).select(
        *RUN, "starts_inside", total(F.get("opened", F.col("starts_inside"))).alias("open_before"))
    return local.join(F.broadcast(starts), RUN).select(
        "source_file", *RUN, "place", "value", (F.col("open_before") + F.get("opened", F.col("starts_inside"))).alias("depth"))


def _require_whole_arrays(scanned: DataFrame) -> None:
    """Stops if a file isn't exactly one array. The last piece has no ``}``, though one was counted."""
    ends = (F.col("depth") == -1) & F.col("value").rlike(FILE_END)
    broken = scanned.groupBy("file").agg(
        F.count_if(ends).alias("ends"), F.count_if((F.col("depth") < 1) & ~ends).alias("strays")).where("ends != 1 or strays > 0").take(3)
    if broken:
        raise ValueError(f"not one whole JSON array: {[row['file'] for row in broken]}")


def read_json_arrays(spark: SparkSession, root: str) -> DataFrame:
    """The elements of JSON files stored as ``<root>/source_file=<name>/<any name>``:
    ``source_file``, ``file``, ``position`` (from 0 in its file) and ``element``, its text.

    Elements must be objects, and keep their text as it is. An empty array has none. Files
    that don't hold exactly one array stop the load. Larger files are sorted by more tasks,
    so files may be larger than the memory of one.
    """
    lines = _lines(spark, root)
    tasks = SORTING_TASKS * lines.rdd.getNumPartitions()
    scanned = materialize(_scanned(_pieces(lines), tasks))
    _require_whole_arrays(scanned)
    ended = F.coalesce(F.count_if(F.col("depth") == 1).over(
        Window.partitionBy(*RUN).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = scanned.groupBy(*RUN).agg(F.count_if(F.col("depth") == 1).alias("elements"))
    earlier = F.coalesce(F.sum("elements").over(
        Window.partitionBy("file").orderBy("block", "run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbered = (scanned.repartition(tasks, *RUN).withColumn("ended", ended).where("depth > 0")
                .join(F.broadcast(runs.select(*RUN, earlier.alias("earlier"))), RUN)
                .withColumn("position", F.col("earlier") + F.col("ended"))
                .repartition(tasks, "source_file", "file", "position"))
    text = F.concat(F.array_join(F.array_sort(F.collect_list(F.struct("block", "place", "value")))["value"], PIECE_END), F.lit(PIECE_END))
    elements = numbered.groupBy("source_file", "file", "position").agg(text.alias("text"))
    before = F.when(F.col("position") == 0, r"^\s*\[\s*").otherwise(r"^\s*,\s*")
    element = F.regexp_replace("text", before, F.lit(""))
    return elements.select("source_file", "file", "position", F.when(element.startswith("{"), element).otherwise(
        F.raise_error(F.concat(F.lit("an element isn't an object in "), "file"))).alias("element"))
