"""Loads of concert programs: JSON files appended to a numbered table, and a set of
normalised tables whose keys and references all hold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..contracts import PROGRAM_FILE_ROWS, create_table
from ..functions.json import leaf_array, leaf_text
from ..functions.text import cut
from ..operators.checks import union_all
from ..operators.numbering import number_rows
from ..session import materialize, new_run_folder
from ..sources.documents import current_documents, parse_elements
from ..sources.json_arrays import read_json_arrays
from ..sources.tables import Feeds
from .programs import CURRENT_DOCUMENTS_CTE, _sql_array, _sql_leaf, soloist_counts
from .warehouse import write_table


def open_or_create(spark: SparkSession, path: str) -> DataFrame:
    """The table of loaded programs at ``path``, created empty if there is none."""
    try:
        return spark.read.schema(PROGRAM_FILE_ROWS.schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return create_table(spark, PROGRAM_FILE_ROWS, path)


def _size(key: str) -> F.Column:
    return F.coalesce(F.size(leaf_array("doc", key)), F.lit(0)).alias(key)


def append_program_files(spark: SparkSession, files: str, table: str, only: DataFrame | None = None) -> DataFrame:
    """Append the documents of JSON files (see ``read_json_arrays``) to ``table`` and return it.

    Files that the table holds already are skipped, so loading the same folder again
    changes nothing. New rows are numbered by file name and place in the file, from the
    table's highest number on. ``only`` limits the load to its ``source_file`` values.
    """
    loaded = open_or_create(spark, table)
    docs = read_json_arrays(spark, files).join(loaded.select("source_file").distinct(), "source_file", "left_anti")
    if only is not None:
        docs = docs.join(only, "source_file", "left_semi")
    rows = parse_elements(docs, "element").select(
        "source_file", "file", "position", cut(leaf_text("doc", "season"), 8).alias("Season"),
        cut(leaf_text("doc", "orchestra"), 50).alias("OrchestraName"), cut(leaf_text("doc", "programID"), 6).alias("ProgramID"),
        cut(leaf_text("doc", "id"), 100).alias("ID"), _size("concerts"), _size("works"))
    last = loaded.agg(F.coalesce(F.max("program_no"), F.lit(0))).first()[0]
    numbered = number_rows(rows, ["source_file", "file", "position"], "program_no", start=last + 1)
    first = numbered.groupBy("source_file").agg(F.min("program_no").alias("first_no"))
    placed = numbered.join(first, "source_file").withColumn("file_pos", (F.col("program_no") - F.col("first_no")).cast("int"))
    placed.select(*PROGRAM_FILE_ROWS.schema.names).write.mode("append").parquet(table)
    return spark.read.schema(PROGRAM_FILE_ROWS.schema).parquet(table)


def read_program_archives(spark: SparkSession, files: str) -> DataFrame:
    """The programs in JSON files of any size and layout (see ``read_json_arrays``), one row
    each: where it stands, its leaves at full length, and how many concerts, works and
    soloists it lists."""
    docs = parse_elements(read_json_arrays(spark, files), "element")
    soloists = F.aggregate(soloist_counts(leaf_array("doc", "works")), F.lit(0), lambda total, count: total + count)
    leaves = {"season": "season", "orchestra": "orchestra", "program_id": "programID", "id": "id"}
    return docs.select("source_file", "position", *[leaf_text("doc", key).alias(name) for name, key in leaves.items()],
                       _size("concerts"), _size("works"), F.coalesce(soloists, F.lit(0)).alias("soloists"))


# Key columns of each table, and its references: (columns, parent table).
CONCERT_WAREHOUSE_KEYS = {
    "program": (["program_key"], []),
    "concert": (["program_key", "concert_pos"], [(["program_key"], "program")]),
    "work": (["work_id"], []),
    "movement": (["work_id", "movement"], [(["work_id"], "work")]),
    "performance": (["program_key", "concert_pos", "work_pos"],
                    [(["program_key", "concert_pos"], "concert"), (["work_id"], "work")]),
    "soloist": (["program_key", "concert_pos", "work_pos", "soloist_pos"],
                [(["program_key", "concert_pos", "work_pos"], "performance")]),
}


def broken_keys(table: DataFrame, key: Sequence[str], references: Sequence[tuple[Sequence[str], DataFrame]]) -> DataFrame:
    """Keys that are NULL in part or repeat, and references without a parent, as text.
    A reference that is NULL in part counts as none."""
    lacks = lambda columns: F.greatest(*[F.col(c).isNull() for c in columns], F.lit(False))
    shown = lambda columns: F.to_json(F.struct(*columns)).alias("value")
    found = [table.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where((F.col("rows") > 1) | lacks(key)).select(shown(key))]
    found += [table.where(~lacks(columns)).select(*columns).distinct().join(parent, list(columns), "left_anti").select(shown(columns))
              for columns, parent in references]
    return union_all(found)


def concert_tables(docs: DataFrame) -> dict[str, DataFrame]:
    """Normalised tables, parents first, of documents with ``id`` and ``doc``. Works with
    an interval label are pauses and are left out; a work's title and composer are those
    of its first listing."""
    text = lambda source, **columns: [leaf_text(source, key).alias(name) for name, key in columns.items()]
    program = F.col("id").alias("program_key")
    concerts = docs.select(program, F.posexplode(leaf_array("doc", "concerts")).alias("concert_pos", "c"))
    works = (docs.select(program, F.posexplode(leaf_array("doc", "works")).alias("work_pos", "w"))
             .where(leaf_text("w", "interval").isNull())
             .select("program_key", "work_pos", *text("w", work_id="ID", title="workTitle", composer="composerName",
                                                      movement="movement", conductor_name="conductorName"),
                     F.transform(leaf_array("w", "soloists"), lambda s: F.struct(*text(
                         s, name="soloistName", roles="soloistRoles", instrument="soloistInstrument"))).alias("cast")))
    concert = concerts.select("program_key", "concert_pos", *text(
        "c", concert_date="Date", event_type="eventType", venue="Venue", location="Location", concert_time="Time"))
    played = concert.select("program_key", "concert_pos", "concert_date").join(works, "program_key")
    listed = works.where("work_id IS NOT NULL")
    return {
        "program": docs.select(program, *text("doc", program_id="programID", season="season", orchestra="orchestra")),
        "concert": concert,
        "work": listed.groupBy("work_id").agg(F.min_by(F.struct("title", "composer"), F.struct("program_key", "work_pos")).alias("w"))
        .select("work_id", "w.*"),
        "movement": listed.where("movement IS NOT NULL").select("work_id", "movement").distinct(),
        "performance": played.select(
            "program_key", "concert_pos", "work_pos", "concert_date", "work_id", "conductor_name",
            F.coalesce(F.size(F.filter("cast", lambda s: s["name"].isNotNull())), F.lit(0)).alias("soloists")),
        "soloist": played.select("program_key", "concert_pos", "work_pos", F.posexplode("cast").alias("soloist_pos", "s"))
        .where("s.name IS NOT NULL").select("program_key", "concert_pos", "work_pos", "soloist_pos", "s.*"),
    }


def load_concert_warehouse(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Load the current program documents into six tables and return the performances,
    which link concerts to works. Documents without an id are set aside, and a broken key
    or reference stops the load before its table is used."""
    folder = target or new_run_folder(spark, "load_concert_warehouse")
    docs = materialize(current_documents(Feeds(spark, base_dir).program_documents))
    write_table(docs.where("id IS NULL").select("doc_id", "source_file", "received_at"), f"{folder}/documents_without_id")
    written: dict[str, DataFrame] = {}
    for name, rows in concert_tables(docs.where("id IS NOT NULL")).items():
        written[name] = write_table(rows, f"{folder}/{name}")
        key, references = CONCERT_WAREHOUSE_KEYS[name]
        broken = broken_keys(written[name], key, [(columns, written[parent]) for columns, parent in references]).take(3)
        if broken:
            raise ValueError(f"broken keys or references in {name}: {[row['value'] for row in broken]}")
    return written["performance"]


LOAD_CONCERT_WAREHOUSE_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + f""",
wx AS (
    SELECT id, unnest(wl) AS w, generate_subscripts(wl, 1) - 1 AS work_pos
    FROM (SELECT id, {_sql_array('j', 'works')} AS wl FROM cur WHERE id IS NOT NULL)
),
cx AS (
    SELECT id, unnest(cl) AS c, generate_subscripts(cl, 1) - 1 AS concert_pos
    FROM (SELECT id, {_sql_array('j', 'concerts')} AS cl FROM cur WHERE id IS NOT NULL)
)
SELECT id AS program_key, CAST(concert_pos AS INTEGER) AS concert_pos, CAST(work_pos AS INTEGER) AS work_pos,
       {_sql_leaf('c', 'Date')} AS concert_date, {_sql_leaf('w', 'ID')} AS work_id,
       {_sql_leaf('w', 'conductorName')} AS conductor_name,
       CAST(coalesce(len(list_filter({_sql_array('w', 'soloists')},
                                     lambda s: {_sql_leaf('s', 'soloistName')} IS NOT NULL)), 0) AS INTEGER) AS soloists
FROM cx JOIN wx USING (id) WHERE {_sql_leaf('w', 'interval')} IS NULL
"""
