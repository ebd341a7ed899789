"""Concert-program documents: flatten nested JSON into one wide table,
profile it, and normalise it into Concert, Program, Work,
Soloist and Movement tables with their constraint violations.

Documents are parsed once into variants and expanded with ``posexplode``
(concerts x works x soloists of each document), so the fan-out happens inside
each task and no document ever leaves its partition until the numbering
step, which range-partitions instead of sorting in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import has_text, leaf_array, leaf_text
from ..functions.text import code_points, cut
from ..operators.checks import union_all
from ..operators.numbering import number_rows, running_offsets
from ..session import materialize, new_run_folder
from ..sources.documents import current_documents, malformed_documents, newest_copies, parse_documents
from ..sources.tables import Feeds
from .warehouse import write_table

# Flat-table columns in order: (column, width kept, level, JSON key).
FLAT_COLUMNS = [
    ("Season", 8, "program", "season"),
    ("OrchestraName", 50, "program", "orchestra"),
    ("ConcertDate", 30, "concert", "Date"),
    ("ConcertEventType", 30, "concert", "eventType"),
    ("ConcertVenue", 100, "concert", "Venue"),
    ("ConcertLocation", 100, "concert", "Location"),
    ("ConcertTime", 8, "concert", "Time"),
    ("ProgramID", 6, "program", "programID"),
    ("WorkTitle", 50, "work", "workTitle"),
    ("ConductorName", 30, "work", "conductorName"),
    ("WorkID", 100, "work", "ID"),
    ("SoloistName", 50, "soloist", "soloistName"),
    ("SoloistRoles", 5, "soloist", "soloistRoles"),
    ("SoloistInstrument", 10, "soloist", "soloistInstrument"),
    ("ComposerName", 50, "work", "composerName"),
    ("Movement", 50, "work", "movement"),
    ("IntervalOrNot", 10, "work", "interval"),
    ("ID", 100, "program", "id"),
]
FLAT_NAMES = ["SerialNo"] + [c[0] for c in FLAT_COLUMNS]


def _leaves(source: str, level: str) -> list:
    return [cut(leaf_text(source, key), width).alias(name)
            for name, width, lvl, key in FLAT_COLUMNS if lvl == level]


def _names(level: str) -> list[str]:
    return [name for name, _, lvl, _ in FLAT_COLUMNS if lvl == level]


def soloist_counts(works: F.Column) -> F.Column:
    """Soloist count of every work element (0 when missing or not an array)."""
    return F.transform(works, lambda w: F.coalesce(F.size(F.try_variant_get(w, "$.soloists", "array<variant>")),
                                                   F.lit(0)))


def _expanded(cur: DataFrame, extra: list[str]) -> DataFrame:
    """One row per (concert, work, soloist of that work) of each current
    document, with the leaves cut to width and the three positions."""
    prog = cur.select(F.col("id").alias("_doc_key"), *extra, *_leaves("doc", "program"),
                      leaf_array("doc", "concerts").alias("_concerts"),
                      leaf_array("doc", "works").alias("_works"))
    keep = ["_doc_key", *extra] + _names("program")
    works = (prog.select(*keep, "_concerts", F.posexplode("_works").alias("_wpos", "_w"))
             .select(*keep, "_concerts", "_wpos", *_leaves("_w", "work"),
                     leaf_array("_w", "soloists").alias("_soloists")))
    keep += ["_wpos"] + _names("work")
    soloists = (works.select(*keep, "_concerts", F.posexplode("_soloists").alias("_spos", "_s"))
                .select(*keep, "_concerts", "_spos", *_leaves("_s", "soloist")))
    keep += ["_spos"] + _names("soloist")
    return (soloists.select(*keep, F.posexplode("_concerts").alias("_cpos", "_c"))
            .select(*keep, "_cpos", *_leaves("_c", "concert")))


def flat_rows(docs: DataFrame) -> DataFrame:
    """Flat rows of the current documents before numbering: one per (concert,
    work, soloist of that work), leaves cut to width, with the document key and
    the three positions that order them."""
    return _expanded(current_documents(docs), [])


def placed_rows(parsed: DataFrame) -> DataFrame:
    """Flat rows of parsed documents (``id``, ``doc_id`` and ``doc``) with their ``doc_id``
    and the 0-based positions of their concert, work and soloist instead of a serial number."""
    positions = [F.col(f"_{level[0]}pos").alias(f"{level}_pos") for level in ("concert", "work", "soloist")]
    return _expanded(parsed, ["doc_id"]).select("doc_id", "ID", *positions, *[name for name, *_ in FLAT_COLUMNS if name != "ID"])


def flatten_documents(docs: DataFrame) -> DataFrame:
    """Numbered flat rows of the current documents. They are parsed once and stored."""
    return numbered_rows(materialize(current_documents(docs)))


def numbered_rows(cur: DataFrame) -> DataFrame:
    """Flat rows of parsed documents with distinct ``id``, numbered 1..N (SerialNo) by document id, then concert, work and
    soloist position.

    The rows of one document are consecutive in that order, so only documents
    are ordered: each gets the running total of the row counts of the
    documents before it, and a row's number is that offset plus its position
    inside the document (concert x soloists-per-concert + soloists of earlier
    works + soloist). The flat rows themselves are never sorted or shuffled.
    """
    sizes = soloist_counts(leaf_array("doc", "works"))
    concerts = F.coalesce(F.size(leaf_array("doc", "concerts")), F.lit(0))
    per_doc = F.coalesce(F.aggregate(sizes, F.lit(0), lambda a, b: a + b), F.lit(0))
    counted = cur.select(F.col("id").alias("_doc_key"), (concerts * per_doc).cast("long").alias("_rows"))
    offsets = running_offsets(counted, ["_doc_key"], "_rows", "_offset")
    prefix = F.transform(sizes, lambda x, i: F.aggregate(F.slice(sizes, 1, i), F.lit(0), lambda a, b: a + b))
    # one document has a NULL id at most; it joins to its offset null-safely
    keyed = offsets.select(F.col("_doc_key").alias("_oid"), "_offset")
    docs_with = (cur.join(keyed, cur["id"].eqNullSafe(keyed["_oid"]), "inner").drop("_oid")
                 .withColumn("_per_concert", per_doc).withColumn("_before_work", prefix))
    rows = _expanded(docs_with, ["_offset", "_per_concert", "_before_work"])
    serial = (F.col("_offset") + F.col("_cpos") * F.col("_per_concert")
              + F.element_at("_before_work", F.col("_wpos") + 1) + F.col("_spos") + 1).cast("long")
    return rows.withColumn("SerialNo", serial).select(*FLAT_NAMES)


def flatten_program_documents(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Flatten the program feed into the ProgramOrganization table and write
    it; bodies that are not one JSON object are set aside in a quarantine
    table of the same run."""
    folder = target or new_run_folder(spark, "flatten_program_documents")
    docs = Feeds(spark, base_dir).program_documents
    # Parsed and stored once, for the quarantine, the offsets and the rows.
    parsed = materialize(parse_documents(docs.withColumn("body_length", _body_length())).drop("body"))
    write_table(parsed.where("NOT is_object").select(*QUARANTINE_COLUMNS), f"{folder}/program_document_quarantine")
    return write_table(numbered_rows(newest_copies(parsed.where("is_object"))), f"{folder}/program_organization")


QUARANTINE_COLUMNS = ["doc_id", "source_file", "received_at", "body_length"]


def _body_length() -> F.Column:
    return code_points("body").cast("int")


def _quarantine_rows(docs: DataFrame) -> DataFrame:
    return malformed_documents(docs).withColumn("body_length", _body_length()).select(*QUARANTINE_COLUMNS)


def quarantine_malformed_program_documents(spark: SparkSession, base_dir: str,
                                           target: str | None = None) -> DataFrame:
    """Program documents whose body is not exactly one JSON object, written to
    a quarantine table."""
    folder = target or new_run_folder(spark, "quarantine_malformed_program_documents")
    docs = Feeds(spark, base_dir).program_documents
    return write_table(_quarantine_rows(docs), f"{folder}/program_document_quarantine")


def _flat(spark: SparkSession, base_dir: str) -> DataFrame:
    return flatten_documents(Feeds(spark, base_dir).program_documents)


def _flat_unnumbered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flat rows without SerialNo, for jobs that do not need the numbering
    (and so skip its sort and checkpoint)."""
    return flat_rows(Feeds(spark, base_dir).program_documents).select(*FLAT_NAMES[1:])


def flat_null_profile(cur: DataFrame) -> DataFrame:
    """NULL and non-NULL counts of every column of the flat table that ``cur``, parsed
    documents, would give (zeros when empty).

    A value stands in as many flat rows as it has partners: a concert's in one for each
    soloist of the document, a soloist's in one for each concert. So values are counted
    once and multiplied, and the flat rows are never made.
    """
    total = lambda counts: F.coalesce(F.aggregate(counts, F.lit(0).cast("bigint"), lambda a, b: a + b), F.lit(0))
    filled = lambda key: lambda element: has_text(element, key).cast("int")
    concerts, works = F.col("concerts"), F.col("works")
    sized = cur.select("doc", leaf_array("doc", "concerts").alias("concerts"), leaf_array("doc", "works").alias("works"))
    counted = sized.withColumn("n_concerts", F.coalesce(F.size("concerts"), F.lit(0))).withColumn("n_soloists", total(soloist_counts(works)))
    levels = {
        "program": lambda key: filled(key)(F.col("doc")) * F.col("n_concerts") * F.col("n_soloists"),
        "concert": lambda key: total(F.transform(concerts, filled(key))) * F.col("n_soloists"),
        "work": lambda key: total(F.zip_with(F.transform(works, filled(key)), soloist_counts(works), lambda a, b: a * b)) * F.col("n_concerts"),
        "soloist": lambda key: total(F.transform(works, lambda w: total(F.transform(leaf_array(w, "soloists"), filled(key))))) * F.col("n_concerts"),
    }
    present = {"SerialNo": F.col("n_concerts") * F.col("n_soloists")} | {name: levels[level](key) for name, _, level, key in FLAT_COLUMNS}
    sums = counted.agg(*[F.coalesce(F.sum(count), F.lit(0)).cast("bigint").alias(name) for name, count in present.items()])
    return sums.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("ColumnName"), (F.col("SerialNo") - F.col(name)).alias("NullCount"), F.col(name).alias("NotNullCount"))
        for name in FLAT_NAMES])))


def profile_flat_program_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL profile of the flat program table."""
    return flat_null_profile(current_documents(Feeds(spark, base_dir).program_documents))


CONCERT_COLUMNS = ["Season", "OrchestraName", "ConcertDate", "ConcertEventType", "ConcertVenue",
                   "ConcertLocation", "ConcertTime", "IntervalOrNot"]


def concerts_of(flat: DataFrame) -> DataFrame:
    distinct = flat.select(*CONCERT_COLUMNS).distinct()
    return number_rows(distinct, CONCERT_COLUMNS, "SerialNo").select("SerialNo", *CONCERT_COLUMNS)


def programs_of(flat: DataFrame) -> DataFrame:
    per = flat.groupBy("ProgramID").agg(F.min_by("ConductorName", "SerialNo").alias("ConductorName"))
    return per.select("ProgramID", F.lit(None).cast("bigint").alias("SerialNo"), "ConductorName")


def works_of(flat: DataFrame) -> DataFrame:
    return flat.select("WorkID", "ProgramID", "WorkTitle", "ComposerName").distinct()


def soloists_of(flat: DataFrame) -> DataFrame:
    return flat.where(F.col("SoloistName").isNotNull()).select(
        "SerialNo", "WorkID", "SoloistName", "SoloistRoles", "SoloistInstrument")


def movements_of(flat: DataFrame) -> DataFrame:
    return flat.where(F.col("Movement").isNotNull()).select("WorkID", "Movement").distinct()


def extract_concerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Concert table: distinct concert attributes (with the work's interval
    label) of the flat rows, numbered by those columns."""
    return concerts_of(_flat_unnumbered(spark, base_dir))


def extract_programs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Program table: one row per program id with the conductor of its first flat row."""
    return programs_of(_flat(spark, base_dir))


def extract_works(spark: SparkSession, base_dir: str) -> DataFrame:
    """Work table: distinct work, program, title and composer combinations."""
    return works_of(_flat_unnumbered(spark, base_dir))


def extract_soloists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Soloist table: every flat row that names a soloist."""
    return soloists_of(_flat(spark, base_dir))


def extract_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movement table: distinct movements per work."""
    return movements_of(_flat_unnumbered(spark, base_dir))


# Declared widths of the normalised tables' text columns that can overflow.
NORMALIZED_WIDTHS = {
    "Concert": {"Season": 50, "ConcertEventType": 100, "ConcertTime": 20, "IntervalOrNot": 20},
    "Program": {"ProgramID": 20},
    "Work": {"WorkID": 20},
    "Soloist": {"WorkID": 20, "SoloistRoles": 10, "SoloistInstrument": 50},
    "Movement": {"WorkID": 20},
}


def _violation(df: DataFrame, table: str, check: str, column: str, value) -> DataFrame:
    return df.groupBy(value.cast("string").alias("key_value")).agg(
        F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check"), F.lit(column).alias("column_name"),
        "key_value", "row_count")


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Key, reference and width violations of the five normalised tables."""
    parts = []
    pk = {"Program": (["ProgramID"], "ProgramID"), "Work": (["WorkID"], "WorkID"),
          "Soloist": (["SerialNo", "SoloistName"], "SerialNo|SoloistName")}
    for table, (cols, label) in pk.items():
        df = tables[table]
        value = F.concat_ws("|", *[F.col(c).cast("string") for c in cols]) if len(cols) > 1 else F.col(cols[0])
        null_key = F.lit(False)
        for c in cols:
            null_key = null_key | F.col(c).isNull()
        keyed = df.select(F.when(~null_key, value).alias("_k"), null_key.alias("_null"))
        counts = keyed.groupBy("_k", "_null").agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(counts.where(F.col("_null") | (F.col("row_count") > 1)).select(
            F.lit(table).alias("table_name"), F.lit("primary_key").alias("check"),
            F.lit(label).alias("column_name"), F.col("_k").cast("string").alias("key_value"), "row_count"))
    fks = [("Work", "ProgramID", "Program", "ProgramID"), ("Soloist", "SerialNo", "Concert", "SerialNo"),
           ("Soloist", "WorkID", "Work", "WorkID"), ("Movement", "WorkID", "Work", "WorkID")]
    for child, col, parent, pcol in fks:
        values = tables[child].where(F.col(col).isNotNull()).groupBy(col).agg(
            F.count(F.lit(1)).alias("row_count"))
        parents = tables[parent].select(F.col(pcol).alias(col)).where(F.col(col).isNotNull()).distinct()
        orphans = values.join(parents, col, "left_anti")
        parts.append(orphans.select(
            F.lit(child).alias("table_name"), F.lit("foreign_key").alias("check"), F.lit(col).alias("column_name"),
            F.col(col).cast("string").alias("key_value"), "row_count"))
    for table, widths in NORMALIZED_WIDTHS.items():
        for col, width in widths.items():
            long_values = tables[table].where(code_points(col) > width)
            parts.append(_violation(long_values, table, "width", col, F.col(col)))
    out = union_all(parts)
    return out.select("table_name", "check", "column_name", "key_value",
                      F.col("row_count").cast("bigint").alias("row_count"))


def normalize_programs(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write the flat table once, load the five normalised tables from it
    (parents first) and return what their constraints would reject."""
    folder = target or new_run_folder(spark, "normalize_programs")
    flat = write_table(flatten_documents(Feeds(spark, base_dir).program_documents),
                       f"{folder}/program_organization")
    tables: dict[str, DataFrame] = {}
    tables["Concert"] = write_table(concerts_of(flat), f"{folder}/concert")
    tables["Program"] = write_table(programs_of(flat), f"{folder}/program")
    tables["Work"] = write_table(works_of(flat), f"{folder}/work")
    tables["Soloist"] = write_table(soloists_of(flat), f"{folder}/soloist")
    tables["Movement"] = write_table(movements_of(flat), f"{folder}/movement")
    return constraint_violations(tables)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB JSON functions) stating what the program jobs return.

_WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _sql_leaf(j: str, key: str) -> str:
    path = f"'$.{key}'"
    return (f"CASE json_type({j}, {path}) WHEN 'VARCHAR' THEN json_extract_string({j}, {path}) "
            f"WHEN 'BIGINT' THEN CAST(json_extract({j}, {path}) AS VARCHAR) "
            f"WHEN 'UBIGINT' THEN CAST(json_extract({j}, {path}) AS VARCHAR) "
            f"WHEN 'DOUBLE' THEN CAST(json_extract({j}, {path}) AS VARCHAR) "
            f"WHEN 'BOOLEAN' THEN CAST(json_extract({j}, {path}) AS VARCHAR) END")


def _sql_array(j: str, key: str) -> str:
    return f"CASE WHEN json_type({j}, '$.{key}') = 'ARRAY' THEN json_extract({j}, '$.{key}[*]') END"


_LEVEL_SOURCE = {"program": "j", "concert": "c", "work": "w", "soloist": "s"}

CURRENT_DOCUMENTS_CTE = f"""
docs AS (
    SELECT doc_id, received_at, CAST(t AS JSON) AS j
    FROM (SELECT *, CASE WHEN json_valid(t0) THEN t0 END AS t
          FROM (SELECT *, regexp_replace(body, '^{_WS}+|{_WS}+$', '', 'g') AS t0 FROM program_documents))
    WHERE json_type(t) = 'OBJECT'
),
cur AS (
    SELECT * FROM (SELECT *, {_sql_leaf('j', 'id')} AS id FROM docs)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, doc_id DESC) = 1
)"""

FLAT_PROGRAM_ROWS_CTE = CURRENT_DOCUMENTS_CTE + f""",
wx AS (
    SELECT *, unnest(wl) AS w, generate_subscripts(wl, 1) AS wi
    FROM (SELECT *, {_sql_array('j', 'works')} AS wl FROM cur)
),
sx AS (
    SELECT *, unnest(sl) AS s, generate_subscripts(sl, 1) AS si
    FROM (SELECT *, {_sql_array('w', 'soloists')} AS sl FROM wx)
),
cx AS (
    SELECT *, unnest(cl) AS c, generate_subscripts(cl, 1) AS ci
    FROM (SELECT *, {_sql_array('j', 'concerts')} AS cl FROM sx)
),
flat AS (
    SELECT CAST(row_number() OVER (ORDER BY id NULLS FIRST, ci, wi, si) AS BIGINT) AS SerialNo,
           {", ".join(f"left({_sql_leaf(_LEVEL_SOURCE[lvl], key)}, {width}) AS {name}"
                      for name, width, lvl, key in FLAT_COLUMNS)}
    FROM cx
)"""

FLATTEN_PROGRAM_DOCUMENTS_SQL = "WITH " + FLAT_PROGRAM_ROWS_CTE + "\nSELECT * FROM flat"

PROFILE_FLAT_PROGRAM_NULLS_SQL = "WITH " + FLAT_PROGRAM_ROWS_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS ColumnName, count(*) - count({c}) AS NullCount, count({c}) AS NotNullCount FROM flat"
    for c in FLAT_NAMES)

EXTRACT_CONCERTS_SQL = "WITH " + FLAT_PROGRAM_ROWS_CTE + f""",
d AS (SELECT DISTINCT {", ".join(CONCERT_COLUMNS)} FROM flat)
SELECT CAST(row_number() OVER (ORDER BY {", ".join(c + " NULLS FIRST" for c in CONCERT_COLUMNS)}) AS BIGINT)
       AS SerialNo, *
FROM d
"""

EXTRACT_PROGRAMS_SQL = "WITH " + FLAT_PROGRAM_ROWS_CTE + """
SELECT ProgramID, CAST(NULL AS BIGINT) AS SerialNo, arg_min_null(ConductorName, SerialNo) AS ConductorName
FROM flat GROUP BY ProgramID
"""

EXTRACT_WORKS_SQL = "WITH " + FLAT_PROGRAM_ROWS_CTE + """
SELECT DISTINCT WorkID, ProgramID, WorkTitle, ComposerName FROM flat
"""

EXTRACT_SOLOISTS_SQL = "WITH " + FLAT_PROGRAM_ROWS_CTE + """
SELECT SerialNo, WorkID, SoloistName, SoloistRoles, SoloistInstrument FROM flat WHERE SoloistName IS NOT NULL
"""

EXTRACT_MOVEMENTS_SQL = "WITH " + FLAT_PROGRAM_ROWS_CTE + """
SELECT DISTINCT WorkID, Movement FROM flat WHERE Movement IS NOT NULL
"""

QUARANTINE_MALFORMED_PROGRAM_DOCUMENTS_SQL = f"""
SELECT doc_id, source_file, received_at, CAST(length(body) AS INTEGER) AS body_length
FROM (SELECT *, CASE WHEN json_valid(t0) THEN t0 END AS t
      FROM (SELECT *, regexp_replace(body, '^{_WS}+|{_WS}+$', '', 'g') AS t0 FROM program_documents))
WHERE coalesce(json_type(t), '') <> 'OBJECT'

"""

def _normalize_sql() -> str:
    concert_cols = ", ".join(CONCERT_COLUMNS)
    parts = [
        "SELECT 'Program' AS table_name, 'primary_key' AS \"check\", 'ProgramID' AS column_name, "
        "ProgramID AS key_value, count(*) AS row_count FROM program GROUP BY ProgramID "
        "HAVING ProgramID IS NULL OR count(*) > 1",
        "SELECT 'Work', 'primary_key', 'WorkID', WorkID, count(*) FROM work GROUP BY WorkID "
        "HAVING WorkID IS NULL OR count(*) > 1",
        "SELECT 'Soloist', 'primary_key', 'SerialNo|SoloistName', CAST(SerialNo AS VARCHAR) || '|' || SoloistName, "
        "count(*) FROM soloist GROUP BY SerialNo, SoloistName HAVING count(*) > 1",
    ]
    for child, col, parent, pcol in [("work", "ProgramID", "program", "ProgramID"),
                                     ("soloist", "SerialNo", "concert", "SerialNo"),
                                     ("soloist", "WorkID", "work", "WorkID"),
                                     ("movement", "WorkID", "work", "WorkID")]:
        parts.append(
            f"SELECT '{child.capitalize()}', 'foreign_key', '{col}', CAST({col} AS VARCHAR), count(*) FROM {child} "
            f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL) "
            f"GROUP BY {col}")
    for table, widths in NORMALIZED_WIDTHS.items():
        for col, width in widths.items():
            parts.append(f"SELECT '{table}', 'width', '{col}', {col}, count(*) FROM {table.lower()} "
                         f"WHERE length({col}) > {width} GROUP BY {col}")
    return "WITH " + FLAT_PROGRAM_ROWS_CTE + f""",
concert AS (
    SELECT CAST(row_number() OVER (ORDER BY {", ".join(c + " NULLS FIRST" for c in CONCERT_COLUMNS)}) AS BIGINT)
           AS SerialNo, *
    FROM (SELECT DISTINCT {concert_cols} FROM flat)
),
program AS (SELECT ProgramID, arg_min_null(ConductorName, SerialNo) AS ConductorName FROM flat GROUP BY ProgramID),
work AS (SELECT DISTINCT WorkID, ProgramID, WorkTitle, ComposerName FROM flat),
soloist AS (SELECT SerialNo, WorkID, SoloistName, SoloistRoles, SoloistInstrument FROM flat
            WHERE SoloistName IS NOT NULL),
movement AS (SELECT DISTINCT WorkID, Movement FROM flat WHERE Movement IS NOT NULL)
""" + "\nUNION ALL\n".join(parts)


NORMALIZE_PROGRAMS_SQL = _normalize_sql()
