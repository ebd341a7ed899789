"""Analytics over the concert-program feed: duplicate documents, works
shared across programs, composer counts, concerts per orchestra and season,
distinct works per orchestra, and drift of document keys and value types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.json import json_type_name, leaf_array, leaf_string, leaf_text, object_entries
from ..functions.text import collapse_space, nfc
from ..sources.documents import current_documents, valid_documents
from ..sources.tables import Feeds
from .programs import CURRENT_DOCUMENTS_CTE, _WS, _sql_array, _sql_leaf


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_documents(Feeds(spark, base_dir).program_documents)


def _work_elements(docs: DataFrame, expand=F.explode) -> DataFrame:
    return docs.select("doc_id", "doc", expand(leaf_array("doc", "works")).alias("work"))


def dedupe_program_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per document id (those without one form the NULL group): the copy kept, the number of copies and of distinct bodies. Bodies are
    compared in a first aggregation per (id, body), so each id's copies are
    combined map-side before any group is formed."""
    parsed = valid_documents(Feeds(spark, base_dir).program_documents)
    keyed = parsed.select(leaf_text("doc", "id").alias("id"), "doc_id", "received_at", "body")
    per_body = keyed.groupBy("id", "body").agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.struct("received_at", "doc_id")).alias("_latest"))
    per_id = per_body.groupBy("id").agg(
        F.max("_latest").alias("_latest"), F.sum("_n").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("distinct_bodies"))
    return per_id.select("id", F.col("_latest.doc_id").alias("kept_doc_id"), "copies", "distinct_bodies")


_PARSEABLE_CTE = f"""
parseable AS (
    SELECT doc_id, received_at, body, CAST(t AS JSON) AS j
    FROM (SELECT *, CASE WHEN json_valid(t0) THEN t0 END AS t
          FROM (SELECT *, regexp_replace(body, '^{_WS}+|{_WS}+$', '', 'g') AS t0 FROM program_documents))
    WHERE json_type(t) = 'OBJECT'
)"""

DEDUPE_PROGRAM_DOCUMENTS_SQL = "WITH " + _PARSEABLE_CTE + f"""
SELECT {_sql_leaf('j', 'id')} AS id,
       arg_max(doc_id, (received_at, doc_id)) AS kept_doc_id, count(*) AS copies,
       count(DISTINCT body) AS distinct_bodies
FROM parseable GROUP BY 1
"""


def works_shared_across_programs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Work ids found under two or more program ids, which a table keyed by
    work id alone cannot hold."""
    works = _work_elements(_current(spark, base_dir)).select(
        "doc_id", leaf_text("work", "ID").alias("work_id"), leaf_text("doc", "programID").alias("_program"),
        leaf_text("work", "workTitle").alias("_title"))
    per = works.where(F.col("work_id").isNotNull()).groupBy("work_id").agg(
        F.countDistinct("_program").alias("programs"), F.countDistinct("_title").alias("titles"),
        F.countDistinct("doc_id").alias("documents"))
    return per.where(F.col("programs") >= 2)


WORKS_SHARED_ACROSS_PROGRAMS_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + f""",
wx AS (SELECT *, unnest(wl) AS w FROM (SELECT *, {_sql_array('j', 'works')} AS wl FROM cur)),
x AS (SELECT doc_id, {_sql_leaf('w', 'ID')} AS work_id, {_sql_leaf('j', 'programID')} AS program,
             {_sql_leaf('w', 'workTitle')} AS title FROM wx)
SELECT work_id, count(DISTINCT program) AS programs, count(DISTINCT title) AS titles,
       count(DISTINCT doc_id) AS documents
FROM x WHERE work_id IS NOT NULL GROUP BY work_id HAVING count(DISTINCT program) >= 2
"""


def composer_performance_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Performances and programs per composer, spellings that differ only in
    case, composition or spacing counted as one composer. The display name is
    the most frequent raw spelling (ties to the smallest)."""
    works = _work_elements(_current(spark, base_dir)).select(
        "doc_id", leaf_string("work", "composerName").alias("raw"))
    keyed = works.where(F.col("raw").isNotNull()).withColumn(
        "composer_key", F.lower(collapse_space(nfc("raw")))).where(F.col("composer_key") != "")
    counts = keyed.groupBy("composer_key").agg(
        F.count(F.lit(1)).alias("performances"), F.countDistinct("doc_id").alias("programs"))
    spellings = keyed.groupBy("composer_key", "raw").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("composer_key").orderBy(F.col("_n").desc(), F.col("raw"))
    display = (spellings.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
               .select("composer_key", F.col("raw").alias("display_name")))
    return counts.join(display, "composer_key").select("composer_key", "performances", "programs",
                                                       "display_name")


COMPOSER_PERFORMANCE_COUNTS_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + f""",
wx AS (SELECT *, unnest(wl) AS w FROM (SELECT *, {_sql_array('j', 'works')} AS wl FROM cur)),
x AS (
    SELECT doc_id, raw,
           lower(regexp_replace(regexp_replace(nfc_normalize(raw), '{_WS}+', ' ', 'g'), '^ | $', '', 'g'))
           AS composer_key
    FROM (SELECT doc_id, CASE WHEN json_type(w, '$.composerName') = 'VARCHAR'
                              THEN json_extract_string(w, '$.composerName') END AS raw FROM wx)
    WHERE raw IS NOT NULL
),
y AS (SELECT * FROM x WHERE composer_key <> ''),
sp AS (SELECT composer_key, raw, count(*) AS n FROM y GROUP BY 1, 2),
d AS (SELECT composer_key, raw AS display_name FROM sp
      QUALIFY row_number() OVER (PARTITION BY composer_key ORDER BY n DESC, raw) = 1)
SELECT y.composer_key, count(*) AS performances, count(DISTINCT doc_id) AS programs,
       any_value(d.display_name) AS display_name
FROM y JOIN d ON d.composer_key = y.composer_key GROUP BY y.composer_key
"""


def _spelling_key(name: str) -> F.Column:
    """Comparable form of a title or name: NFC, single blanks, lower case; empty becomes NULL."""
    key = F.lower(collapse_space(nfc(name)))
    return F.when(key != "", key)


def repertoire_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every musical work with its performance history, whatever the spelling of title and composer.

    Each mention of a work gives one entry for its id, its conductor and its document. Equal
    entries are merged first, so that a document's concerts count once and a much-played work
    is combined before the shuffle.
    """
    concerts = leaf_array("doc", "concerts")
    dates = F.array_compact(F.transform(concerts, lambda concert: leaf_text(concert, "Date")))
    docs = _current(spark, base_dir).select(
        "doc_id", "doc", F.when(concerts.isNull(), 0).otherwise(F.size(concerts)).alias("concerts"),
        F.array_min(dates).alias("first_date"), F.array_max(dates).alias("last_date"))
    works = docs.select("doc_id", "concerts", "first_date", "last_date", F.explode(leaf_array("doc", "works")).alias("work")).select(
        "*", leaf_text("work", "workTitle").alias("title"), leaf_text("work", "composerName").alias("composer"))

    def entry(kind: str, value: F.Column) -> F.Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("value"))

    entries = F.array(entry("id", leaf_text("work", "ID")), entry("conductor", leaf_text("work", "conductorName")),
                      entry("document", F.col("doc_id").cast("string")))
    keyed = works.select(_spelling_key("title").alias("title_key"), _spelling_key("composer").alias("composer_key"),
                         "concerts", "first_date", "last_date", entries.alias("entries")).where(F.col("title_key").isNotNull())
    once = (keyed.select("*", F.inline("entries")).where(F.col("value").isNotNull())
            .groupBy("title_key", "composer_key", "kind", "value")
            .agg(F.max("concerts").alias("concerts"), F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date")))
    of_kind = lambda kind: F.count_if(F.col("kind") == kind)
    performances = F.sum(F.when(F.col("kind") == "document", F.col("concerts")))
    return once.groupBy("title_key", "composer_key").agg(
        of_kind("id").alias("work_ids"), of_kind("conductor").alias("conductors"), of_kind("document").alias("programs"),
        performances.cast("bigint").alias("performances"), F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))


def _spelling_key_sql(name: str) -> str:
    return f"nullif(lower(trim(regexp_replace(nfc_normalize({name}), '{_WS}+', ' ', 'g'), ' ')), '')"


REPERTOIRE_CATALOG_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + f""",
played AS (SELECT doc_id, {_sql_leaf('c', 'Date')} AS day FROM (SELECT doc_id, unnest({_sql_array('j', 'concerts')}) AS c FROM cur)),
history AS (SELECT doc_id, count(*) AS n, min(day) AS a, max(day) AS b FROM played GROUP BY doc_id),
raw AS (
    SELECT doc_id, {_sql_leaf('w', 'ID')} AS id, {_sql_leaf('w', 'conductorName')} AS conductor,
           {_sql_leaf('w', 'workTitle')} AS title, {_sql_leaf('w', 'composerName')} AS composer
    FROM (SELECT doc_id, unnest({_sql_array('j', 'works')}) AS w FROM cur)
),
x AS (SELECT doc_id, id, conductor, {_spelling_key_sql('title')} AS title_key, {_spelling_key_sql('composer')} AS composer_key FROM raw),
docs_of AS (
    SELECT title_key, composer_key, count(*) AS programs, coalesce(sum(n), 0) AS performances, min(a) AS a, max(b) AS b
    FROM (SELECT DISTINCT title_key, composer_key, doc_id FROM x) LEFT JOIN history USING (doc_id) GROUP BY ALL
)
SELECT x.title_key, x.composer_key, count(DISTINCT id) AS work_ids, count(DISTINCT conductor) AS conductors,
       any_value(programs) AS programs, CAST(any_value(performances) AS BIGINT) AS performances,
       min(a) AS first_date, max(b) AS last_date
FROM x JOIN docs_of d ON d.title_key = x.title_key AND d.composer_key IS NOT DISTINCT FROM x.composer_key
GROUP BY ALL
"""


def concerts_per_orchestra_season(spark: SparkSession, base_dir: str) -> DataFrame:
    """Programs and concerts per orchestra and season (string leaves, uncut)."""
    docs = _current(spark, base_dir)
    concerts = leaf_array("doc", "concerts")
    rows = docs.select(leaf_string("doc", "orchestra").alias("orchestra"),
                       leaf_string("doc", "season").alias("season"),
                       F.when(concerts.isNull(), F.lit(0)).otherwise(F.size(concerts)).alias("_n"))
    return rows.groupBy("orchestra", "season").agg(
        F.count(F.lit(1)).alias("programs"), F.sum("_n").cast("bigint").alias("concerts"))


CONCERTS_PER_ORCHESTRA_SEASON_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + """
SELECT CASE WHEN json_type(j, '$.orchestra') = 'VARCHAR' THEN json_extract_string(j, '$.orchestra') END AS orchestra,
       CASE WHEN json_type(j, '$.season') = 'VARCHAR' THEN json_extract_string(j, '$.season') END AS season,
       count(*) AS programs,
       CAST(sum(CASE WHEN json_type(j, '$.concerts') = 'ARRAY' THEN json_array_length(j, '$.concerts') ELSE 0 END)
            AS BIGINT) AS concerts
FROM cur GROUP BY 1, 2
"""


def approx_distinct_works_per_orchestra(spark: SparkSession, base_dir: str,
                                        relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct work ids per orchestra (HyperLogLog++ sketches,
    merged map-side, so a dominant orchestra costs one small sketch per task).
    An orchestra whose programs list no works has 0."""
    works = _work_elements(_current(spark, base_dir), F.explode_outer).select(
        leaf_string("doc", "orchestra").alias("orchestra"), leaf_string("work", "ID").alias("_work"))
    return (works.where(F.col("orchestra").isNotNull()).groupBy("orchestra")
            .agg(F.approx_count_distinct("_work", relative_error).cast("bigint").alias("approx_works")))


# Keys each level of a program document declares; arrays are the nested levels.
DECLARED_KEYS = {
    "document": ["id", "programID", "orchestra", "season", "concerts", "works"],
    "concert": ["Date", "eventType", "Venue", "Location", "Time"],
    "work": ["ID", "workTitle", "composerName", "conductorName", "movement", "interval", "soloists"],
    "soloist": ["soloistName", "soloistRoles", "soloistInstrument"],
}
DECLARED_ARRAYS = {"document": ["concerts", "works"], "work": ["soloists"]}


def _at_level(level: str, objects: F.Column) -> F.Column:
    return F.transform(objects, lambda obj: F.struct(F.lit(level).alias("level"), obj.alias("obj")))


def program_document_key_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys the declared document layout does not expect, and declared leaves
    holding numbers, booleans, objects or arrays, over every parseable
    document (copies included)."""
    docs = valid_documents(Feeds(spark, base_dir).program_documents)
    works = leaf_array("doc", "works")
    levels = {"document": F.array("doc"), "concert": leaf_array("doc", "concerts"), "work": works,
              "soloist": F.flatten(F.array_compact(F.transform(works, lambda work: leaf_array(work, "soloists"))))}
    # The objects of all levels come from one row, so that a body is parsed once.
    objects = F.flatten(F.array_compact(F.array(*[_at_level(level, found) for level, found in levels.items()])))
    entries = docs.select("doc_id", F.inline(objects)).select(
        "doc_id", "level", F.explode(object_entries("obj")).alias("key", "value"))
    declared = F.lit(False)
    as_array = F.lit(False)
    for level, keys in DECLARED_KEYS.items():
        declared = declared | ((F.col("level") == level) & F.col("key").isin(*keys))
    for level, keys in DECLARED_ARRAYS.items():
        as_array = as_array | ((F.col("level") == level) & F.col("key").isin(*keys))
    jtype = json_type_name(F.col("value"))
    classified = entries.select(
        "doc_id", "level", "key",
        F.when(~declared, F.lit("unknown_key"))
         .when(~as_array & jtype.isin("number", "boolean", "object", "array"), F.lit("non_string"))
         .alias("kind"),
        F.when(declared, jtype).alias("json_type")).where(F.col("kind").isNotNull())
    per_doc = classified.groupBy("level", "key", "kind", "json_type", "doc_id").agg(
        F.count(F.lit(1)).alias("_n"))
    return per_doc.groupBy("level", "key", "kind", "json_type").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("_n").cast("bigint").alias("occurrences"))


def _drift_sql() -> str:
    def typ(o: str) -> str:
        return (f"CASE json_type({o}, '$.\"' || k || '\"') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' "
                f"WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END")
    declared = " OR ".join(
        f"(level = '{lvl}' AND k IN ({', '.join(repr(k) for k in keys)}))" for lvl, keys in DECLARED_KEYS.items())
    arrays = " OR ".join(
        f"(level = '{lvl}' AND k IN ({', '.join(repr(k) for k in keys)}))" for lvl, keys in DECLARED_ARRAYS.items())
    return "WITH " + _PARSEABLE_CTE + f""",
c AS (SELECT doc_id, unnest({_sql_array('j', 'concerts')}) AS o FROM parseable),
w AS (SELECT doc_id, unnest({_sql_array('j', 'works')}) AS o FROM parseable),
s AS (SELECT doc_id, unnest({_sql_array('o', 'soloists')}) AS o FROM w),
objs AS (
    SELECT doc_id, 'document' AS level, j AS o FROM parseable
    UNION ALL SELECT doc_id, 'concert', o FROM c WHERE json_type(o) = 'OBJECT'
    UNION ALL SELECT doc_id, 'work', o FROM w WHERE json_type(o) = 'OBJECT'
    UNION ALL SELECT doc_id, 'soloist', o FROM s WHERE json_type(o) = 'OBJECT'
),
e AS (SELECT doc_id, level, o, unnest(json_keys(o)) AS k FROM objs),
t AS (SELECT doc_id, level, k, ({declared}) AS declared, ({arrays}) AS is_array, {typ('o')} AS jt FROM e),
x AS (
    SELECT doc_id, level, k AS key, 'unknown_key' AS kind, CAST(NULL AS VARCHAR) AS json_type FROM t
    WHERE NOT declared
    UNION ALL
    SELECT doc_id, level, k, 'non_string', jt FROM t
    WHERE declared AND NOT is_array AND jt IN ('number', 'boolean', 'object', 'array')
)
SELECT level, key, kind, json_type, count(DISTINCT doc_id) AS documents, count(*) AS occurrences
FROM x GROUP BY ALL
"""


PROGRAM_DOCUMENT_KEY_DRIFT_SQL = _drift_sql()
