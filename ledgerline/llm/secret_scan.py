"""Scan for credentials through a trigram index.

Running every rule's regular expression over every text is wasteful when few texts
can match. From each expression follows a condition on trigrams that any match must
contain: all of some groups, where a group is fulfilled by any one of its literal
strings with all of that string's trigrams. The index lists, for each such trigram,
the documents that contain it. Intersecting these postings gives the candidates of a
rule, and only those are scanned with its expression. A rule without mandatory
trigrams, such as a run of hex digits, is checked on every text.

Spans are in code points, end exclusive, leftmost and non-overlapping within a rule.
Null counts as empty text. Each input row gives one result row, repeated rows too.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from re import _constants as op
from re import _parser as regex
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_corpus, whole_text


class Rule(NamedTuple):
    """A secret's expression. A match counts if ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
MOST_STRINGS = 64

# A rule's condition: groups of alternative strings, each as its trigrams.
Condition = list[set[frozenset[str]]]


def literal_strings(node: tuple) -> list[str] | None:
    """All strings that a piece of an expression can match, in lower case, or None
    if they are many."""
    kind, value = node
    if kind is op.LITERAL:
        return [chr(value).lower()]
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return sorted({chr(v).lower() for _, v in value})
    if kind is op.SUBPATTERN:
        return joined_strings(value[-1])
    if kind is op.BRANCH:
        found = [joined_strings(branch) for branch in value[1]]
        return None if None in found else sorted({s for strings in found for s in strings})
    if kind is op.MAX_REPEAT and value[1] == 1:
        inner = joined_strings(value[2])
        return inner if value[0] or inner is None else ["", *inner]
    return None


def joined_strings(nodes: Sequence[tuple]) -> list[str] | None:
    strings = [""]
    for node in nodes:
        more = literal_strings(node)
        if more is None or len(strings) * len(more) > MOST_STRINGS:
            return None
        strings = [a + b for a, b in product(strings, more)]
    return strings


def trigram_condition(pattern: str) -> Condition:
    """What the trigrams of any matching text must fulfil; empty if nothing is mandatory."""
    groups: Condition = []
    strings = [""]

    def close() -> None:
        if all(len(s) >= 3 for s in strings):
            choices = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
            groups.append({c for c in choices if not any(other < c for other in choices)})

    for node in regex.parse(pattern):
        more = literal_strings(node)
        if more is not None and len(strings) * len(more) <= MOST_STRINGS:
            strings = [a + b for a, b in product(strings, more)]
        else:
            close()
            strings = more or [""]
    close()
    return groups


def row_key(text: Column) -> Column:
    """Tells rows apart in the index. Rows that share a key by chance are only scanned once more."""
    return F.xxhash64("doc_id", text)


def candidates(docs: DataFrame, conditions: dict[str, Condition]) -> DataFrame:
    """``key`` and the ``rules`` whose condition the row's text fulfils."""
    spark = docs.sparkSession
    terms = [(gram, rule, group, choice, len(grams)) for rule, groups in conditions.items()
             for group, choices in enumerate(groups) for choice, grams in enumerate(sorted(map(sorted, choices))) for gram in grams]
    gram_list = sorted({term[0] for term in terms})
    postings = (docs.withColumn("low", F.lower("text")).select(
        "key", F.explode(F.array_compact(F.array(*(F.when(F.contains("low", F.lit(g)), F.lit(g)) for g in gram_list)))).alias("gram")))
    columns = ("gram", "rule", "part", "choice", "grams")
    place = (F.col("id") + 1).cast("int")
    wanted = spark.range(len(terms)).select(
        *(F.element_at(F.lit(list(values)), place).alias(name) for name, values in zip(columns, zip(*terms))))
    totals = F.create_map(*(F.lit(x) for rule, groups in conditions.items() for x in (rule, len(groups))))
    complete = (postings.join(F.broadcast(wanted), "gram")
                .groupBy("key", "rule", "part", "choice", "grams").agg(F.count_distinct("gram").alias("found"))
                .where("found = grams"))
    return (complete.groupBy("key", "rule").agg(F.count_distinct("part").alias("parts"))
            .where(F.col("parts") == totals[F.col("rule")])
            .groupBy("key").agg(F.collect_set("rule").alias("rules")))


def spans_of(text: Column, rule: Rule, rank: int) -> Column:
    """The rule's matches as an array of (start, rank, end). The expression splits the
    text, so a match starts after all earlier matches and the pieces between them."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    measured = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    lengths = F.arrays_zip(
        F.transform(F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(matches)), F.length).alias("gap"),
        F.transform(matches, F.length).alias("size"), F.transform(measured, F.length).alias("counts"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def step(done: Column, match: Column) -> Column:
        begin = done["at"] + match["gap"]
        end = begin + match["size"]
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(match["counts"] >= rule.least, F.array_append(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    return F.when(F.size(matches) > 0, F.aggregate(lengths, start, step, lambda done: done["spans"])).otherwise(none)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``doc_id`` and ``spans``, an array of (start, rank, end) in order, where rank is
    the rule's place in ``rules``."""
    conditions = {rule.kind: condition for rule in rules if (condition := trigram_condition(rule.pattern))}
    text = whole_text()
    keyed = docs.select("doc_id", text.alias("text"), row_key(text).alias("key"))
    marked = keyed.join(candidates(keyed, conditions), "key", "left")
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    found = [F.when(F.array_contains("rules", rule.kind), spans_of(F.col("text"), rule, rank)).otherwise(none)
             if rule.kind in conditions else spans_of(F.col("text"), rule, rank) for rank, rule in enumerate(rules)]
    return marked.select("doc_id", F.array_sort(F.concat(*found)).alias("spans"))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of the secrets in each stored document."""
    rules = BASE_RULES + MORE_RULES
    kinds = F.array(*(F.lit(rule.kind) for rule in rules))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(rank: int) -> Column:
        return F.size(F.filter(spans, lambda s: s["rank"] == rank)).cast("long")

    spans = F.col("spans")
    counts = [count(rank).alias(f"n_{rule.kind}") for rank, rule in enumerate(BASE_RULES)]
    return find_secrets(read_corpus(spark, base_dir).select("doc_id", "text"), rules).select(
        "doc_id", *counts,
        F.sha2(written(F.filter(spans, lambda s: s["rank"] < len(BASE_RULES))), 256).alias("base_sha256"),
        written(spans).alias("spans"))
