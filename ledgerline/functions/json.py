"""JSON leaves read from parsed (variant) documents.

Documents are parsed once into Spark's binary variant form; leaves are then
looked up by exact, case-sensitive key. A leaf's kind decides its text: a
string gives its value, a number or boolean its JSON text, and a missing
key, JSON null, object or array gives NULL.

Spark's parser keeps a number's value but not its text (1.50 becomes 1.5). So before
parsing, every number becomes a string that starts with ``NUMBER_MARK``; the functions
here treat such strings as numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER_MARK = "\x01"
# A number as JSON writes it, alone between other signs.
NUMBER = r"(?<![\w.+\-])-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+\-]?\d+)?(?![\w.+\-])"
# These stand for an escaped quote and backslash. JSON text can't have them itself.
HIDDEN_QUOTE, HIDDEN_BACKSLASH = "\x02", "\x03"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numbers_as_text(text: Column | str) -> Column:
    """JSON text with each number as a string that starts with ``NUMBER_MARK``. Text that
    isn't valid JSON stays invalid."""
    text = _col(text)
    hidden = F.replace(F.replace(text, F.lit("\\\\"), F.lit(HIDDEN_BACKSLASH)), F.lit('\\"'), F.lit(HIDDEN_QUOTE))
    # Every other part between quotes lies outside strings.
    parts = F.transform(F.split(hidden, '"'), lambda part, place: F.when(
        place % 2 == 0, F.regexp_replace(part, NUMBER, r'"\\u0001$0"')).otherwise(part))
    shown = F.replace(F.replace(F.array_join(parts, '"'), F.lit(HIDDEN_QUOTE), F.lit('\\"')), F.lit(HIDDEN_BACKSLASH), F.lit("\\\\"))
    return F.when(text.rlike(f"[{HIDDEN_QUOTE}{HIDDEN_BACKSLASH}]"), text).otherwise(shown)


def with_parsed(rows: DataFrame, name: str, text: Column) -> DataFrame:
    """``rows`` with the JSON text parsed for the functions here; NULL if it is malformed.
    Of a repeated key, the last value counts, as in most parsers."""
    conf, setting = rows.sparkSession.conf, "spark.sql.variant.allowDuplicateKeys"
    before = conf.get(setting)
    conf.set(setting, "true")  # read when the column is added
    try:
        return rows.withColumn(name, F.try_parse_json(numbers_as_text(text)))
    finally:
        conf.set(setting, before)


def leaf(parent: Column | str, key: str) -> Column:
    """The variant value under ``key`` of an object (SQL NULL when missing)."""
    return F.try_variant_get(_col(parent), f"$.{key}", "variant")


def json_kind(value: Column) -> Column:
    """Kind of a variant value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    VOID (JSON null), OBJECT<...> or ARRAY<...>; NULL when absent."""
    return F.schema_of_variant(value)


def json_type_name(value: Column) -> Column:
    """JSON type name of a variant value: string, number, boolean, null,
    object or array."""
    kind = json_kind(value)
    return (F.when(_is_number(value), "number")
            .when(kind == "STRING", "string")
            .when(kind == "BOOLEAN", "boolean")
            .when(kind == "VOID", "null")
            .when(kind.startswith("OBJECT"), "object")
            .when(kind.startswith("ARRAY"), "array"))


def _is_number(value: Column) -> Column:
    return (json_kind(value) == "STRING") & F.try_variant_get(value, "$", "string").startswith(NUMBER_MARK)


def leaf_text(parent: Column | str, key: str) -> Column:
    """Text of a scalar leaf: strings as they are, numbers and booleans as
    their JSON text; NULL for a missing key, null, object or array."""
    value = leaf(parent, key)
    text = F.try_variant_get(value, "$", "string")
    return (F.when(_is_number(value), F.substr(text, F.lit(2)))
            .when(json_kind(value).isin("STRING", "BOOLEAN"), text))


def has_text(parent: Column | str, key: str) -> Column:
    """Whether :func:`leaf_text` isn't NULL."""
    return F.coalesce(json_kind(leaf(parent, key)).isin("STRING", "BOOLEAN"), F.lit(False))


def leaf_string(parent: Column | str, key: str) -> Column:
    """A leaf only when it is a JSON string, else NULL."""
    value = leaf(parent, key)
    return F.when((json_kind(value) == "STRING") & ~_is_number(value), F.try_variant_get(value, "$", "string"))


def leaf_array(parent: Column | str, key: str) -> Column:
    """An array leaf as array<variant>; NULL when missing or not an array."""
    return F.try_variant_get(_col(parent), f"$.{key}", "array<variant>")


def object_entries(value: Column | str) -> Column:
    """An object as map<string, variant> (NULL when not an object)."""
    return F.try_variant_get(_col(value), "$", "map<string,variant>")
