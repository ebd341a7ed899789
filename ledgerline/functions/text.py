"""Text clean-up and width rules."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters treated as white space: Python's str.isspace() set, written as
# a Java regular-expression class.
WHITESPACE_CLASS = (r"[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cut(value: Column | str, width: int) -> Column:
    """Keep the first ``width`` code points (Spark counts characters as code points)."""
    return F.substring(_col(value), 1, width)


def code_points(value: Column | str) -> Column:
    """Length in Unicode code points, as stored (no trimming or normalisation)."""
    return F.char_length(_col(value))


def trim_space(value: Column | str) -> Column:
    """Remove surrounding white space (Unicode white space, not only blanks)."""
    return F.regexp_replace(_col(value), rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def collapse_space(value: Column | str) -> Column:
    """Collapse white-space runs to one blank and trim the ends."""
    return trim_space(F.regexp_replace(_col(value), rf"{WHITESPACE_CLASS}+", " "))


def nfc(value: Column | str) -> Column:
    """Unicode NFC composition. Spark has no built-in for it, so this is a
    vectorised (Arrow-batched) pandas function; plain ASCII values, which are
    NFC already, are passed through untouched."""
    # defined here so that it travels to the Python workers with the plan
    @F.pandas_udf(T.StringType())
    def compose(values: pd.Series) -> pd.Series:
        import unicodedata
        return values.map(lambda s: s if not isinstance(s, str) or s.isascii()
                          else unicodedata.normalize("NFC", s))

    col = _col(value)
    return F.when(col.rlike(r"^[\x00-\x7f]*$"), col).otherwise(compose(col))


def email_key(value: Column | str) -> Column:
    """Comparable email form: surrounding white space removed, lower-cased;
    empty becomes NULL."""
    key = F.lower(trim_space(value))
    return F.when(key != "", key)


def name_key(value: Column | str) -> Column:
    """Comparable name form: NFC, white-space runs collapsed, trimmed."""
    return collapse_space(nfc(value))
