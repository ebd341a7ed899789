"""Date and time literals that do not depend on any time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(value: dt.datetime) -> Column:
    """A timestamp without zone, built from text so that neither the Python
    process's zone nor the session's zone can shift it."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
