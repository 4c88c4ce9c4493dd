"""Date cells written in several formats, read as UTC instants.

Accepted shapes (after trimming): 'yyyy-MM-ddTHH:mm:ss' or
'yyyy-MM-dd HH:mm:ss', optionally with a fraction (dropped), followed by
'Z', ' UTC', nothing, or a '+hh:mm'/'-hh:mm' offset; and the dates
'yyyy-MM-dd', 'yyyy/MM/dd', 'MM/dd/yyyy' and day-first 'dd.MM.yyyy' meaning
midnight UTC. Anything else, and impossible dates, read as NULL.

Each shape is recognised by a regular expression and parsed with its own
strict pattern, so impossible dates give NULL; an offset is then
subtracted to get UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercatus.functions.text import _col, strip_text

_DATETIME = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z| UTC|[+-]\d{2}:\d{2})?$"
_ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})$"
_SLASH_YMD = r"^(\d{4})/(\d{2})/(\d{2})$"
_SLASH_MDY = r"^(\d{2})/(\d{2})/(\d{4})$"
_DOTTED_DMY = r"^(\d{2})\.(\d{2})\.(\d{4})$"


def _local(s: Column) -> Column:
    """Wall-clock timestamp of a trimmed cell whose shape is recognised."""
    return (F.when(s.rlike(_DATETIME),
                   F.try_to_timestamp(F.translate(F.substring(s, 1, 19), "T", " "), F.lit("yyyy-MM-dd HH:mm:ss")))
            .when(s.rlike(_ISO_DATE), F.try_to_timestamp(s, F.lit("yyyy-MM-dd")))
            .when(s.rlike(_SLASH_YMD), F.try_to_timestamp(s, F.lit("yyyy/MM/dd")))
            .when(s.rlike(_SLASH_MDY), F.try_to_timestamp(s, F.lit("MM/dd/yyyy")))
            .when(s.rlike(_DOTTED_DMY), F.try_to_timestamp(s, F.lit("dd.MM.yyyy"))))


def _offset_seconds(s: Column) -> Column:
    zone = F.regexp_extract(s, r"([+-])(\d{2}):(\d{2})$", 0)
    secs = F.substring(zone, 2, 2).cast("int") * 3600 + F.substring(zone, 5, 2).cast("int") * 60
    return F.when(zone == "", F.lit(0)).when(zone.startswith("-"), -secs).otherwise(secs)


def parse_stripped_timestamp(s: Column) -> Column:
    """Timestamp (UTC) of an already trimmed date cell; NULL if unreadable.

    Pass a column reference: the cell is referenced several times.
    """
    local = _local(s)
    has_zone = s.rlike(r"\d{2}:\d{2}:\d{2}(\.\d+)?[+-]\d{2}:\d{2}$")
    return F.when(has_zone, F.timestamp_seconds(F.unix_seconds(local) - _offset_seconds(s))).otherwise(local)


def with_timestamp(df: DataFrame, source, out: str) -> DataFrame:
    """Add column ``out``: the UTC timestamp read from date cell ``source``."""
    return df.withColumn(out, parse_utc_timestamp(source))


def parse_utc_timestamp(c) -> Column:
    """Column form of :func:`with_timestamp` for use inside a single select."""
    return parse_stripped_timestamp(strip_text(_col(c)))


def parse_iso_utc(c) -> Column:
    """ISO-8601 instant from an API document ('...Z' or with an offset)."""
    return parse_utc_timestamp(c)
