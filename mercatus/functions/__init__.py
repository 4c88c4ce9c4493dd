"""Column expressions shared by the jobs. All are JVM-side expressions."""

from mercatus.functions.amounts import parse_plain_decimal, with_amount
from mercatus.functions.text import clean_text, norm_key, strip_text
from mercatus.functions.timestamps import parse_iso_utc, parse_utc_timestamp

__all__ = [
    "with_amount", "parse_plain_decimal",
    "clean_text", "norm_key", "strip_text", "parse_iso_utc", "parse_utc_timestamp",
]
