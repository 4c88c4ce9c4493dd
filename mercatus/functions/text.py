"""Text cleaning: landed cells use '' and NULL alike for absent values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace to strip from cell edges: ASCII whitespace and the no-break space.
EDGE_SPACE = " \t\n\r\f\u000b\u00a0"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c) -> Column:
    """Trim whitespace (tabs and no-break spaces too) from both ends."""
    return F.trim(_col(c), F.lit(EDGE_SPACE))


def clean_text(c) -> Column:
    """Trimmed text with blank turned into NULL, so joins treat both alike.

    Written with ``when``: Spark computes ``nullif`` in a step of its own, which
    keeps it from reading single fields of the other columns.
    """
    text = strip_text(c)
    return F.when(text != "", text)


def norm_key(c) -> Column:
    """Lower-cased key with spaces, hyphens and underscores removed."""
    return F.regexp_replace(F.lower(_col(c)), r"[\s _\-]", "")
