"""Money cells written in mixed locales.

Rules: spaces, no-break spaces and apostrophes are dropped; parentheses
around the value or a leading minus make it negative. When both ',' and '.'
occur, the later one is the decimal mark and the other groups thousands.
When only one kind occurs, its last occurrence is the decimal mark only if
exactly one or two digits follow it; otherwise every occurrence groups
thousands, so '1.234' and '1,234' both read as 1234. What remains must be
digits with at most one decimal mark, else the cell is malformed.

The parser is written as one compact expression over the cleaned cell:
filters on its result are pushed into scans and projections, where the
expression is inlined, so its size matters more than its elegance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercatus.functions.text import _col

MONEY = "decimal(18,4)"


def amount_parts(c) -> tuple[Column, Column, Column]:
    """(value decimal(18,4), blank, ok) Columns for one money cell."""
    raw = _col(c)
    s = F.regexp_replace(raw, r"[\s \u00a0']", "")
    blank = raw.isNull() | (s == "")
    shape_ok = s.rlike(r"^(\(-?[0-9.,]+\)|-?[0-9.,]+)$")
    negative = s.rlike(r"^[(-]")
    digits = F.translate(s, "()-", "")
    both = (F.instr(digits, ",") > 0) & (F.instr(digits, ".") > 0)
    tail = F.length(F.regexp_extract(digits, r"[.,]([0-9]*)$", 1))
    keep_mark = both | tail.isin(1, 2)
    normalised = (F.when(~keep_mark, F.translate(digits, ",.", ""))
                  .when(digits.rlike(r",[0-9]*$"), F.translate(F.translate(digits, ".", ""), ",", "."))
                  .otherwise(F.translate(digits, ",", "")))
    readable = shape_ok & normalised.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$")
    magnitude = F.when(readable, normalised.try_cast(MONEY))
    value = F.when(negative, -magnitude).otherwise(magnitude).cast(MONEY)
    return value, blank, F.coalesce(value.isNotNull(), F.lit(False))


def with_amount(df: DataFrame, source: str, out: str) -> DataFrame:
    """Add ``out`` (decimal(18,4)), ``out_ok`` and ``out_blank`` for cell ``source``.

    ``out_blank`` is true for NULL or whitespace-only cells, ``out_ok`` when
    the cell is non-blank and readable; ``out`` is NULL unless ``out_ok``.
    """
    return df.withColumns(amount_columns(source, out))


def amount_columns(source, out: str) -> dict[str, Column]:
    """``{out, out_blank, out_ok}`` expressions for one money cell, for ``withColumns``."""
    value, blank, ok = amount_parts(source)
    return {out: value, f"{out}_blank": blank, f"{out}_ok": ok}


def parse_plain_decimal(c) -> Column:
    """A plain decimal such as '12.50' or '-3'; NULL when not readable."""
    s = F.regexp_replace(_col(c), r"^[\s ]+|[\s ]+$", "")
    return F.when(s.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), s.try_cast(MONEY))
