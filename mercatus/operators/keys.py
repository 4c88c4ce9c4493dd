"""Join-key helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def spread_null_key(key, *row_identity) -> Column:
    """Join key that never matches when ``key`` is NULL.

    Rows without a key would otherwise all hash to one shuffle partition in
    an outer join. Giving each such row a unique, unmatched key (prefixed by
    a control character that no real key holds) spreads them evenly.
    """
    k = F.col(key) if isinstance(key, str) else key
    ident = F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("")) if isinstance(c, str) else c
                                   for c in row_identity])
    return F.coalesce(k, F.concat(F.lit("\u0000"), ident))
