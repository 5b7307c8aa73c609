"""One row per key, chosen by an explicit order, as a partial aggregation.

``groupBy(key).agg(min(struct(order..., rest...)))`` combines map-side before
the shuffle, so a hot key costs one partial row per task instead of a single
task holding all of its rows (as ``row_number`` over a window would).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    keep: Sequence[str] | None = None,
    largest: bool = False,
) -> DataFrame:
    """Keep, per key, the row with the smallest (or largest) ``order`` tuple.

    Remaining columns break ties, so the choice is deterministic. Nulls in an
    order expression sort first.
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c not in keys]
    order_fields = [o.alias(f"__o{i}") for i, o in enumerate(order)]
    packed = F.struct(*order_fields, *[F.col(c) for c in keep])
    pick = F.max(packed) if largest else F.min(packed)
    return df.groupBy(*keys).agg(pick.alias("__pick")).select(*keys, *[F.col(f"__pick.{c}").alias(c) for c in keep])


def distinct_on(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop copies: rows equal in ``keys`` are promised to be equal throughout."""
    return df.dropDuplicates(list(keys))
