"""Cleaning and deduplication steps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliogrid.functions.values import bounded
from heliogrid.schemas import MAXIMA


def apply_bounds(df: DataFrame, columns: Sequence[str], maxima: Mapping[str, float] = MAXIMA) -> DataFrame:
    """Negative values become 0 and values above their maximum become NULL,
    in one projection. Listed columns absent from ``df`` are skipped; a column
    without a maximum is only clipped."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: bounded(c, maxima.get(c)) for c in present})


def dedup_mean(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per non-NULL key with the mean of each column (NULLs skipped).

    Other columns are dropped. The mean is a partial aggregate, so a hot key is
    combined on the map side before the shuffle.
    """
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys).agg(*[F.avg(c).alias(c) for c in columns])


def dedup_auto(df: DataFrame, keys: Sequence[str], order_by: str | None = None) -> DataFrame:
    """One row per non-NULL key: numeric columns averaged, others take their
    first non-NULL value in ``order_by`` order (required when such columns exist)."""
    others = [f for f in df.schema.fields if f.name not in keys and f.name != order_by]
    non_numeric = [f.name for f in others if not isinstance(f.dataType, T.NumericType)]
    if non_numeric and order_by is None:
        raise ValueError(f"order_by is required to pick first values of {non_numeric}")
    aggs = []
    for f in others:
        if isinstance(f.dataType, T.NumericType):
            aggs.append(F.avg(f.name).alias(f.name))
        else:
            masked_order = F.when(F.col(f.name).isNotNull(), F.col(order_by))
            aggs.append(F.min_by(f.name, masked_order).alias(f.name))
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys).agg(*aggs)


def find_duplicates(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Rows whose key already occurred earlier in ``order_by`` order.

    NULL keys equal each other. Instead of a window over each key (which puts
    a hot key into one task), the first occurrence per key is found with a
    partial ``min`` aggregate and the rows are joined back on the key; the
    join is a many-to-one equi-join whose skewed keys adaptive execution splits.
    """
    order = F.struct(*[F.col(c) for c in order_by])
    firsts = df.groupBy(*keys).agg(F.min(order).alias("_first")).select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], "_first"
    )
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(F.col(f"_key{i}"))
        cond = c if cond is None else cond & c
    joined = df.join(firsts, cond, "inner")
    out = joined.where(F.struct(*[F.col(c) for c in order_by]) != F.col("_first"))
    return out.select(*df.columns)
