"""Time-series steps: hourly resampling on a per-key grid and time interpolation.

Plan shape. Readings are dealt out by key and hour and then aggregated (exact
timestamp, then hour) where they are, so a hot key is spread over its hours. Only the
hourly rows, at most one per key and hour, reach the per-key windows, so a
window partition is bounded by the key's span in hours rather than by its
raw row count. Missing grid hours are generated from each present hour up to
the next present one (``lead`` + ``sequence``), so no grid table has to be
built and joined; interpolation neighbours come from windows over the present
hours only, all in one order, so each key is sorted once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliogrid.functions.time import add_hours, hour_floor

# Hours that one row generates at a time. A gap is first cut into stretches of
# this length, so that no array grows with it.
STRETCH_HOURS = 1000
HOUR = 3_600_000_000  # microseconds


def hourly_means(df: DataFrame, keys: Sequence[str], ts: str, columns: Sequence[str]) -> DataFrame:
    """Mean per key and UTC hour ``[h, h+1)``, labelled ``h`` (NULLs skipped)."""
    return (
        df.groupBy(*keys, hour_floor(ts).alias(ts))
        .agg(*[F.avg(c).alias(c) for c in columns])
    )


def deal_out(df: DataFrame, *columns: str) -> DataFrame:
    """Rows dealt out by ``columns`` into as many partitions as shuffles have here.

    Without a number, Spark merges partitions up to a size in bytes. Narrow rows
    take few, but each needs room of its own where it is a group.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def by_hour(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Rows dealt out by key and UTC hour, with that hour as ``_hour``. Rows with a
    NULL key or time are left out.

    For means of rows that seldom share a key and time. Aggregating these before a
    shuffle merges hardly any, but holds each task's whole input in memory, and a
    compact file has many millions of rows.
    """
    known = reduce(and_, [F.col(c).isNotNull() for c in (*keys, ts)])
    return deal_out(df.where(known).withColumn("_hour", hour_floor(ts)), *keys, "_hour")


def _last_hour(keys: Sequence[str], ts: str) -> Column:
    """The hour before the next present one, in microseconds since 1970."""
    nxt = F.lead(ts).over(Window.partitionBy(*keys).orderBy(ts))
    return F.coalesce(F.unix_micros(nxt) - HOUR, F.unix_micros(F.col(ts)))


def _with_hours(staged: DataFrame, ts: str) -> DataFrame:
    """One row per hour from each present hour, kept as ``_present``, to its
    ``_last`` one."""
    starts = F.sequence(F.unix_micros("_present"), F.col("_last"), F.lit(STRETCH_HOURS * HOUR))
    cut = staged.withColumnRenamed(ts, "_present").withColumn("_start", F.explode(starts))
    hours = F.sequence("_start", F.least(F.col("_start") + (STRETCH_HOURS - 1) * HOUR, F.col("_last")), F.lit(HOUR))
    return cut.withColumn("_at", F.explode(hours)).withColumn(ts, F.timestamp_micros("_at")).drop("_start", "_last", "_at")


def fill_hour_grid(
    hourly: DataFrame,
    keys: Sequence[str],
    ts: str,
    columns: Sequence[str],
) -> DataFrame:
    """Adds a NULL-valued row for every empty hour between a key's first and
    last hour. ``hourly`` must have one row per key and hour."""
    exploded = _with_hours(hourly.select(*keys, ts, *columns, _last_hour(keys, ts).alias("_last")), ts)
    own = F.col(ts) == F.col("_present")
    return exploded.select(*keys, ts, *[F.when(own, F.col(c)).alias(c) for c in columns])


def _interpolated(value: Column, t: Column, prev: Column, nxt: Column) -> Column:
    t0, v0 = prev.getField("t"), prev.getField("v")
    t1, v1 = nxt.getField("t"), nxt.getField("v")
    return (
        F.when(value.isNotNull(), value)
        .when(prev.isNull(), F.lit(None).cast("double"))
        .when(nxt.isNull(), v0)
        .otherwise(v0 + (v1 - v0) * (t - t0) / (t1 - t0))
    )


def regularize_hourly(
    hourly: DataFrame,
    keys: Sequence[str],
    ts: str,
    columns: Sequence[str],
    interpolate: bool = True,
) -> DataFrame:
    """Per key: every hour from the first to the last present hour, with
    measures linearly interpolated in time when ``interpolate`` is set.

    A NULL between known points (t0, v0) and (t1, v1) gets
    v0 + (v1 - v0)(t - t0)/(t1 - t0), whatever the gap length; before the
    first known value it stays NULL; after the last it repeats that value.
    Each measure has its own neighbours. ``hourly`` has one row per key and hour.
    """
    if not interpolate:
        return fill_hour_grid(hourly, keys, ts, columns)

    micros = F.unix_micros(F.col(ts))
    window = Window.partitionBy(*keys).orderBy(ts)
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = {c: F.when(F.col(c).isNotNull(), F.struct(micros.alias("t"), F.col(c).alias("v"))) for c in columns}
    # The next known value comes from ``lead``, so that one order serves both directions.
    by = ", ".join(f"`{k}`" for k in keys)
    after = f"OVER ({f'PARTITION BY {by} ' if keys else ''}ORDER BY `{ts}`)"
    staged = hourly.select(*keys, ts, *columns, *[v.alias(f"_known_{c}") for c, v in known.items()]).select(
        *keys,
        ts,
        *columns,
        _last_hour(keys, ts).alias("_last"),
        *[F.last(f"_known_{c}", ignorenulls=True).over(running).alias(f"_prev_{c}") for c in columns],
        *[F.expr(f"lead(`_known_{c}`) IGNORE NULLS {after}").alias(f"_next_{c}") for c in columns],
    )
    exploded = _with_hours(staged, ts)
    own = F.col(ts) == F.col("_present")
    t = F.unix_micros(F.col(ts))
    out = []
    for c in columns:
        value = F.when(own, F.col(c))
        out.append(_interpolated(value, t, F.col(f"_prev_{c}"), F.col(f"_next_{c}")).alias(c))
    return exploded.select(*keys, ts, *out)


def regularize_series(
    readings: DataFrame,
    keys: Sequence[str],
    ts: str,
    columns: Sequence[str],
    interpolate: bool = True,
) -> DataFrame:
    """Readings to a gap-free hourly series per key.

    (1) mean per key and exact timestamp, (2) mean of those means per hour,
    (3) every hour of the key's own span, (4) time interpolation. Rows with a
    NULL key or time are ignored. Values 10 and 30 at 09:00 and 50 at 09:30
    give 35 at 09:00, a mean of means.
    """
    near = by_hour(readings.select(*keys, ts, *columns), keys, ts)
    exact = near.groupBy(*keys, "_hour", ts).agg(*[F.avg(c).alias(c) for c in columns])
    hourly = exact.groupBy(*keys, F.col("_hour").alias(ts)).agg(*[F.avg(c).alias(c) for c in columns])
    return regularize_hourly(hourly, keys, ts, columns, interpolate)


def sum_per_hour(df: DataFrame, ts: str, columns: dict[str, str]) -> DataFrame:
    """Sum over keys per hour; a measure whose values are all NULL sums to 0.

    ``columns`` maps each input column to its output name.
    """
    return df.groupBy(ts).agg(
        *[F.coalesce(F.sum(src), F.lit(0.0)).alias(dst) for src, dst in columns.items()]
    )
