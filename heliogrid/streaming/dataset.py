"""The hourly dataset kept current as files land, rewriting only changed days.

Three tables, each partitioned by UTC day:

- ``regional_means``   per region and hour, the mean of exact-timestamp means (no grid)
- ``regional_series``  per region, the gap-free interpolated hourly series
- ``hourly``           the dataset itself

A new reading changes its region's series only between the last hour known
before it and the first one known after it, as that is how far interpolation
reaches. Each batch therefore recomputes, for every region it touches, the hours
between these two, and then the dataset rows of the days that hold them or a new
national or irradiance point. Days whose rows come out the same keep their files.

All of this follows from the parsed rows and from hours that the batch does not
reach, never from what an earlier attempt at it has written. So a batch that
failed half-way can be repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliogrid.functions.time import hour_floor, utc_date
from heliogrid.operators.cleaning import dedup_mean
from heliogrid.operators.timeseries import hourly_means, regularize_hourly
from heliogrid.plans import hourly as H
from heliogrid.session import materialize
from heliogrid.streaming.ingest import ingest_batch, read_parsed
from heliogrid.streaming.sources import feed_files_stream, landing_stream, run_to_end
from heliogrid.streaming.tables import DayTable

REGIONAL = "region string, timestamp timestamp, solar_production_mw double, consumption_mw double"
DATASET = ("timestamp timestamp, solar_production_mw double, ghi double, dni double, dhi double, "
           "solar_production_mw_csv double, consumption_mw double")


class DatasetState:
    def __init__(self, spark: SparkSession, root: str):
        self.means = DayTable(spark, f"{root}/state/regional_means", REGIONAL)
        self.series = DayTable(spark, f"{root}/state/regional_series", REGIONAL)
        self.hourly = DayTable(spark, f"{root}/state/hourly", DATASET)


def touched_days(df: DataFrame) -> set[dt.date]:
    """UTC days that a batch touches: a short list, used to prune partitions."""
    return {r[0] for r in df.select(utc_date("timestamp")).distinct().collect() if r[0] is not None}


def changed_spans(means: DataFrame, changed: DataFrame) -> DataFrame:
    """How far new readings reach in each region's series.

    ``changed`` holds each touched region's ``first`` and ``last`` hour with new
    readings. Per measure, values may change from ``from_<measure>`` to
    ``to_<measure>``: from the last known hour before them to the first known
    one after them, or to the end of the series, where the last value repeats.
    ``low`` to ``high`` also covers hours that join the series as it grows.
    """
    ts, first, last = F.col("timestamp"), F.col("first"), F.col("last")
    before, after = ts < first, ts > last
    known = {c: F.col(c).isNotNull() for c in H.REGIONAL_MEASURES}
    found = means.join(changed, "region").groupBy("region", "first", "last").agg(
        F.max("timestamp").alias("end"),
        F.max(F.when(before, ts)).alias("present_before"),
        F.min(F.when(after, ts)).alias("present_after"),
        *[F.max(F.when(before & k, ts)).alias(f"before_{c}") for c, k in known.items()],
        *[F.min(F.when(after & k, ts)).alias(f"after_{c}") for c, k in known.items()],
        *[F.max(F.when(k, ts)).alias(f"ever_{c}") for c, k in known.items()],
    )
    froms = {f"from_{c}": F.coalesce(f"before_{c}", "first") for c in known}
    tos = {f"to_{c}": F.when(F.col(f"ever_{c}").isNull(), last).otherwise(F.coalesce(f"after_{c}", "end")) for c in known}
    found = found.withColumns(froms | tos)
    low = F.least("first", "present_before", *froms)
    high = F.greatest("last", "present_after", *tos)
    return found.select("region", low.alias("low"), high.alias("high"), *froms, *tos)


def within(spans: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Rows joined to the span of their region that holds their hour."""
    near = spans.withColumnRenamed("region", "_region")
    inside = (rows["region"] == near["_region"]) & rows["timestamp"].between(near["low"], near["high"])
    return rows.join(near, inside, how)


def revised_series(means: DataFrame, series: DataFrame, spans: DataFrame) -> DataFrame:
    """``series`` with the hours of ``spans`` interpolated anew from ``means``.
    A measure keeps its old values where new readings do not reach."""
    fresh = regularize_hourly(within(spans, means, "left_semi"), ["region"], "timestamp", H.REGIONAL_MEASURES)
    old = series.select("region", "timestamp", *[F.col(c).alias(f"old_{c}") for c in H.REGIONAL_MEASURES])

    def value(c: str) -> Column:
        reached = F.col("timestamp").between(F.col(f"from_{c}"), F.col(f"to_{c}"))
        return F.when(reached, F.col(c)).otherwise(F.col(f"old_{c}")).alias(c)

    fresh = fresh.join(spans, "region").join(old, ["region", "timestamp"], "left")
    fresh = fresh.select("region", "timestamp", *[value(c) for c in H.REGIONAL_MEASURES])
    return within(spans, series, "left_anti").unionByName(fresh)


def refresh_regional(spark: SparkSession, state: DatasetState, new: DataFrame, out_root: str) -> set[dt.date]:
    """Bring the regional tables up to date; returns the days that new readings reach."""
    new = new.where(F.col("region").isNotNull() & F.col("timestamp").isNotNull())
    days = touched_days(new)
    if not days:
        return days
    readings = read_parsed(spark, out_root, "regional", days)
    exact = dedup_mean(readings, ["region", "timestamp"], H.REGIONAL_MEASURES)
    state.means.revise(hourly_means(exact, ["region"], "timestamp", H.REGIONAL_MEASURES), days)
    hour = hour_floor("timestamp")
    changed = new.groupBy("region").agg(F.min(hour).alias("first"), F.max(hour).alias("last"))
    spans = materialize(changed_spans(state.means.read(), changed))
    every_day = F.explode(F.sequence(utc_date("low"), utc_date("high")))
    days = {r[0] for r in spans.select(every_day).distinct().collect()}
    state.series.revise(revised_series(state.means.read(days), state.series.read(days), spans), days)
    return days


def refresh_batch(spark: SparkSession, state: DatasetState, batch: dict[str, DataFrame], out_root: str) -> None:
    """Apply one batch of parsed rows (``generation``, ``irradiance``,
    ``regional``) to the tables. Work follows the days that the batch reaches,
    not everything ingested so far."""
    days = refresh_regional(spark, state, batch["regional"], out_root)
    days |= touched_days(batch["generation"]) | touched_days(batch["irradiance"])
    if days:
        rows = H.join_on_hour(
            H.national_hourly_from(read_parsed(spark, out_root, "generation", days)),
            H.irradiance_hourly_from(read_parsed(spark, out_root, "irradiance", days)),
            H.regional_totals_from(state.series.read(days)),
        )
        state.hourly.revise(rows, days)


def _run(spark: SparkSession, files: DataFrame, landing_root: str, out_root: str, checkpoint: str) -> DataFrame:
    state = DatasetState(spark, out_root)

    def each(batch: DataFrame, batch_id: int) -> None:
        parsed = ingest_batch(spark, batch, batch_id, landing_root, out_root)
        refresh_batch(spark, state, parsed, out_root)

    run_to_end(files.writeStream.foreachBatch(each), checkpoint)
    return state.hourly.read().orderBy("timestamp")


def refresh_dataset(spark: SparkSession, landing_root: str, out_root: str, checkpoint: str,
                    deliveries_per_batch: int | None = None) -> DataFrame:
    """Bring the stored dataset up to date with all deliveries announced since
    the last call, and return it. They are taken at once unless
    ``deliveries_per_batch`` (manifest files) is given: late files reach the same
    days again and again, and each batch computes the days it reaches anew."""
    return _run(spark, landing_stream(spark, landing_root, "manifest", deliveries_per_batch), landing_root, out_root, checkpoint)


def stream_dataset(spark: SparkSession, landing_root: str, out_root: str, checkpoint: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """The same dataset, fed by the three feeds themselves instead of announced
    deliveries: a new Parquet file in any of them revises the hours it reaches.

    A landed file may arrive in parts. Whenever one comes, all that has landed of
    that file is parsed again and replaces what was known of it. All new files are
    taken at once unless ``files_per_batch`` (of each feed) is given: the number of
    Parquet files grows with the data, and so would the number of batches.
    """
    return _run(spark, feed_files_stream(spark, landing_root, files_per_batch), landing_root, out_root, checkpoint)
