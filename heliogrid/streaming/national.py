"""National hourly solar series maintained from a stream of payloads.

Two variants:

- without a lateness limit: a streaming aggregation keeps the running sum
  and count of values per UTC hour in the state store; in update mode each
  micro-batch emits the hours it changed, and the sink upserts them by hour
  into a versioned table;
- with a 48-hour close: a point is accepted when its payload landed at most
  49 hours after the hour started; later ones are only counted. A point's own
  arrival time decides, not a watermark: Spark drops rows behind a watermark
  before they can be counted, and rows may be stored out of arrival order.
  Whether a point counts thus follows from the point alone, and no hour has to
  be kept open: each batch writes its own sums per hour, which readers add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliogrid.functions.time import add_hours, hour_floor, parse_instant
from heliogrid.functions.values import bounded, nan_to_null
from heliogrid.schemas import MAXIMA
from heliogrid.sources.generation import extract_solar_generation
from heliogrid.streaming.ingest import write_batch
from heliogrid.streaming.sources import landing_stream, run_to_end
from heliogrid.streaming.tables import VersionedTable

RUNNING_SCHEMA = "timestamp timestamp, v_sum double, v_n long, n_points long"


def solar_points_with_arrival(payloads: DataFrame) -> DataFrame:
    """Solar points of a payload stream with their hour and arrival time."""
    series = payloads.select(
        "landed_at", F.explode("actual_generations_per_production_type").alias("series")
    ).where(F.col("series.production_type") == F.lit("SOLAR"))
    pts = series.select("landed_at", F.explode("series.values").alias("point"))
    ts = parse_instant("point.start_date", "generation start_date")
    return pts.select(
        "landed_at",
        hour_floor(ts).alias("timestamp"),
        nan_to_null("point.value").alias("value"),
    ).where(F.col("timestamp").isNotNull())


def upsert_by_key(table: VersionedTable, updates: DataFrame, keys: list[str], version: int) -> None:
    """New version = previous version without the updated keys, plus the updates.

    It is one file, written by a task of its own: were all partitions of the join
    put into one task, that would hold the memory of all of them."""
    previous = table.read(before=version)
    merged = previous.join(updates.select(*keys).distinct(), keys, "left_anti").unionByName(updates)
    table.commit(merged.repartition(1), version)


def stream_national_hourly(spark: SparkSession, landing_root: str, out_root: str, checkpoint: str) -> DataFrame:
    """Run the update-mode stream and return the cleaned hourly series."""
    payloads = landing_stream(spark, landing_root, "generation")
    pts = extract_solar_generation(payloads).where(F.col("timestamp").isNotNull())
    running = pts.groupBy(hour_floor("timestamp").alias("timestamp")).agg(
        F.sum("solar_production_mw").alias("v_sum"),
        F.count("solar_production_mw").alias("v_n"),
        F.count(F.lit(1)).alias("n_points"),
    )
    table = VersionedTable(spark, f"{out_root}/national_running", RUNNING_SCHEMA)

    def each(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(table, batch, ["timestamp"], batch_id)

    run_to_end(running.writeStream.outputMode("update").foreachBatch(each), checkpoint)
    return cleaned_from_running(table.read())


def cleaned_from_running(running: DataFrame, *more: str) -> DataFrame:
    mean = F.when(F.col("v_n") > 0, F.col("v_sum") / F.col("v_n"))
    return running.select("timestamp", bounded(mean, MAXIMA["solar_production_mw"]).alias("solar_production_mw"), *more)


# ------------------------------------------------------------------ 48-hour close

# Hours after the start of an hour at which it closes (48 hours after it ends).
CLOSE_AFTER_HOURS = 49


def accepted_and_late(points: DataFrame) -> DataFrame:
    """Per hour, the sum and number of accepted values and the points of either
    kind. A point without an arrival time is late."""
    accepted = F.coalesce(F.col("landed_at") <= add_hours("timestamp", CLOSE_AFTER_HOURS), F.lit(False))
    value = F.when(accepted, F.col("value"))
    return points.groupBy("timestamp").agg(
        F.coalesce(F.sum(value), F.lit(0.0)).alias("v_sum"),
        F.count(value).alias("v_n"),
        F.count_if(accepted).alias("n_accepted"),
        F.count_if(~accepted).alias("n_late"),
    )


def stream_national_closed(spark: SparkSession, landing_root: str, out_root: str, checkpoint: str) -> DataFrame:
    """Run the 48-hour-close stream and return, per hour with any point, the
    cleaned mean of accepted points and the accepted and late counts."""
    points = solar_points_with_arrival(landing_stream(spark, landing_root, "generation"))
    root = f"{out_root}/national_closed"

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(accepted_and_late(batch), root, batch_id)

    run_to_end(points.writeStream.foreachBatch(each), checkpoint)
    return read_closed_hours(spark, root)


def read_closed_hours(spark: SparkSession, root: str) -> DataFrame:
    """Per hour with any point, the cleaned mean of the accepted points and the
    numbers of accepted and late ones."""
    sums = [F.sum(c).alias(c) for c in ("v_sum", "v_n", "n_accepted", "n_late")]
    return cleaned_from_running(spark.read.parquet(root).groupBy("timestamp").agg(*sums), "n_accepted", "n_late")
