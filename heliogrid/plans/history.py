"""Every past state of the hourly dataset, by the day from which it was valid.

Building the dataset anew as of each day would read all feeds once a day. Means
are kept as running sums instead: what lands on a day adds to the sums of its own
hours, and an hour gets a new state only on days that change it. Only the regional
series depend on neighbouring hours; on a day on which readings of a region landed,
its series is built anew between the nearest known hours around what they changed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliogrid.functions.time import hour_floor, utc_date
from heliogrid.operators.cleaning import apply_bounds
from heliogrid.operators.joins import broadcast_if_small
from heliogrid.operators.timeseries import deal_out, regularize_hourly
from heliogrid.plans import feeds
from heliogrid.plans import hourly as H
from heliogrid.plans.versions import TOLERANCE
from heliogrid.schemas import HOURLY_COLUMNS, MAXIMA, MEASURES
from heliogrid.session import materialize, output_dir
from heliogrid.sources.irradiance import extract_irradiance_points
from heliogrid.sources.landed import read_landed, spread

# Tables here hold states: a row is valid from its ``day`` to the next row of its keys.


def totals_by_day(changes: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """States of sums and counts (``<column>`` and ``n_<column>``) from what each day adds to them."""
    names = [n for c in columns for n in (c, f"n_{c}")]
    daily = changes.groupBy(*keys, "day").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names])
    # A key has at most one row per day.
    upto = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(*keys, "day", *[F.sum(n).over(upto).alias(n) for n in names])


def means_by_day(changes: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """States of means; NULL while there is no value."""
    totals = totals_by_day(changes, keys, columns)
    return totals.select(*keys, "day", *[F.when(F.col(f"n_{c}") > 0, F.col(c) / F.col(f"n_{c}")).alias(c) for c in columns])


def first_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Values that land once, as changes of sums and counts."""
    return df.withColumns({f"n_{c}": F.col(c).isNotNull().cast("long") for c in columns})


def changes_of(states: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """What each state of a value changes in the sums and counts that it enters."""
    order = Window.partitionBy(*keys).orderBy("day")
    zero = F.lit(0.0)
    before = states.select("*", *[F.lag(c).over(order).alias(f"_{c}") for c in columns], F.row_number().over(order).alias("_state"))
    out = {c: F.coalesce(c, zero) - F.coalesce(f"_{c}", zero) for c in columns}
    counts = {f"n_{c}": F.col(c).isNotNull().cast("long") - F.col(f"_{c}").isNotNull().cast("long") for c in columns}
    found = before.select(*keys, "day", "_state", *[v.alias(n) for n, v in (out | counts).items()])
    # The first state counts even without a value, as its key is there from then on.
    changed = F.col("_state") == 1
    for n in (*out, *counts):
        changed = changed | (F.col(n) != 0)
    return found.where(changed).drop("_state")


def hour_states(values: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Means per exact time, then per hour, as each day left them."""
    valid = values.dropna(subset=[*keys, "timestamp"])
    exact = means_by_day(first_values(valid, columns), [*keys, "timestamp"], columns)
    changes = changes_of(exact, [*keys, "timestamp"], columns).withColumn("timestamp", hour_floor("timestamp"))
    return means_by_day(changes, [*keys, "timestamp"], columns)


def changed_stretches(hours: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each region and day (``version``) on which hours of it changed, the hours
    as they were then, from the last one before the changes to the first one after
    them that have all values. What lies beyond is interpolated as before.

    ``hours`` has states with the day ``_until`` which they hold. All rows of a region
    are brought together first, so that the rows of its versions are never shuffled.
    """
    changes = materialize(
        hours.groupBy("region", F.col("day").alias("version")).agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
    )
    hours = deal_out(hours, "region")
    valid = (F.col("day") <= F.col("version")) & (F.col("_until").isNull() | (F.col("_until") > F.col("version")))
    at, whole = F.col("timestamp"), reduce(and_, [F.col(c).isNotNull() for c in columns])
    spans = hours.join(broadcast_if_small(changes), "region").where(valid & whole).groupBy("region", "version").agg(
        F.max(F.when(at < F.col("_first"), at)).alias("_from"), F.min(F.when(at > F.col("_last"), at)).alias("_to")
    )
    # A version without any whole hour has no row in ``spans``.
    spans = materialize(changes.select("region", "version").join(spans, ["region", "version"], "left"))
    near = F.coalesce(at >= F.col("_from"), F.lit(True)) & F.coalesce(at <= F.col("_to"), F.lit(True))
    return hours.join(broadcast_if_small(spans), "region").where(valid & near)


def regional_states(readings: DataFrame) -> DataFrame:
    """Regional totals per hour as each day left them."""
    columns = H.REGIONAL_MEASURES
    hours = hour_states(readings, ["region"], columns)
    until = F.lead("day").over(Window.partitionBy("region", "timestamp").orderBy("day")).alias("_until")
    hours = materialize(hours.select("*", until))
    known = changed_stretches(hours, columns).select("region", "version", "timestamp", *columns)
    series = regularize_hourly(known, ["region", "version"], "timestamp", columns).withColumnRenamed("version", "day")
    changes = changes_of(series, ["region", "timestamp"], columns)
    totals = totals_by_day(changes, ["timestamp"], columns)
    # Without any known value a sum is exactly 0.
    return totals.select(
        "timestamp", "day", *[F.when(F.col(f"n_{c}") > 0, F.col(c)).otherwise(0.0).alias(name) for c, name in H.REGIONAL_TOTALS.items()]
    )


def dataset_states(national: DataFrame, irradiance: DataFrame, readings: DataFrame) -> DataFrame:
    """All states of the hourly dataset: each hour's values with ``valid_from``
    and ``valid_to``, which is NULL for the state that still holds.

    The three feeds are parsed points with the ``day`` on which they landed. A
    state ends when a value becomes or stops being NULL or moves by more than
    ``TOLERANCE``.
    """
    points = national.dropna(subset=["timestamp"]).withColumn("timestamp", hour_floor("timestamp"))
    solar = ["solar_production_mw"]
    branches = {
        "national": means_by_day(first_values(points, solar), ["timestamp"], solar),
        "irradiance": hour_states(irradiance, [], H.IRRADIANCE_MEASURES),
        "regional": regional_states(readings),
    }
    parts = [
        apply_bounds(df, H.BRANCHES[name], MAXIMA).select("timestamp", "day", F.struct(*H.BRANCHES[name]).alias(name))
        for name, df in branches.items()
    ]
    both = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    daily = both.groupBy("timestamp", "day").agg(*[F.first(name, ignorenulls=True).alias(name) for name in branches])
    order = Window.partitionBy("timestamp").orderBy("day")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    joined = daily.select("timestamp", "day", *[F.last(name, ignorenulls=True).over(upto).alias(name) for name in branches])
    joined = joined.dropna(subset=list(branches)).select("timestamp", "day", *[f"{name}.*" for name in branches])

    same = F.lag("day").over(order).isNotNull()
    for c in MEASURES:
        before = F.lag(c).over(order)
        near = F.coalesce(F.abs(F.col(c) - before) <= TOLERANCE, F.lit(False))
        same = same & (near | (F.col(c).isNull() & before.isNull()))
    starts = joined.withColumn("_same", same).where("not _same").withColumn("valid_to", F.lead("day").over(order))
    return starts.select("timestamp", F.col("day").alias("valid_from"), "valid_to", *HOURLY_COLUMNS[1:])


def hourly_dataset_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep all states of the hourly dataset in a table, so that a model can be
    trained on what was known on any day. Points of files without a landing time
    are left out."""
    landed = feeds.landed_files(spark, data_dir).groupBy("file_id").agg(F.min(utc_date("landed_at")).alias("day")).where("day is not null")
    landed = broadcast_if_small(materialize(landed))
    payloads = spread(read_landed(spark, data_dir, "irradiance_payloads"))
    states = dataset_states(
        feeds.national_points(spark, data_dir).join(landed, "file_id"),
        extract_irradiance_points(payloads, keep=("file_id",)).join(landed, "file_id"),
        feeds.regional_readings(spark, data_dir).join(landed, "file_id"),
    )
    path = output_dir(spark, "hourly_dataset_history", data_dir)
    states.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
