"""The hourly dataset: three cleaned hourly branches joined on the UTC hour.

::

    national points   -> hour floor -> mean per hour           -> bounds --+
    irradiance points -> mean per time -> mean per hour        -> bounds --+-> inner join -> sort
    regional readings -> regularize per region -> sum per hour -> bounds --+

Bounds are applied to each branch after its aggregation and before the join,
so a raw outlier enters its mean and a value nulled by the bounds is never
interpolated. Every branch is aggregated to at most one row per hour before
the join, so the join inputs grow with the period, not with the raw data.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliogrid.functions.time import hour_floor
from heliogrid.operators.cleaning import apply_bounds, dedup_mean
from heliogrid.operators.timeseries import (
    by_hour,
    hourly_means,
    regularize_hourly,
    regularize_series,
    sum_per_hour,
)
from heliogrid.plans import feeds
from heliogrid.schemas import HOURLY_COLUMNS, MAXIMA
from heliogrid.session import materialize

log = logging.getLogger(__name__)

IRRADIANCE_MEASURES = ["ghi", "dni", "dhi"]
REGIONAL_MEASURES = ["solar_production_mw", "consumption_mw"]
REGIONAL_TOTALS = {"solar_production_mw": "solar_production_mw_csv", "consumption_mw": "consumption_mw"}

# --------------------------------------------------------------- branch means


def national_means(points: DataFrame) -> DataFrame:
    """Mean of all non-NULL national values per UTC hour, repeats included."""
    return hourly_means(points.where(F.col("timestamp").isNotNull()), [], "timestamp", ["solar_production_mw"])


def irradiance_means(points: DataFrame) -> DataFrame:
    """Mean over all site rows per exact time, then per UTC hour."""
    exact = dedup_mean(points, ["timestamp"], IRRADIANCE_MEASURES)
    return hourly_means(exact, [], "timestamp", IRRADIANCE_MEASURES)


def site_irradiance_means(points: DataFrame) -> DataFrame:
    """Mean per site and UTC hour over the site's rows (sites not averaged)."""
    near = by_hour(points.select("site_id", "timestamp", *IRRADIANCE_MEASURES), ["site_id"], "timestamp")
    return near.groupBy("site_id", F.col("_hour").alias("timestamp")).agg(*[F.avg(c).alias(c) for c in IRRADIANCE_MEASURES])


def regional_series(readings: DataFrame, interpolate: bool = True) -> DataFrame:
    """Each region's readings on its own gap-free hourly grid (region as exact text)."""
    return regularize_series(readings, ["region"], "timestamp", REGIONAL_MEASURES, interpolate)


def regional_totals_means(series: DataFrame) -> DataFrame:
    """Sum over regions per hour; an hour whose values are all NULL gets 0."""
    return sum_per_hour(series, "timestamp", REGIONAL_TOTALS)


# --------------------------------------------------------------- cleaned branches


def national_hourly_from(points: DataFrame) -> DataFrame:
    return apply_bounds(national_means(points), ["solar_production_mw"], MAXIMA)


def irradiance_hourly_from(points: DataFrame) -> DataFrame:
    return apply_bounds(irradiance_means(points), IRRADIANCE_MEASURES, MAXIMA)


def regional_totals_from(series: DataFrame) -> DataFrame:
    return apply_bounds(regional_totals_means(series), list(REGIONAL_TOTALS.values()), MAXIMA)


def join_on_hour(national: DataFrame, irradiance: DataFrame, regional: DataFrame) -> DataFrame:
    """Inner join on the hour, columns in dataset order, sorted by time.

    Each side has at most one row per hour, so the join is one-to-one and its
    inputs are small; adaptive execution broadcasts them by measured size.
    """
    joined = national.join(irradiance, "timestamp", "inner").join(regional, "timestamp", "inner")
    return joined.select(*HOURLY_COLUMNS).orderBy("timestamp")


BRANCHES = {
    "national": ["solar_production_mw"],
    "irradiance": IRRADIANCE_MEASURES,
    "regional": list(REGIONAL_TOTALS.values()),
}


def count_problems(df: DataFrame, source: str, problems: dict[tuple[str, str], Column]) -> DataFrame:
    """(source, column, problem, n): how many rows meet each condition, in one aggregate."""
    wide = df.agg(*[F.count_if(condition).alias(f"{c}/{p}") for (c, p), condition in problems.items()])
    rows = [F.struct(F.lit(c).alias("column"), F.lit(p).alias("problem"), F.col(f"`{c}/{p}`").alias("n")) for c, p in problems]
    return wide.select(F.lit(source).alias("source"), F.inline(F.array(*rows)))


@dataclass
class HourlyBuild:
    """The dataset, and what its cleaning met.

    ``counts`` has one row per source, column and problem: the hourly values of
    each feed that were ``negative`` or ``above_maximum`` before the bounds, and
    those ``missing`` from the ``dataset``. It is a table of its own, so it is
    also there when the feeds share no hour.
    """

    dataset: DataFrame
    counts: DataFrame

    def log_counts(self) -> None:
        for row in self.counts.where("n > 0").collect():
            log.info("%s.%s: %d values %s", row["source"], row["column"], row["n"], row["problem"])


def build_hourly(national_points: DataFrame, irradiance_points: DataFrame, readings: DataFrame,
                 stored: bool = False) -> HourlyBuild:
    """Compose the full plan from the three parsed feeds. With ``stored``, each
    feed's hourly means are written first (one row per hour), so that using both
    the dataset and the counts computes them once."""
    means = {
        "national": national_means(national_points),
        "irradiance": irradiance_means(irradiance_points),
        "regional": regional_totals_means(regional_series(readings)),
    }
    if stored:
        means = {source: materialize(df) for source, df in means.items()}
    dataset = join_on_hour(*[apply_bounds(means[source], columns, MAXIMA) for source, columns in BRANCHES.items()])
    counts = count_problems(dataset, "dataset", {(c, "missing"): F.col(c).isNull() for c in HOURLY_COLUMNS})
    for source, columns in BRANCHES.items():
        below = {(c, "negative"): F.col(c) < 0 for c in columns}
        above = {(c, "above_maximum"): F.col(c) > MAXIMA[c] for c in columns}
        counts = counts.unionByName(count_problems(means[source], source, below | above))
    return HourlyBuild(dataset, counts)


# --------------------------------------------------------------- jobs over landed tables


def national_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned national solar output per UTC hour."""
    return national_hourly_from(feeds.national_points(spark, data_dir))


def irradiance_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site-averaged, cleaned ghi, dni and dhi per UTC hour."""
    return irradiance_hourly_from(feeds.irradiance_points(spark, data_dir))


def site_hourly_irradiance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned hourly irradiance per weather site."""
    means = site_irradiance_means(feeds.irradiance_points(spark, data_dir))
    return apply_bounds(means, IRRADIANCE_MEASURES, MAXIMA)


def dedup_regional_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per region and exact timestamp with the mean of each measure."""
    readings = feeds.regional_readings(spark, data_dir)
    return dedup_mean(readings, ["region", "timestamp"], REGIONAL_MEASURES)


def resample_regional_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means per region on the region's full grid, gaps left NULL."""
    return regional_series(feeds.regional_readings(spark, data_dir), interpolate=False)


def regional_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free, interpolated hourly series per region."""
    return regional_series(feeds.regional_readings(spark, data_dir))


def regional_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional solar and consumption totals per UTC hour, cleaned."""
    return regional_totals_from(regional_series(feeds.regional_readings(spark, data_dir)))


def build_hourly_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly training dataset from the three landed feeds.

    The feeds are validated first (non-empty, expected columns); a failing
    feed stops the job before the merge. The values out of bounds and missing
    are counted and logged; :func:`build_hourly` returns the counts to callers.
    """
    from heliogrid.plans.quality import require_feeds

    nat, irr, reg = (
        feeds.national_points(spark, data_dir),
        feeds.irradiance_points(spark, data_dir),
        feeds.regional_readings(spark, data_dir),
    )
    require_feeds(nat, irr, reg)
    build = build_hourly(nat, irr, reg, stored=True)
    build.log_counts()
    return build.dataset


def materialized_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly dataset checkpointed to the shared folder.

    Reports that read the dataset several times (statistics joined back to
    their rows, scalar subqueries) start from this copy: it has one row per
    hour of the period, so writing it is cheap, and it cuts the lineage back
    to the raw feeds.
    """
    return materialize(build_hourly_dataset(spark, data_dir))


def complete_hourly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rows with no NULL in any column (the model input)."""
    return build_hourly_dataset(spark, data_dir).dropna(how="any")


__all__ = [
    "HourlyBuild",
    "build_hourly",
    "build_hourly_dataset",
    "complete_hourly_rows",
    "dedup_regional_mean",
    "irradiance_hourly",
    "join_on_hour",
    "national_hourly",
    "regional_hourly_series",
    "regional_hourly_totals",
    "regularize_hourly",
    "resample_regional_hourly",
    "site_hourly_irradiance",
]
