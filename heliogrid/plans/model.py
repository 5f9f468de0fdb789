"""Boosted-tree model of national solar output from irradiance (MLlib).

The split is a seeded hash of each row's timestamp, so it does not depend on
partitioning or row order. The model is fitted with the parameters the
dataset's users expect: 100 trees of depth 3, learning rate 0.1, squared loss.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliogrid.functions.time import day_start, utc_date
from heliogrid.plans import hourly as H
from heliogrid.session import materialize

FEATURES = ["ghi", "dni", "dhi"]
LABEL = "solar_production_mw"
SEED = 42
TEST_PERCENT = 20
# Models of a backtest that are trained at the same time.
PARALLEL_FITS = 4


@dataclass(frozen=True)
class GbtParams:
    trees: int = 100
    depth: int = 3
    learning_rate: float = 0.1
    max_bins: int = 256
    seed: int = SEED


def with_split(df: DataFrame, key: str = "timestamp", seed: int = SEED, test_percent: int = TEST_PERCENT) -> DataFrame:
    """Adds ``is_test``: about ``test_percent`` % of rows, chosen by a seeded
    hash of ``key``."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(100))
    return df.withColumn("is_test", bucket < F.lit(test_percent))


def fit(train: DataFrame, regressor, features: list[str] = FEATURES, label: str = LABEL) -> PipelineModel:
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    return Pipeline(stages=[assembler, regressor.setLabelCol(label)]).fit(train.select(*features, label))


def fit_gbt(train: DataFrame, features: list[str] = FEATURES, label: str = LABEL,
            params: GbtParams = GbtParams()) -> PipelineModel:
    gbt = GBTRegressor(
        featuresCol="features",
        predictionCol="prediction",
        maxIter=params.trees,
        maxDepth=params.depth,
        stepSize=params.learning_rate,
        lossType="squared",
        maxBins=params.max_bins,
        subsamplingRate=1.0,
        seed=params.seed,
    )
    return fit(train, gbt, features, label)


def importances(model: PipelineModel, features: list[str] = FEATURES) -> list[tuple[str, float]]:
    vec = model.stages[-1].featureImportances
    return [(f, float(vec[i])) for i, f in enumerate(features)]


def regression_metrics(scored: DataFrame, label: str = "actual", prediction: str = "prediction") -> DataFrame:
    """MAE, RMSE and R² (1 - SSE / sum of squared deviations from the mean)."""
    e = F.col(label) - F.col(prediction)
    return scored.agg(
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.sum(e * e), F.var_pop(label) * F.count(label))).alias("r2"),
    )


@dataclass
class Trained:
    split: DataFrame
    model: PipelineModel
    scored: DataFrame


def train(complete: DataFrame, params: GbtParams = GbtParams()) -> Trained:
    """Split, fit on training rows only, score held-out rows."""
    split = materialize(with_split(complete))
    model = fit_gbt(split.where(~F.col("is_test")), params=params)
    test = split.where("is_test")
    scored = model.transform(test).select(
        "timestamp", F.col(LABEL).alias("actual"), F.col("prediction").cast("double").alias("prediction")
    )
    return Trained(split=split, model=model, scored=scored)


def compare_models(complete: DataFrame) -> DataFrame:
    """Held-out error of six kinds of model on the same split, best first by ``rank``."""
    split = materialize(with_split(complete))
    training, test = split.where(~F.col("is_test")), split.where("is_test")
    models = {
        "linear": fit(training, LinearRegression()),
        "ridge": fit(training, LinearRegression(regParam=10.0, elasticNetParam=0.0)),
        "lasso": fit(training, LinearRegression(regParam=10.0, elasticNetParam=1.0)),
        "decision_tree": fit(training, DecisionTreeRegressor(maxDepth=5, seed=SEED)),
        "random_forest": fit(training, RandomForestRegressor(numTrees=50, maxDepth=6, seed=SEED)),
        "gradient_boosting": fit_gbt(training),
    }
    n_train, n_test = training.count(), test.count()
    errors = [
        regression_metrics(model.transform(test), LABEL).select(
            F.lit(name).alias("model"), F.lit(n_train).cast("long").alias("n_train"), F.lit(n_test).cast("long").alias("n_test"), "*"
        )
        for name, model in models.items()
    ]
    # The window holds one row per model.
    return reduce(DataFrame.unionByName, errors).withColumn("rank", F.row_number().over(Window.orderBy("rmse", "model")))


def backtest(complete: DataFrame, irradiance: DataFrame, national: DataFrame, n_days: int = 7) -> DataFrame:
    """Forecasts of the last ``n_days`` days of ``irradiance``, each by a model
    that saw only the complete hours before that day. A day without such hours
    has none."""
    known = materialize(complete.select("timestamp", *FEATURES, LABEL))
    hours = materialize(
        irradiance.select("timestamp", *FEATURES).join(national.select("timestamp", F.col(LABEL).alias("actual")), "timestamp", "left")
        .withColumn("forecast_day", utc_date("timestamp"))
    )
    days = [r[0] for r in hours.select("forecast_day").distinct().orderBy(F.desc("forecast_day")).limit(n_days).collect()]
    columns = ["timestamp", "forecast_day", "n_train", "actual", "predicted"]
    forecasts = [
        hours.limit(0).withColumns({"n_train": F.lit(0).cast("long"), "predicted": F.lit(0.0)}).select(columns)
    ]

    def forecast(day: dt.date) -> list[DataFrame]:
        before = known.where(F.col("timestamp") < day_start(F.lit(day)))
        n_train = before.count()
        if not n_train:
            return []
        wanted = hours.where(F.col("forecast_day") == F.lit(day)).dropna(subset=FEATURES)
        found = fit_gbt(before).transform(wanted).withColumn("n_train", F.lit(n_train).cast("long"))
        return [found.withColumnRenamed("prediction", "predicted").select(columns)]

    # Boosting runs many short jobs one after another, so models are trained side by side.
    with ThreadPool(PARALLEL_FITS) as pool:
        for found in pool.map(inheritable_thread_target(complete.sparkSession)(forecast), days):
            forecasts += found
    return reduce(DataFrame.unionByName, forecasts)


# ------------------------------------------------------------------ jobs


def split_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete hourly row with its seeded ``is_test`` flag."""
    return with_split(H.complete_hourly_rows(spark, data_dir)).select("timestamp", "is_test")


def fit_gbt_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature importances of the model fitted on the training rows."""
    t = train(H.complete_hourly_rows(spark, data_dir))
    return spark.createDataFrame(importances(t.model), "feature string, importance double")


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted output for each held-out hour."""
    return train(H.complete_hourly_rows(spark, data_dir)).scored


def train_production_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the seeded split and report held-out error in one row."""
    t = train(H.complete_hourly_rows(spark, data_dir))
    rows = t.split.select("timestamp", "is_test").join(t.scored, "timestamp", "left")
    e = F.col("actual") - F.col("prediction")
    sse, n = F.sum(e * e), F.count(e)
    sst = F.var_pop("actual") * F.count("actual")
    return rows.agg(
        F.count_if(~F.col("is_test")).alias("n_train"),
        F.count_if(F.col("is_test")).alias("n_test"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(sse / n).alias("rmse"),
        (F.lit(1.0) - F.try_divide(sse, sst)).alias("r2"),
    )


def compare_production_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank six kinds of model by their held-out error, to choose the production model."""
    return compare_models(H.complete_hourly_rows(spark, data_dir))


def backtest_next_day_forecast(spark: SparkSession, data_dir: str, n_days: int = 7) -> DataFrame:
    """How well the production model would have forecast each of the last days."""
    return backtest(
        H.complete_hourly_rows(spark, data_dir), H.irradiance_hourly(spark, data_dir), H.national_hourly(spark, data_dir), n_days
    )
