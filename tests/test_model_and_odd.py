"""Model properties at sf0.01, and the parsers on the odd tables."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from conftest import data_root
from heliogrid.plans import feeds, hourly, hourly_sql, model


def test_split_is_about_a_fifth_and_stable(spark, sf001):
    split = model.split_holdout(spark, sf001)
    n = split.count()
    share = split.where("is_test").count() / n
    assert n >= 200 and 0.15 <= share <= 0.25
    shuffled = model.with_split(hourly.complete_hourly_rows(spark, sf001).repartition(7)).select("timestamp", "is_test")
    assert split.exceptAll(shuffled).count() == 0


def test_model_quality_on_held_out_hours(spark, sf001):
    complete = hourly.complete_hourly_rows(spark, sf001)
    trained = model.train(complete)
    imps = dict(model.importances(trained.model))
    assert set(imps) == {"ghi", "dni", "dhi"} and all(v >= 0 for v in imps.values())
    assert math.isclose(sum(imps.values()), 1.0, abs_tol=1e-6)
    scored = trained.scored
    m = model.regression_metrics(scored).first()
    sd = scored.agg(F.stddev_samp("actual")).first()[0]
    n_test = scored.count()
    assert n_test == trained.split.where("is_test").count()
    if complete.count() >= 500:
        assert m["r2"] >= 0.6 and m["mae"] < sd / 4


@pytest.fixture(scope="module")
def odd():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def test_odd_regional_parse_matches_sql(spark, odd):
    assert_same(feeds.parse_regional_lines(spark, odd), duck(odd), hourly_sql.PARSE_REGIONAL_LINES_SQL)


def test_odd_national_matches_sql(spark, odd):
    assert_same(hourly.national_hourly(spark, odd), duck(odd), hourly_sql.NATIONAL_HOURLY_SQL)


def test_odd_regional_series_matches_sql(spark, odd):
    assert_same(hourly.regional_hourly_series(spark, odd), duck(odd), hourly_sql.REGIONAL_HOURLY_SERIES_SQL)


def test_odd_irradiance_without_hourly_fails(spark, odd):
    with pytest.raises(Exception, match="hourly is missing"):
        feeds.extract_irradiance_points(spark, odd).count()
