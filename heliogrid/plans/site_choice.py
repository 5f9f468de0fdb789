"""Which few weather sites to ask for: those whose mean irradiance follows
national solar output best together."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliogrid.operators import stats
from heliogrid.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from heliogrid.plans import hourly as H
from heliogrid.plans.hourly_sql import SITE_HOURLY_IRRADIANCE_SQL, with_ctes
from heliogrid.session import materialize
from heliogrid.sources.landed import read_landed

N_SITES = 5
# Scores closer than this are equal; the smallest site_id then wins.
TIE = 1e-9


def _products(x: Column, y: Column) -> dict[str, Column]:
    return {"n": F.lit(1.0), "x": x, "y": y, "xx": x * x, "yy": y * y, "xy": x * y}


def _score(sums: dict[str, Column]) -> Column:
    """Pearson correlation from sums of products; NULL where a side is constant."""
    n, x, y = sums["n"], sums["x"], sums["y"]
    sxx, syy, sxy = sums["xx"] - x * x / n, sums["yy"] - y * y / n, sums["xy"] - x * y / n
    varied = (sxx > TIE * sums["xx"]) & (syy > TIE * sums["yy"])
    return F.when(varied, sxy / F.sqrt(sxx * syy))


def score_additions(rows: DataFrame, chosen: DataFrame, by_hour: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(site_id, score): the correlation of ``y`` with the mean over the chosen
    sites and this one, over hours that any of them has.

    ``rows`` has site_id, timestamp, ghi and y of the sites to score, ``chosen``
    the chosen sites' ``total`` and ``n_sites`` per hour, and y. An hour without
    the new site keeps the mean of the chosen ones. Such hours are not listed for
    each site: their sums are those of all chosen hours less those it shares.
    ``by_hour`` says how the second table is joined.
    """
    before = F.col("total") / F.col("n_sites")
    whole = chosen.agg(F.struct(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(k) for k, c in _products(before, F.col("y")).items()]).alias("s")).scalar()
    both = rows.join(by_hour(chosen.drop("y")), "timestamp", "left")
    after = (F.coalesce("total", F.lit(0.0)) + F.col("ghi")) / (F.coalesce("n_sites", F.lit(0)) + 1)
    new, old = _products(after, F.col("y")), _products(before, F.col("y"))
    change = {k: F.sum(new[k] - F.when(F.col("n_sites").isNull(), 0.0).otherwise(old[k])).alias(k) for k in new}
    found = both.groupBy("site_id").agg(*change.values())
    return found.select("site_id", _score({k: F.col(k) + whole.getField(k) for k in change}).alias("score")).where("score is not null")


def follow_steps(rows: DataFrame, steps: DataFrame) -> DataFrame:
    """For the sites chosen up to each step, the correlation and number of hours."""
    n = steps.agg(F.max("step")).scalar()
    sets = rows.join(F.broadcast(steps), "site_id").select(F.explode(F.sequence("step", n)).alias("step"), "timestamp", "ghi", "y")
    means = sets.groupBy("step", "timestamp").agg(F.avg("ghi").alias("ghi"), F.first("y").alias("y"))
    return means.groupBy("step").agg(stats.pearson("ghi", "y").alias("correlation"), F.count("*").alias("n_hours"))


def choose_sites(national: DataFrame, sites: DataFrame, n_sites: int = N_SITES) -> DataFrame:
    """One row per chosen site, in the order of choice, with the correlation and
    hours of the set so far. Each step adds the site that makes the set follow
    national output best, even if it follows less well than before.

    Only sites with ghi for at least half of the hours with known output are
    considered. There are fewer steps if no site is left with a defined score.
    """
    known = materialize(national.where("solar_production_mw is not null").select("timestamp", "solar_production_mw"))
    n_known, mean = known.agg(F.count("*"), F.avg("solar_production_mw")).first()
    # Centred, so that sums of products keep their precision.
    known = known.select("timestamp", (F.col("solar_production_mw") - F.lit(mean)).alias("y"))
    # Tables with a row per hour are joined to those with a row per site and hour.
    by_hour = F.broadcast if n_known <= DEFAULT_BROADCAST_ROWS else (lambda df: df)
    rows = materialize(sites.where("ghi is not null").join(by_hour(known), "timestamp").select("site_id", "timestamp", "ghi", "y"))
    often = rows.groupBy("site_id").count().where(2 * F.col("count") >= n_known)
    rows = rows.join(broadcast_if_small(materialize(often.select("site_id"))), "site_id", "left_semi")
    picked: list[int] = []
    while len(picked) < n_sites:
        chosen = rows.where(F.col("site_id").isin(picked)).groupBy("timestamp").agg(
            F.sum("ghi").alias("total"), F.count("ghi").alias("n_sites"), F.first("y").alias("y")
        )
        scores = materialize(score_additions(rows.where(~F.col("site_id").isin(picked)), chosen, by_hour))
        best = scores.where(F.col("score") >= scores.agg(F.max("score")).scalar() - TIE).agg(F.min("site_id")).first()[0]
        if best is None:
            break
        picked.append(best)
    steps = national.sparkSession.createDataFrame(list(enumerate(picked, 1)), "step int, site_id long")
    return steps.join(follow_steps(rows, steps), "step")


def select_weather_sites(spark: SparkSession, data_dir: str, n_sites: int = N_SITES) -> DataFrame:
    """The sites to request, with their positions, as requests are limited."""
    chosen = choose_sites(H.national_hourly(spark, data_dir), H.site_hourly_irradiance(spark, data_dir), n_sites)
    place = F.min_by(F.struct("latitude", "longitude"), "payload_id").alias("place")
    places = read_landed(spark, data_dir, "irradiance_payloads").join(F.broadcast(chosen.select("site_id")), "site_id", "left_semi")
    return chosen.join(places.groupBy("site_id").agg(place), "site_id").select(
        "step", "site_id", "place.latitude", "place.longitude", "correlation", "n_hours"
    )


def _choice_sql(n_sites: int) -> str:
    steps, chosen = [], "SELECT NULL::BIGINT AS site_id WHERE false"
    for step in range(1, n_sites + 1):
        steps.append(f"""score{step} AS MATERIALIZED (
  SELECT site_id, corr(ghi, y) AS correlation, count(*) AS n_hours
  FROM (SELECT c.site_id, g.timestamp, avg(g.ghi) AS ghi, any_value(g.y) AS y
        FROM candidates c JOIN paired g ON g.site_id = c.site_id OR g.site_id IN ({chosen})
        WHERE c.site_id NOT IN ({chosen}) GROUP BY ALL)
  GROUP BY site_id HAVING stddev_pop(ghi) > 0),
step{step} AS MATERIALIZED (
  SELECT {step} AS step, * FROM score{step}
  WHERE correlation >= (SELECT max(correlation) FROM score{step}) - {TIE} ORDER BY site_id LIMIT 1)""")
        chosen = " UNION ALL ".join(f"SELECT site_id FROM step{i}" for i in range(1, step + 1))
    found = " UNION ALL ".join(f"SELECT * FROM step{i}" for i in range(1, n_sites + 1))
    return with_ctes(
        f"""SELECT step, site_id, latitude, longitude, correlation, n_hours
FROM (WITH paired AS MATERIALIZED (
  SELECT site_id, timestamp, ghi, solar_production_mw AS y
  FROM ({SITE_HOURLY_IRRADIANCE_SQL}) JOIN nat_hourly USING (timestamp)
  WHERE ghi IS NOT NULL AND solar_production_mw IS NOT NULL),
candidates AS (
  SELECT site_id FROM paired GROUP BY site_id
  HAVING 2 * count(*) >= (SELECT count(solar_production_mw) FROM nat_hourly)),
{', '.join(steps)} {found})
JOIN (SELECT site_id, arg_min(latitude, payload_id) AS latitude, arg_min(longitude, payload_id) AS longitude
      FROM irradiance_payloads GROUP BY site_id) USING (site_id)""",
        "nat_hourly",
    )


SELECT_WEATHER_SITES_SQL = _choice_sql(N_SITES)
