"""Descriptive statistics as DataFrame steps.

Exact statistics (median, hinges, linear quartiles) hold each group's values
in one task, as any exact order statistic does. They are meant for hourly
series, whose groups are bounded by the number of hours in the period, not
by the raw data volume. For raw readings use :func:`approx_quantiles`, which
merges fixed-size sketches and stays cheap whatever the group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unpivot(df: DataFrame, ids: Sequence[str], columns: Sequence[str],
            variable: str = "variable", value: str = "value") -> DataFrame:
    """Wide to long, one row per id and column; NULL values are kept."""
    return df.unpivot(list(ids), list(columns), variable, value)


def long_counts(wide: DataFrame, columns: Sequence[str], name: str, value: str) -> DataFrame:
    """Turns one-row count columns into rows (``name``, ``value``), keeping other columns."""
    keep = [c for c in wide.columns if c not in columns]
    return wide.unpivot(keep, list(columns), name, value)


def describe(long: DataFrame, groups: Sequence[str], value: str = "value") -> DataFrame:
    """Per group over non-NULL values: n, min, max, mean, exact median and the
    sample standard deviation (NULL when n < 2). All NULL when n = 0."""
    v = F.col(value)
    return long.groupBy(*groups).agg(
        F.count(v).alias("n"),
        F.min(v).cast("double").alias("min"),
        F.max(v).cast("double").alias("max"),
        F.avg(v).alias("mean"),
        F.median(v).cast("double").alias("median"),
        F.stddev_samp(v).alias("sd"),
    )


def _whiskers(long: DataFrame, box: DataFrame, groups: Sequence[str], value: str,
              lo: str, hi: str) -> DataFrame:
    """Whiskers and outlier count from the box edges ``lo`` and ``hi``.

    ``box`` has one row per group (a handful of variables or hours), so it is
    joined back by broadcast.
    """
    spread = F.col(hi) - F.col(lo)
    lower_fence = F.col(lo) - F.lit(1.5) * spread
    upper_fence = F.col(hi) + F.lit(1.5) * spread
    v = F.col(value)
    inside = (v >= lower_fence) & (v <= upper_fence)
    joined = long.where(v.isNotNull()).join(F.broadcast(box.select(*groups, lo, hi)), list(groups), "inner")
    return joined.groupBy(*groups).agg(
        F.min(F.when(inside, v)).alias("lower_whisker"),
        F.max(F.when(inside, v)).alias("upper_whisker"),
        F.count_if(~inside).alias("n_outliers"),
    )


def tukey_box(long: DataFrame, groups: Sequence[str], value: str = "value") -> DataFrame:
    """Tukey box statistics per group over non-NULL values.

    With n values sorted x1..xn and depth d = floor((n + 3) / 2) / 2, the lower
    hinge is the mean of x at positions floor(d) and ceil(d), the upper hinge the
    same counted from the top. Whiskers reach the furthest values within 1.5
    box lengths; values beyond are outliers.
    """
    v = F.col(value)
    vals = long.where(v.isNotNull())
    w = Window.partitionBy(*groups).orderBy(v)
    ranked = vals.select(*groups, v.cast("double").alias("_v"), F.row_number().over(w).alias("_rn"))
    g = ranked.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"))
    depth = F.floor((F.col("n") + 3) / 2) / 2
    with_n = ranked.join(F.broadcast(g.select(*groups, "n", depth.alias("_d"))), list(groups))
    lo1, lo2 = F.floor("_d"), F.ceil("_d")
    hi1, hi2 = F.col("n") + 1 - F.floor("_d"), F.col("n") + 1 - F.ceil("_d")
    rn = F.col("_rn")
    box = with_n.groupBy(*groups).agg(
        F.first("n").alias("n"),
        ((F.max(F.when(rn == lo1, F.col("_v"))) + F.max(F.when(rn == lo2, F.col("_v")))) / 2).alias("lower_hinge"),
        ((F.max(F.when(rn == hi1, F.col("_v"))) + F.max(F.when(rn == hi2, F.col("_v")))) / 2).alias("upper_hinge"),
        F.median("_v").alias("median"),
    )
    whiskers = _whiskers(vals, box, groups, value, "lower_hinge", "upper_hinge")
    return box.join(whiskers, list(groups), "left").select(
        *groups, "n", "lower_hinge", "median", "upper_hinge", "lower_whisker", "upper_whisker", "n_outliers"
    )


def quartile_box(long: DataFrame, groups: Sequence[str], value: str = "value") -> DataFrame:
    """Linear quartiles at position (n - 1) p, whiskers within 1.5 IQR and the
    outlier count, per group over non-NULL values. Empty groups are absent."""
    v = F.col(value)
    vals = long.where(v.isNotNull())
    q = F.percentile(v.cast("double"), [0.25, 0.5, 0.75])
    box = vals.groupBy(*groups).agg(F.count(v).alias("n"), q.alias("_q")).select(
        *groups, "n",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
    )
    whiskers = _whiskers(vals, box, groups, value, "q1", "q3")
    return box.join(whiskers, list(groups), "left").select(
        *groups, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"
    )


def approx_quantiles(df: DataFrame, groups: Sequence[str], value: str, levels: dict[str, float],
                     accuracy: int = 10_000) -> DataFrame:
    """Per group: the exact count of non-NULL values and sketch quantiles.

    ``percentile_approx`` merges fixed-size sketches built on each partition,
    so a hot group costs no more memory than a small one. With the default
    accuracy the rank error is at most n / 10,000. Quantiles are NULL when a
    group has no value.
    """
    v = F.col(value)
    q = F.percentile_approx(v, list(levels.values()), accuracy)
    agg = df.groupBy(*groups).agg(F.count(v).alias("n"), q.alias("_q"))
    return agg.select(*groups, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(levels)])


def column_moments(df: DataFrame, columns: Sequence[str]) -> Column:
    """A scalar subquery with the mean and sample sd of each column.

    Evaluated once per query and used as a constant, so standardizing needs
    neither a cross join nor a window over the whole table.
    """
    fields = []
    for c in columns:
        fields.append(F.avg(c).alias(f"{c}_mean"))
        fields.append(F.stddev_samp(c).alias(f"{c}_sd"))
    return df.agg(F.struct(*fields).alias("m")).scalar()


def zscore_columns(df: DataFrame, columns: Sequence[str], suffix: str = "_z",
                   rename: dict[str, str] | None = None) -> DataFrame:
    """Adds (x - mean) / sd per column, using the column's mean and sample sd
    over its non-NULL values; NULL where x is NULL or sd is 0 or undefined."""
    rename = rename or {}
    m = column_moments(df, columns)
    out = {}
    for c in columns:
        mean, sd = m.getField(f"{c}_mean"), m.getField(f"{c}_sd")
        z = F.when(sd > 0, (F.col(c) - mean) / sd)
        out[rename.get(c, c + suffix)] = z
    return df.withColumns(out)


def pearson(x, y) -> Column:
    """Pearson correlation over rows where both are non-NULL; NULL when fewer
    than two pairs or either side is constant (never a division error)."""
    sxy, sxx, syy = F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def pair_count(x, y) -> Column:
    return F.regr_count(y, x)


def ols_line(y, x) -> tuple[Column, Column]:
    """Least-squares slope and intercept of y on x over complete pairs; NULL
    when fewer than two pairs or x is constant."""
    sxx, sxy = F.regr_sxx(y, x), F.regr_sxy(y, x)
    slope = F.when(sxx > 0, sxy / sxx)
    intercept = F.regr_avgy(y, x) - slope * F.regr_avgx(y, x)
    return slope, intercept


def argmax_hour(df: DataFrame, groups: Sequence[str], hour: str, mean: str) -> DataFrame:
    """Per group, the hour with the highest mean, the earliest on ties.

    ``max_by`` over a (mean, -hour) ordering key is a partial aggregate, so no
    window or sort of the whole group is needed.
    """
    key = F.struct(F.col(mean).alias("m"), (-F.col(hour)).alias("h"))
    return (
        df.where(F.col(mean).isNotNull())
        .groupBy(*groups)
        .agg(F.max(key).alias("_best"))
        .select(*groups, (-F.col("_best.h")).cast("int").alias("peak_hour"), F.col("_best.m").alias("peak_mean"))
    )
