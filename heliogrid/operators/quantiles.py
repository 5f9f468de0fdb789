"""Exact quantiles of groups of any size.

Collecting or sorting a group's values puts the whole group into one task. Here
the values stay where they are: each round counts them in equal steps between a
quantile's bounds and keeps the step that holds it, until its bounds meet. Only
the counts of the steps are shuffled. Measured values take two to four rounds; more are needed
only where they differ by many orders of magnitude.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliogrid.operators.joins import broadcast_if_small
from heliogrid.session import materialize

# Steps in which values are counted between two bounds.
STEPS = 1024


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, levels: Mapping[str, float]) -> DataFrame:
    """Per key, ``n`` and the quantile of each level (name -> share from 0 to 1).

    Quantiles lie at position (n - 1) * share of the sorted values and are
    linear between two of them. NULL and NaN values and rows with a NULL key are
    left out; a key without other rows is absent.
    """
    v = F.col(value).cast("double")
    valid = v.isNotNull() & ~F.isnan(v)
    for k in keys:
        valid = valid & F.col(k).isNotNull()
    # Repeated values are counted once for all rounds.
    values = materialize(df.where(valid).groupBy(*keys, v.alias("_v")).agg(F.count("*").alias("_n")))
    groups = materialize(values.groupBy(*keys).agg(F.sum("_n").alias("n"), F.min("_v").alias("low"), F.max("_v").alias("high")))
    position = {name: (F.col("n") - 1) * F.lit(float(share)) for name, share in levels.items()}
    ranks = F.array_distinct(F.array(*[f(p).cast("long") for p in position.values() for f in (F.floor, F.ceil)]))
    targets = groups.select(*keys, F.explode(ranks).alias("rank"), "low", "high", F.lit(0).cast("long").alias("below"))
    found = None
    while True:
        targets = materialize(targets)
        done = targets.where("low = high").select(*keys, "rank", "low")
        found = done if found is None else found.unionByName(done)
        wanted = targets.where("low < high")
        if wanted.isEmpty():
            break
        # Halves, as the difference of two large numbers may be infinite.
        share = (F.col("_v") / 2 - F.col("low") / 2) / (F.col("high") / 2 - F.col("low") / 2)
        step = F.least(F.floor(share * STEPS), F.lit(STEPS - 1))
        near = values.join(broadcast_if_small(wanted), list(keys)).where(F.col("_v").between(F.col("low"), F.col("high")))
        counts = near.groupBy(*keys, "rank", "below", step.alias("step")).agg(
            F.sum("_n").alias("count"), F.min("_v").alias("low"), F.max("_v").alias("high")
        )
        upto = F.col("below") + F.sum("count").over(Window.partitionBy(*keys, "rank").orderBy("step"))
        counts = counts.withColumn("upto", upto).withColumn("below", F.col("upto") - F.col("count"))
        targets = counts.where((F.col("below") <= F.col("rank")) & (F.col("rank") < F.col("upto"))).select(*keys, "rank", "low", "high", "below")
    ranked = found.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("rank", "low"))).alias("_at"))

    def between(p):
        lower, upper = F.floor(p).cast("long"), F.ceil(p).cast("long")
        left, right = (F.element_at("_at", r) for r in (lower, upper))
        return F.when(lower == upper, left).otherwise((upper - p) * left + (p - lower) * right)

    return groups.join(ranked, list(keys)).select(*keys, "n", *[between(p).alias(name) for name, p in position.items()])
