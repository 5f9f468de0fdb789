"""Irradiance payloads: one site object per row with parallel hourly arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliogrid.functions.time import parse_naive_utc
from heliogrid.functions.values import nan_to_null

# Payload array -> dataset column.
ARRAYS = {
    "ghi": "shortwave_radiation_instant",
    "dni": "direct_radiation_instant",
    "dhi": "diffuse_radiation_instant",
}


def extract_irradiance_points(payloads: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per array position of each site object.

    The four arrays must have the same length; a NULL ``hourly`` or arrays of
    unequal length fail the job with a clear message instead of being padded.
    Times have no offset and are taken as UTC; NaN values become NULL.
    Columns named in ``keep`` are carried through after the others.
    """
    h = F.col("hourly")
    times = h.getField("time")
    arrays = {name: h.getField(field) for name, field in ARRAYS.items()}
    n = F.size(times)
    bad = h.isNull() | times.isNull()
    for arr in arrays.values():
        bad = bad | arr.isNull() | (F.size(arr) != n)
    checked = F.when(
        bad,
        F.raise_error(
            F.concat(
                F.lit("irradiance payload "),
                F.col("payload_id").cast("string"),
                F.lit(": hourly is missing or its arrays differ in length"),
            )
        ),
    ).otherwise(F.transform(times, lambda text: parse_naive_utc(text, "irradiance time")))
    # Times are parsed before they are exploded, as each later filter on the time
    # would parse it again. Only they are exploded; values are looked up by
    # position, as zipping the arrays first would build a struct for every point.
    points = payloads.select(
        "payload_id", "site_id", *keep, *[arr.alias(f"_{name}") for name, arr in arrays.items()],
        F.posexplode(checked).alias("position", "timestamp"),
    )
    return points.select(
        "payload_id",
        "site_id",
        F.col("position").cast("int").alias("position"),
        "timestamp",
        *[nan_to_null(F.get(f"_{name}", F.col("position"))).alias(name) for name in ARRAYS],
        *keep,
    )
