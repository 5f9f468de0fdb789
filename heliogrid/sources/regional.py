"""Regional export lines: tolerant parsing, rejected-line counts, quarantine.

The landed table holds one row per physical line of a ';'-separated export
file; line 1 of each file is its header. Files differ in column order and may
carry extra columns, so fields are looked up by header name per file.

Rules, applied to every line after line 1:

- a blank line gives no row;
- a line with more fields than its header gives no row, even when the only
  surplus field is empty (a trailing ';');
- a shorter line gets NULL for its missing fields;
- in every column a field equal to a missing token is NULL;
- a line whose ``Date`` field is ``Date`` is a repeated header and is dropped
  before any value is cast;
- the time keeps its offset and becomes a UTC instant; a non-NULL time that
  does not parse fails the job;
- measures are plain decimal numbers; other text (such as a comma decimal) is NULL;
- the region text is kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliogrid.functions.csvline import split_fields
from heliogrid.functions.time import strict, try_parse_instant
from heliogrid.functions.values import missing_to_null, to_decimal
from heliogrid.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from heliogrid.schemas import REGIONAL_HEADER

REGIONAL_FIELDS = {
    "region_text": REGIONAL_HEADER["region"],
    "date_text": REGIONAL_HEADER["date"],
    "time_text": REGIONAL_HEADER["datetime"],
    "solar_text": REGIONAL_HEADER["solar_production_mw"],
    "consumption_text": REGIONAL_HEADER["consumption_mw"],
}


def file_headers(lines: DataFrame, fields: dict[str, str], sep: str = ";") -> DataFrame:
    """One row per file: number of header fields and the 1-based position of
    each wanted header name (NULL when the header lacks it)."""
    first = (
        lines.where(F.col("line_no") == 1)
        .groupBy("file_id")
        .agg(F.min_by("line", "line_id").alias("header_line"))
        .select("file_id", split_fields("header_line", sep).alias("hf"))
    )
    positions = [
        F.nullif(F.array_position("hf", name), F.lit(0)).cast("int").alias(f"pos_{key}")
        for key, name in fields.items()
    ]
    return first.select("file_id", F.size("hf").alias("n_header"), *positions)


def classify_lines(
    lines: DataFrame,
    fields: dict[str, str] = REGIONAL_FIELDS,
    repeated_header_key: str | None = "date_text",
    sep: str = ";",
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Every line with its fields looked up by name in its file's header.

    ``lines`` has line_id, file_id, line_no (1 is the header) and line.
    ``fields`` maps output column -> header name. The result has line_id,
    file_id, line_no, line, is_body (after line 1), is_blank, too_many_fields,
    is_row (a body line the reader turns into a row), is_repeated_header (the
    ``repeated_header_key`` field equals its own header name) and one text
    column per entry of ``fields``, with missing tokens already NULL.

    The header lookup has one narrow row per file. It is broadcast when the
    number of files is within ``broadcast_rows``; beyond that it is a shuffle
    join on file_id, where adaptive execution splits a file holding many lines.
    """
    headers = broadcast_if_small(file_headers(lines, fields, sep), broadcast_rows)
    # Split before the join: above it, each column taken from the fields, and each
    # filter on one of them, would split the line again.
    split = lines.select("line_id", "file_id", "line_no", "line", split_fields("line", sep).alias("_values"))
    joined = split.join(headers, "file_id", "left")
    values = F.col("_values")

    def field(key: str) -> Column:
        return missing_to_null(F.try_element_at(values, F.col(f"pos_{key}")))

    is_body = F.col("line_no") > 1
    is_blank = F.col("line") == ""
    too_many = F.size(values) > F.coalesce(F.col("n_header"), F.lit(0))
    staged = joined.select(
        "line_id",
        "file_id",
        "line_no",
        "line",
        is_body.alias("is_body"),
        is_blank.alias("is_blank"),
        (~is_blank & too_many).alias("too_many_fields"),
        *[field(key).alias(key) for key in fields],
    )
    is_row = F.col("is_body") & ~F.col("is_blank") & ~F.col("too_many_fields")
    if repeated_header_key is None:
        repeated = F.lit(False)
    else:
        repeated = is_row & F.coalesce(F.col(repeated_header_key) == F.lit(fields[repeated_header_key]), F.lit(False))
    return staged.withColumns({"is_row": is_row, "is_repeated_header": repeated})


def typed_lines(classified: DataFrame) -> DataFrame:
    """Classified lines with typed values, from which readings, counts and the
    quarantine follow without parsing anything again.

    Text that is no time is kept in ``bad_time``; it fails only jobs that use
    the time. ``line`` is kept for body lines without a usable reading.
    """
    # In a projection of its own, so that each text is parsed once.
    classified = classified.withColumn("time", try_parse_instant("time_text"))
    time = F.col("time")
    usable = F.col("is_row") & ~F.col("is_repeated_header") & time.isNotNull() & F.col("region_text").isNotNull()
    return classified.select(
        "line_id", "file_id", "line_no", "is_body", "is_blank", "too_many_fields", "is_row", "is_repeated_header",
        time,
        F.when(time.isNull(), F.col("time_text")).alias("bad_time"),
        F.col("region_text").alias("region"),
        to_decimal("solar_text").alias("solar_production_mw"),
        to_decimal("consumption_text").alias("consumption_mw"),
        F.when(F.col("is_body") & ~usable, F.col("line")).alias("line"),
    )


def _time() -> Column:
    return strict(F.col("time"), "bad_time", "regional time")


def readings_of(typed: DataFrame) -> DataFrame:
    """The readings among typed lines (repeated headers dropped first)."""
    kept = typed.where(F.col("is_row") & ~F.col("is_repeated_header"))
    return kept.select("file_id", "line_no", _time().alias("timestamp"), "region", "solar_production_mw", "consumption_mw")


def line_counts_of(lines: DataFrame) -> DataFrame:
    """Per file: lines after the header, lines read as rows (repeated headers
    included) and lines skipped (blank or with too many fields)."""
    counts = lines.groupBy("file_id").agg(F.count_if("is_body").alias("n_lines"), F.count_if("is_row").alias("n_rows"))
    return counts.withColumn("n_rejected", F.col("n_lines") - F.col("n_rows"))


def quarantine_of(typed: DataFrame) -> DataFrame:
    """Body lines that yield no usable reading, with the first reason that applies:
    blank, too_many_fields, repeated_header, no_time, no_region."""
    reason = (
        F.when(F.col("is_blank"), F.lit("blank"))
        .when(F.col("too_many_fields"), F.lit("too_many_fields"))
        .when(F.col("is_repeated_header"), F.lit("repeated_header"))
        .when(_time().isNull(), F.lit("no_time"))
        .when(F.col("region").isNull(), F.lit("no_region"))
    )
    rows = typed.where("is_body").select("line_id", "file_id", "line_no", reason.alias("reason"), "line")
    return rows.where(F.col("reason").isNotNull())


def readings_from_classified(classified: DataFrame) -> DataFrame:
    return readings_of(typed_lines(classified))


def parse_regional_lines(lines: DataFrame, **kwargs) -> DataFrame:
    """Typed regional readings: one row per line the tolerant reader keeps.

    Columns: file_id, line_no, timestamp, region, solar_production_mw, consumption_mw.
    """
    return readings_from_classified(classify_lines(lines, **kwargs))


def count_rejected_lines(lines: DataFrame, **kwargs) -> DataFrame:
    return line_counts_of(classify_lines(lines, **kwargs))


def quarantine_regional_lines(lines: DataFrame, **kwargs) -> DataFrame:
    return quarantine_of(typed_lines(classify_lines(lines, **kwargs)))
