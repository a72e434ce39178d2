"""Read and write feed deliveries as UTF-8 CSV files with headers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedbook.functions.labels import null_to_empty
from deedbook.operators.joins import lookup
from deedbook.operators.versions import partition_by_key_range
from deedbook.schema.feed import FEED_FIELDS, OMITTABLE_FIELDS
from deedbook.schema.model import SchemaError
from deedbook.sources.csv_records import CsvRecords, cell_value, read_csv_records
from deedbook.sources.scratch import materialize

# Quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_PATH_DATE_PATTERN = r".*([0-9]{4}-[0-9]{2}-[0-9]{2})"

# line_id = delivery date in epoch days * _MAX_LINES_PER_DAY + record number within the delivery.
_MAX_LINES_PER_DAY = 10**12


def read_feed_csv(
    spark: SparkSession, location: str, *, undated_on: date | None = None
) -> DataFrame:
    """Read every file under ``location`` as ``line_id``, ``delivered_on``, ``record_no`` and the 23 fields.

    Columns are resolved by name from each file's header, so their order may differ between files and
    any number of unknown columns is ignored. All fields are strings; empty or missing values become ''.
    Raises ``SchemaError`` if a file is missing a required column or has an unterminated quote.

    A file's delivery date is the last yyyy-MM-dd in its path, falling back to ``undated_on`` and then
    to its UTC modification date. Records are numbered consecutively across a delivery's files, in
    natural sort order of their paths.
    """
    parsed = read_csv_records(spark, location)
    file_metadata = materialize(_build_file_metadata(parsed, undated_on))
    _validate_files(file_metadata)

    values = F.transform(
        F.transform("places", lambda index: null_to_empty(F.get("cells", index))),
        cell_value,
    )
    records = lookup(parsed.records.where("number > 0"), file_metadata, "file").select(
        "delivered_on",
        (F.col("records_before") + F.col("number")).alias("record_no"),
        values.alias("fields"),
    )
    return records.selectExpr(
        f"unix_date(delivered_on) * {_MAX_LINES_PER_DAY} + record_no AS line_id",
        "delivered_on",
        "record_no",
        *(f"fields[{index}] AS {name}" for index, name in enumerate(FEED_FIELDS)),
    )


def write_feed_csv(
    lines: DataFrame,
    output_dir: str,
    fields: Sequence[str] = tuple(FEED_FIELDS),
    *,
    compression: str | None = None,
) -> None:
    """Write feed lines to a new directory, partitioned by delivery date and sorted so they read back in order."""
    (
        partition_by_key_range(lines, "line_id")
        .sortWithinPartitions("delivered_on", "line_id")
        .select("delivered_on", *fields)
        .write.partitionBy("delivered_on")
        .options(header=True, quoteAll=True, **_CSV_OPTIONS)
        .csv(output_dir, compression=compression)
    )


def _build_file_metadata(parsed: CsvRecords, undated_on: date | None) -> DataFrame:
    """Return each file's delivery date, record offset in the delivery, field indices and any error (``fault``)."""
    delivery_window = Window.partitionBy("delivered_on").orderBy(
        _natural_sort_key("file"), "file"
    )
    path_date = F.regexp_extract("file", _PATH_DATE_PATTERN, 1).try_cast("date")
    modified_date = F.expr(
        "date_from_unix_date(int(unix_seconds(modified_at) div 86400))"
    )
    field_indices = F.transform(
        F.lit(FEED_FIELDS),
        lambda name: (F.array_position("header", name) - 1).cast("int"),
    )
    missing_cols = F.array_except(
        F.lit([name for name in FEED_FIELDS if name not in OMITTABLE_FIELDS]), "header"
    )
    has_bare_cr = F.exists(
        "cells", lambda cell: F.regexp_replace(cell, '"[^"]*"', "").contains("\r")
    )
    error = (
        F.when(F.col("ends_in_quotes"), "never closes a quoted value")
        .when(has_bare_cr, "ends its lines with CR alone")
        .when(
            F.size(missing_cols) > 0,
            F.concat(
                F.lit("lacks the required columns "), F.array_join(missing_cols, ", ")
            ),
        )
    )
    data_record_count = F.col("records") - 1
    return (
        parsed.files.join(parsed.headers, "file")
        .withColumn(
            "delivered_on", F.coalesce(path_date, F.lit(undated_on), modified_date)
        )
        .withColumn("header", F.transform("cells", cell_value))
        .withColumn(
            "records_before",
            F.sum(data_record_count).over(delivery_window) - data_record_count,
        )
        .select(
            "file",
            "delivered_on",
            "records_before",
            field_indices.alias("places"),
            error.alias("fault"),
        )
    )


def _natural_sort_key(path_col: str) -> Column:
    """Zero-pad the numbers in a path so that part 9 sorts before part 10."""
    return F.regexp_replace(
        F.regexp_replace(path_col, "[0-9]+", "000000000000$0"), "0*([0-9]{12,})", "$1"
    )


def _validate_files(file_metadata: DataFrame) -> None:
    if invalid_file := file_metadata.where(F.isnotnull("fault")).first():
        raise SchemaError(f"{invalid_file.file} {invalid_file.fault}")
