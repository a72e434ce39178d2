"""Validate and parse feed lines, and stage the latest version of each record."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook import policy
from deedbook.functions.packing import optimizer_barrier
from deedbook.functions.parsing import (
    parse_date,
    parse_decimal,
    parse_integer,
    parse_price,
    parse_state,
)
from deedbook.operators.joins import lookup
from deedbook.operators.merge import get_latest_per_key
from deedbook.operators.ranges import key_range_filter
from deedbook.operators.versions import get_latest_per_key_by_range
from deedbook.schema.feed import FEED, STAGING, STORED_STAGING, TEXT_LIMITS
from deedbook.schema.types import ONE_DECIMAL_PLACE
from deedbook.sources.books import Source, open_feed
from deedbook.sources.files import Folder
from deedbook.sources.store import TableStore

REJECTED_LINES = "rejected_lines"

_MIN_BYTES_PER_TASK = 256 * 2**10
_ROW_GROUP_BYTES = 128 * 2**20
_MAX_CORES_PER_ROW_GROUP = 4
_PARSED_FIELDS = [
    "raw_id",
    "bedrooms",
    "bathrooms",
    "sqft",
    "asking_price",
    "closed_price",
    "transaction_date",
]


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add ``parsed``, a struct of typed numeric and date fields, and ``reason``, the first failed check or null."""
    parsed = optimizer_barrier(
        parse_integer(F.col("raw_id"), "bigint").alias("raw_id"),
        parse_integer(F.col("bedrooms"), "int").alias("bedrooms"),
        parse_decimal(F.col("bathrooms"), ONE_DECIMAL_PLACE).alias("bathrooms"),
        parse_integer(F.col("sqft"), "int").alias("sqft"),
        parse_price(F.col("asking_price")).alias("asking_price"),
        parse_price(F.col("closed_price")).alias("agreed_price"),
        parse_date(F.col("transaction_date")).alias("transaction_date"),
    )
    too_long = " OR ".join(
        f"char_length({name}) > {limit}" for name, limit in TEXT_LIMITS.items()
    )
    reason = (
        F.when(F.isnull("parsed.raw_id"), "raw_id")
        .when(F.isnull("parsed.bedrooms"), "bedrooms")
        .when(F.isnull("parsed.bathrooms"), "bathrooms")
        .when(F.isnull("parsed.sqft"), "sqft")
        .when(
            F.isnull("parsed.asking_price") | F.isnull("parsed.agreed_price"), "price"
        )
        .when(F.isnull("parsed.transaction_date"), "date")
        .when(F.expr(too_long), "length")
    )
    return lines.withColumn("parsed", parsed).withColumn("reason", reason)


def read_validated_feed(
    spark: SparkSession, source: Source, feed_df: DataFrame | None = None
) -> DataFrame:
    """Read and validate the source's feed, reusing ``feed_df`` if the caller has already opened it.

    Validating a line costs more than shuffling it, and a row group can't be split across tasks. A Parquet
    feed is therefore repartitioned first if it has so few row groups that most cores would be idle.
    """
    lines = open_feed(spark, source) if feed_df is None else feed_df
    cores = spark.sparkContext.defaultParallelism
    size_bytes = (
        0
        if isinstance(source, Mapping)
        else Folder(spark, f"{source}/{FEED.name}.parquet").size()
    )
    row_groups = (
        max(len(lines.inputFiles()), size_bytes / _ROW_GROUP_BYTES) if size_bytes else 0
    )
    should_repartition = (
        cores * _MIN_BYTES_PER_TASK < size_bytes
        and row_groups * _MAX_CORES_PER_ROW_GROUP < cores
    )
    return validate_lines(
        lines.repartition(cores, "line_id") if should_repartition else lines
    )


def drop_parsed_text(checked: DataFrame) -> DataFrame:
    """Null out the raw numeric and date strings of valid lines, whose values are already in ``parsed``."""
    return checked.withColumns(
        {name: F.when(F.isnotnull("reason"), F.col(name)) for name in _PARSED_FIELDS}
    )


def bad_lines(checked: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with all feed columns and the rejection reason."""
    return checked.where(F.isnotnull("reason")).select(*FEED.columns, "reason")


def get_valid_lines(checked: DataFrame) -> DataFrame:
    """Return the lines that passed validation, with ``line_id``, ``delivered_on`` and the staging columns."""

    def to_staging_column(column: str) -> Column | str:
        if column == "state_code":
            return F.coalesce(
                parse_state(F.col(column)), F.lit(policy.DEFAULT_STATE)
            ).alias(column)
        return (
            F.expr(f"coalesce({column}, '') AS {column}")
            if column in TEXT_LIMITS
            else f"parsed.{column}"
        )

    return checked.where(F.isnull("reason")).select(
        "line_id", "delivered_on", *map(to_staging_column, STAGING.columns)
    )


def staged_rows(
    checked: DataFrame, columns: Sequence[str] = tuple(STORED_STAGING.columns)
) -> DataFrame:
    """Return the valid line with the highest ``line_id`` for each record. Only ``columns`` are shuffled."""
    lines = get_valid_lines(checked).select(F.col("line_id").alias("order"), *columns)
    return get_latest_per_key(lines, ["raw_id"], "order").select(*columns)


def get_delivery_statuses(checked: DataFrame) -> DataFrame:
    """Summarize validation results per delivery. A delivery is ``committed`` if it has no invalid lines."""
    is_invalid = F.isnotnull("reason")
    return (
        checked.groupBy("delivered_on")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_invalid).alias("bad_lines"),
            F.min(F.when(is_invalid, F.col("line_id"))).alias("first_bad_line_id"),
        )
        .withColumn("committed", F.col("bad_lines") == 0)
    )


def get_committed_lines(checked: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return the typed lines of deliveries that have no invalid lines."""
    return lookup(
        get_valid_lines(checked),
        statuses.where("committed").select("delivered_on"),
        "delivered_on",
        "left_semi",
    )


def get_latest_by_delivery(typed_lines: DataFrame) -> DataFrame:
    """Return the latest version of each record, as if deliveries were staged one by one in date order."""
    return get_latest_per_key(
        typed_lines, ["raw_id"], F.struct("delivered_on", "line_id")
    ).select(STORED_STAGING.columns)


def upsert_staged(store: TableStore, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` by ``raw_id``, replacing matched rows entirely, and return the full staging table."""
    return store.upsert(STAGING.name, batch, "raw_id")


def upsert_and_rewrite_staging(
    store: TableStore,
    typed_lines: DataFrame,
    existing_df: DataFrame,
    *,
    by_delivery: bool,
    line_ids: bool,
) -> DataFrame:
    """Upsert each record's latest line into ``existing_df``, and rewrite the staging table sorted by ``raw_id``.

    A single shuffle deduplicates the lines, replaces existing rows and sorts the result for row numbering.
    If ``by_delivery`` is true, a later delivery takes precedence over a higher ``line_id``.
    If ``line_ids`` is false, incoming rows are stored with a null ``line_id``.
    """
    order_by = ["is_sent", *(["delivered_on"] if by_delivery else []), "line_id"]
    versions = typed_lines.withColumn("is_sent", F.lit(True)).select(
        *STAGING.columns, *order_by
    )
    store.check_columns(STAGING.name, versions.select(STORED_STAGING.columns))
    merged = get_latest_per_key_by_range(
        versions.unionByName(existing_df, allowMissingColumns=True), "raw_id", order_by
    )
    if not line_ids:
        merged = merged.withColumn(
            "line_id", F.when(~F.col("is_sent"), F.col("line_id"))
        )
    return store.replace_clustered(
        STAGING.name, merged.select(STORED_STAGING.columns), "raw_id"
    )


def quarantine_lines(store: TableStore, checked: DataFrame) -> DataFrame:
    """Append invalid lines to the quarantine table, skipping those quarantined by an earlier run."""
    rejected = bad_lines(checked)
    if REJECTED_LINES in store:
        rejected = rejected.subtract(
            store[REJECTED_LINES].where(key_range_filter(rejected, "line_id"))
        )
    return store.append(REJECTED_LINES, rejected.hint("rebalance"))
