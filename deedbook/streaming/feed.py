"""Streaming jobs that incrementally maintain tables from feed lines."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from deedbook.concurrency import run_concurrently
from deedbook.functions.labels import month_label, null_to_empty
from deedbook.functions.money import commission, round_to_cents, total
from deedbook.functions.parsing import parse_state
from deedbook.operators.joins import lookup, union_all
from deedbook.operators.merge import get_latest_per_key
from deedbook.operators.ranges import key_range_filter
from deedbook.plans.proposal import deduplicate_by_natural_key
from deedbook.plans.staging import validate_lines, get_valid_lines, quarantine_lines
from deedbook.reports.deals import is_closed
from deedbook.schema.feed import STORED_STAGING
from deedbook.schema.warehouse import COMMISSION_RATE_COLUMN, WAREHOUSE
from deedbook.sources.books import Tables
from deedbook.sources.codes import build_seed_lookup
from deedbook.sources.scratch import materialized
from deedbook.sources.store import TableStore
from deedbook.streaming.tables import fold_into, build_store_writer, build_totals_writer

CLOSED_VOLUME = "closed_volume"
FEED_QUALITY = "feed_quality"

_VERSIONS = "record_versions"
_BOOKED_RATES = "booked_rates"
_VERSION_COLUMNS = [
    "raw_id",
    "line_id",
    "office_name",
    "transaction_date",
    "status",
    "service_type",
    "agreed_price",
]
_LOOKUP_TABLE_BY_COLUMN = {
    "city_name": "cities",
    "property_type": "property_types",
    "service_type": "service_types",
}


def _get_lookup_table(
    spark: SparkSession, books: Tables | None, table_name: str
) -> DataFrame:
    return (
        build_seed_lookup(spark, table_name)
        if books is None
        else deduplicate_by_natural_key(table_name, books[table_name])
    )


def _get_latest_versions(lines: DataFrame) -> DataFrame:
    # Wrap line_id in a struct so that nulls sort lowest instead of being ignored.
    return get_latest_per_key(lines, ["raw_id"], F.struct("line_id"))


def staging_upsert(lines: DataFrame, target: str) -> DataStreamWriter:
    """Upsert valid lines into ``staging_raw_data`` and quarantine each invalid line once in ``rejected_lines``.

    Each row stores its ``line_id``, so a late-arriving older version never overwrites a newer one. The
    target may be a warehouse shared with interleaved batch loads; any feed line supersedes a row loaded from CSV.
    """

    def apply_batch(store: TableStore, batch_df: DataFrame) -> None:
        with materialized(validate_lines(batch_df)) as validated_df:
            staging_df = get_valid_lines(validated_df).select(STORED_STAGING.columns)
            upsert_staging = partial(
                fold_into,
                store,
                STORED_STAGING.name,
                staging_df,
                "raw_id",
                _get_latest_versions,
            )
            run_concurrently(
                store.spark,
                [upsert_staging, partial(quarantine_lines, store, validated_df)],
            )

    return build_store_writer(lines, target, apply_batch)


def closed_volume(
    lines: DataFrame, target: str, books: Tables | None = None
) -> DataStreamWriter:
    """Maintain ``closed_volume``: the count, volume and commission of closed records per office and list month.

    Only the latest version of each record is counted. Those versions are stored in a narrow table, and each
    micro-batch updates the totals by the delta between its records' old and new versions.

    Service types and commission rates come from ``books`` if given, otherwise from the policy defaults.
    If the stream resumes with different rates, the next micro-batch recomputes the totals in full.
    """
    rates_df = _get_lookup_table(lines.sparkSession, books, "service_types").select(
        F.col("service_name").alias("service_type"), COMMISSION_RATE_COLUMN
    )
    current_rates = set(rates_df.collect())

    def apply_batch(store: TableStore, batch_df: DataFrame) -> None:
        if (
            _BOOKED_RATES in store
            and set(store[_BOOKED_RATES].collect()) == current_rates
        ):
            _update_totals(store, batch_df, rates_df)
        else:
            fold_into(store, _VERSIONS, batch_df, "raw_id", _get_latest_versions)
            store.replace(
                CLOSED_VOLUME,
                _sum_deltas(_compute_deltas(store[_VERSIONS], rates_df, 1)),
            )
            store.replace(_BOOKED_RATES, rates_df)

    return build_store_writer(
        get_valid_lines(validate_lines(lines)).select(_VERSION_COLUMNS),
        target,
        apply_batch,
    )


def _update_totals(store: TableStore, batch_df: DataFrame, rates_df: DataFrame) -> None:
    with materialized(_get_latest_versions(batch_df)) as updates_df:
        in_key_range = key_range_filter(updates_df, "raw_id")

        def compute_batch_deltas(sign: int) -> DataFrame:
            return _compute_deltas(
                store[_VERSIONS]
                .where(in_key_range)
                .join(updates_df, "raw_id", "left_semi"),
                rates_df,
                sign,
            )

        totals_and_retractions = [store[CLOSED_VOLUME], compute_batch_deltas(-1)]
        fold_into(store, _VERSIONS, updates_df, "raw_id", _get_latest_versions)
        store.replace(
            CLOSED_VOLUME,
            _sum_deltas(union_all([*totals_and_retractions, compute_batch_deltas(1)])),
        )


def _compute_deltas(
    versions_df: DataFrame, rates_df: DataFrame, sign: int
) -> DataFrame:
    return lookup(versions_df.where(is_closed()), rates_df, "service_type").select(
        "office_name",
        month_label("transaction_date").alias("list_month"),
        F.lit(sign).alias("closed_records"),
        (F.col("agreed_price") * sign).alias("closed_volume"),
        (
            round_to_cents(commission("agreed_price", F.col(COMMISSION_RATE_COLUMN)))
            * sign
        ).alias("commission"),
    )


def _sum_deltas(deltas_df: DataFrame) -> DataFrame:
    return (
        deltas_df.groupBy("office_name", "list_month")
        .agg(
            F.sum("closed_records").alias("closed_records"),
            total("closed_volume").alias("closed_volume"),
            total("commission").alias("commission"),
        )
        .where(F.col("closed_records") > 0)
    )


def feed_quality(
    lines: DataFrame, target: str, books: Tables | None = None
) -> DataStreamWriter:
    """Maintain ``feed_quality``: per-delivery counts of invalid lines and of valid lines with data quality warnings.

    Warnings flag lines that would not load accurately. Each line is checked once, against a snapshot of the
    lookup tables taken at stream start: from ``books`` if given, otherwise from the policy defaults.
    """

    def is_unknown_code(column: str, table_name: str) -> Column:
        known_codes_df = (
            _get_lookup_table(lines.sparkSession, books, table_name)
            .select(*WAREHOUSE[table_name].natural_key)
            .dropna()
        )
        return ~null_to_empty(column).isin(
            [code for (code,) in known_codes_df.collect()]
        )

    warning_conditions = {
        "defaulted_states": parse_state(F.col("state_code")).isNull(),
        "zero_asking": F.col("parsed.asking_price") == 0,
        "closed_without_price": is_closed() & (F.col("parsed.agreed_price") == 0),
        "unlisted_codes": F.greatest(
            *(
                is_unknown_code(column, table_name)
                for column, table_name in _LOOKUP_TABLE_BY_COLUMN.items()
            )
        ),
    }
    is_valid = F.isnull("reason")
    metrics_df = (
        validate_lines(lines)
        .groupBy("delivered_on")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(~is_valid).alias("bad_lines"),
            *(
                F.count_if(is_valid & condition).alias(name)
                for name, condition in warning_conditions.items()
            ),
        )
    )
    return build_totals_writer(metrics_df, target, FEED_QUALITY)
