"""Report feed issues that a load handles silently: corrections, conflicts, overwritten history and hot keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.functions.labels import as_map, null_to_empty
from deedbook.functions.money import difference
from deedbook.functions.packing import optimizer_barrier
from deedbook.functions.parsing import parse_integer
from deedbook.operators.joins import lookup, union_all
from deedbook.operators.merge import get_latest_per_key
from deedbook.operators.windows import OrderedGroups
from deedbook.plans.staging import (
    validate_lines,
    read_validated_feed,
    get_valid_lines,
    staged_rows,
)
from deedbook.reports.deals import is_closed
from deedbook.schema.feed import FEED_KEYS, STAGING
from deedbook.sources.books import Source, open_feed
from deedbook.sources.scratch import materialize

# Entities repeated across feed records: each one's key columns, and the attributes loaded from a single record.
_ENTITIES = {
    "zip": (["zip_code"], ["city_name"]),
    "agent": (FEED_KEYS["agent"], ["agent_full_name", "agent_phone", "office_name"]),
    "client": (
        FEED_KEYS["client"],
        ["client_full_name", "client_phone", "client_type"],
    ),
    "property": (
        FEED_KEYS["property"],
        ["neighborhood_name", "property_type", "bedrooms", "bathrooms"],
    ),
}

_LISTING_COLUMN_RENAMES = {
    "property_address": "address",
    "transaction_date": "list_date",
}
_KEY_FIELDS = [
    "agent_email",
    "client_email",
    "office_name",
    "property_address",
    "zip_code",
]


def feed_correction_log(spark: SparkSession, source: Source) -> DataFrame:
    """For each valid line that supersedes an earlier one, list the staging columns whose cleaned value changed."""
    columns = sorted(STAGING.columns[1:])
    lines = open_feed(spark, source)
    line_keys = lines.select(
        "line_id", parse_integer(F.col("raw_id"), "bigint").alias("raw_id")
    )
    typed_lines = get_valid_lines(validate_lines(lines)).select(
        "line_id", "raw_id", optimizer_barrier("line_id", *columns).alias("line")
    )
    versions = (
        OrderedGroups.of(typed_lines, ["raw_id"], "line_id", line_keys.dropna())
        .lag(F.col("line"), "previous")
        .rows
    )
    names_if_changed = [
        F.expr(f"if(line.{name} <> previous.{name}, '{name}', NULL)")
        for name in columns
    ]
    changed_columns = F.array_compact(F.array(names_if_changed))
    return versions.where(F.isnotnull("previous")).select(
        "line_id",
        "raw_id",
        F.col("previous.line_id").alias("previous_line_id"),
        F.array_join(changed_columns, ",").alias("changed_columns"),
        F.size(changed_columns).alias("changed_count"),
    )


def feed_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per attribute of a ZIP, agent, client or property with conflicting staged values.

    ``first_value`` comes from the lowest ``raw_id``; ``dissenting_records`` counts records with a different value.
    """
    required_columns = dict.fromkeys(
        column
        for key, attributes in _ENTITIES.values()
        for column in [*key, *attributes]
    )
    staged = materialize(
        staged_rows(read_validated_feed(spark, source), ["raw_id", *required_columns])
    )
    group_columns = ["entity", "entity_key", "key_zip", "attribute", "record_count"]
    return (
        union_all(_find_conflicting_values(staged, entity) for entity in _ENTITIES)
        .groupBy(*group_columns, "value")
        .agg(F.sum("records").alias("records"), F.bool_or("is_first").alias("is_first"))
        .groupBy(group_columns)
        .agg(
            F.count("*").alias("distinct_values"),
            F.max_by("value", "is_first").alias("first_value"),
            (F.col("record_count") - F.max_by("records", "is_first")).alias(
                "dissenting_records"
            ),
        )
        .where(F.col("distinct_values") > 1)
    )


def _find_conflicting_values(staged: DataFrame, entity: str) -> DataFrame:
    """Unpivot the attributes to one value per row, for the few keys that have conflicting records."""
    key, attributes = _ENTITIES[entity]
    variants = staged.groupBy(*key, *attributes).agg(
        F.count("*").alias("records"), F.min("raw_id").alias("raw_id")
    )
    key_stats = variants.groupBy(key).agg(
        F.count("*").alias("variants"),
        F.sum("records").alias("record_count"),
        F.min("raw_id").alias("first_raw_id"),
    )
    attribute_map = as_map(
        {attribute: F.col(attribute).cast("string") for attribute in attributes}
    )
    return lookup(variants, key_stats.where(F.col("variants") > 1), key).select(
        F.lit(entity).alias("entity"),
        F.col(key[0]).alias("entity_key"),
        (F.col(key[1]) if len(key) > 1 else F.lit("")).alias("key_zip"),
        F.explode(attribute_map).alias("attribute", "value"),
        "record_count",
        "records",
        (F.col("raw_id") == F.col("first_raw_id")).alias("is_first"),
    )


def listing_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each listing's versions: runs of consecutive staged records with the same asking price and status."""
    listing_key = FEED_KEYS["listing"]
    tracked_columns = ["asking_price", "status"]
    staged = materialize(
        staged_rows(
            read_validated_feed(spark, source),
            ["raw_id", *listing_key, *tracked_columns],
        )
    )
    is_new_version = ~F.equal_null(F.struct(tracked_columns), "previous")
    records = (
        OrderedGroups.of(staged, listing_key, "raw_id")
        .lag(F.struct(tracked_columns), "previous")
        .lead(F.col("raw_id"), "next_raw_id")
        .running_sum(is_new_version.cast("int"), "version_no")
    )
    return (
        records.rows.groupBy(*listing_key, "version_no", *tracked_columns)
        .agg(
            F.min("raw_id").alias("from_raw_id"),
            F.max_by("next_raw_id", "raw_id").alias("until_raw_id"),
            F.count("*").alias("record_count"),
            F.min_by(
                difference("asking_price", "previous.asking_price"), "raw_id"
            ).alias("price_change"),
        )
        .withColumn("version_no", F.col("version_no").cast("int"))
        .withColumnsRenamed(_LISTING_COLUMN_RENAMES)
    )


def superseded_listings(spark: SparkSession, source: Source) -> DataFrame:
    """Return listings found only in superseded lines, because a correction changed their records' listing key.

    A load never deletes rows. If such a listing was loaded before its correction arrived, it
    remains in the warehouse, and if ``was_closed`` is true its deal is double-counted.
    """
    listing_key = FEED_KEYS["listing"]
    lines = materialize(
        get_valid_lines(read_validated_feed(spark, source)).select(
            "line_id", "raw_id", *listing_key, "status"
        )
    )
    return (
        lines.groupBy(listing_key)
        .agg(
            F.count("*").alias("line_count"),
            F.max("line_id").alias("last_line_id"),
            F.max_by("raw_id", "line_id").alias("last_raw_id"),
            F.bool_or(is_closed()).alias("was_closed"),
        )
        .join(
            get_latest_per_key(lines, ["raw_id"], "line_id")
            .select(listing_key)
            .distinct(),
            listing_key,
            "left_anti",
        )
        .withColumnsRenamed(_LISTING_COLUMN_RENAMES)
    )


def approx_feed_hot_keys(
    spark: SparkSession, source: Source, min_share: float = 0.003
) -> DataFrame:
    """Return key field values that appear in more than ``min_share`` of all feed lines; null counts as ''.

    This exposes placeholders such as an empty email before a load merges them into one row. A
    frequent-items sketch yields at most ``1 / min_share`` candidates per field, and a second scan
    counts only those, so the long tail of rare values is never shuffled.
    """
    keys_df = open_feed(spark, source).select(
        [null_to_empty(name).alias(name) for name in _KEY_FIELDS]
    )
    candidates = dict(
        zip(_KEY_FIELDS, keys_df.freqItems(_KEY_FIELDS, min_share).first())
    )
    candidate_matches = {
        name: F.when(F.col(name).isin(values), F.col(name))
        for name, values in candidates.items()
    }
    return (
        keys_df.select(
            F.explode(as_map(candidate_matches)).alias("field_name", "field_value")
        )
        .dropna()
        .groupBy("field_name", "field_value")
        .agg(F.count("*").alias("approx_lines"))
        .withColumn("total_lines", keys_df.agg(F.count("*")).scalar())
        .where(F.col("approx_lines") > F.col("total_lines") * min_share)
    )
