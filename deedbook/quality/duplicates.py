"""Find duplicate clients and properties that a load's exact string matching misses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.functions.addresses import (
    normalize_address,
    normalize_zip,
    without_remarks,
)
from deedbook.functions.labels import as_map, null_to_empty
from deedbook.operators.graphs import connected_components
from deedbook.operators.joins import lookup
from deedbook.sources.books import Source, open_books, open_feed
from deedbook.sources.scratch import materialize

# Ten digits that aren't all the same.
_VALID_PHONE_PATTERN = r"\A(?!([0-9])\1{9})[0-9]{10}\z"


def client_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group clients connected by shared emails or phones, returning each with its group's lowest id and size.

    Emails are trimmed and lowercased, and phones are reduced to digits; empty emails and placeholder
    phones are ignored. Clients sharing a contact are linked to the lowest id among them rather than
    pairwise, so even a very common contact adds only one edge per client.
    """
    clients = open_books(spark, source)["brokerage_clients"]
    digits = F.regexp_replace("phone", "[^0-9]", "")
    match_keys = {
        "email": F.nullif(F.lower(F.trim("email")), F.lit("")),
        "phone": F.when(digits.rlike(_VALID_PHONE_PATTERN), digits),
    }
    contact_key = ["kind", "key"]
    contacts = clients.select(
        "client_id", F.explode(as_map(match_keys)).alias(*contact_key)
    ).dropna()
    contact_stats = contacts.groupBy(contact_key).agg(
        F.min("client_id").alias("a"), F.count("*").alias("users")
    )
    shared_contacts = contact_stats.where(F.col("users") > 1)
    edges = (
        lookup(contacts, shared_contacts, contact_key)
        .select("a", F.col("client_id").alias("b"))
        .where("a <> b")
    )

    members = materialize(
        connected_components(edges).withColumnRenamed("node", "client_id")
    )
    groups = members.groupBy("component").agg(
        F.min("client_id").alias("lowest"), F.count("*").alias("size")
    )
    return clients.join(
        lookup(members, groups, "component"), "client_id", "left"
    ).select(
        "client_id",
        F.coalesce("lowest", "client_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def match_property_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Match each address variant in the feed to a stored property, using the strictest rule that matches.

    - 'exact': compares the raw address and ZIP, which is the only comparison a load makes.
    - 'standardized': normalizes case, punctuation, abbreviations, unit notation, ZIP+4 and missing leading zeros.
    - 'without_remarks': also ignores building names, care-of lines and directions.
    - 'by_city': the feed has no valid ZIP, and the address is unique within the city.

    Every rule is an equi-join on a derived key; house and unit numbers must always match. If several
    stored properties match, the lowest id is chosen and ``candidates`` holds the match count. Unmatched
    variants of the same new property share their ``standard_address`` and ``standard_zip`` values.
    """
    address_columns = ["address", "zip_code"]
    address_variants = (
        open_feed(spark, source)
        .groupBy(
            null_to_empty("property_address").alias("address"),
            null_to_empty("zip_code").alias("zip_code"),
        )
        .agg(
            F.count("*").alias("line_count"),
            F.min_by("city_name", "line_id").alias("city_name"),
        )
    )
    stored_keys = (
        _with_match_keys(
            open_books(spark, source)["brokerage_properties"], needs_city=F.lit(True)
        )
        .groupBy("match_rule", "street", "area")
        .agg(
            F.min(F.struct("property_id", *address_columns)).alias("home"),
            F.count("*").alias("candidates"),
        )
        .where((F.col("match_rule") != "by_city") | (F.col("candidates") == 1))
    )
    feed_keys = _with_match_keys(address_variants, needs_city=F.isnull("standard_zip"))
    match = F.when(
        F.isnotnull("home"), F.struct("strictness", "match_rule", "candidates", "home")
    )
    return (
        lookup(feed_keys, stored_keys, ["match_rule", "street", "area"], "left")
        .groupBy(*address_columns, "line_count", "standard_address", "standard_zip")
        .agg(F.min(match).alias("best"))
        .select(
            F.col("address").alias("property_address"),
            "zip_code",
            "line_count",
            "standard_address",
            "standard_zip",
            "best.home.property_id",
            F.col("best.home.address").alias("stored_address"),
            F.col("best.home.zip_code").alias("stored_zip_code"),
            "best.match_rule",
            F.coalesce("best.candidates", F.lit(0)).alias("candidates"),
        )
    )


def _with_match_keys(properties: DataFrame, needs_city: Column) -> DataFrame:
    """Return one row per property and applicable match rule, with that rule's ``street`` and ``area`` join keys."""
    address = F.col("address")
    normalized = properties.withColumn(
        "bare_address", without_remarks(address)
    ).withColumns(
        {
            "standard_address": normalize_address(F.col("bare_address")),
            "standard_zip": normalize_zip(F.col("zip_code")),
        }
    )
    full_address = F.when(
        address == F.col("bare_address"), F.col("standard_address")
    ).otherwise(normalize_address(address))
    rules = {
        "exact": (address, F.col("zip_code")),
        "standardized": (full_address, F.col("standard_zip")),
        "without_remarks": (F.col("standard_address"), F.col("standard_zip")),
        "by_city": (
            F.col("standard_address"),
            F.when(needs_city, F.lower(F.trim("city_name"))),
        ),
    }
    match_keys = {
        rule: F.struct(street.alias("street"), area.alias("area"))
        for rule, (street, area) in rules.items()
    }
    # Text without a house number, such as 'Address withheld', identifies no property, so only exact matching applies.
    is_matchable = (F.col("match_rule") == "exact") | F.col("street").rlike("[0-9]")
    return (
        normalized.select(
            "*",
            F.posexplode(as_map(match_keys)).alias("strictness", "match_rule", "key"),
        )
        .select("*", "key.*")
        .where(F.isnotnull("area") & is_matchable)
    )
