"""Reconciliation checks that find inconsistencies between related tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook import policy
from deedbook.functions.labels import as_map
from deedbook.functions.money import (
    commission,
    null_to_zero,
    standard_expenses,
    round_to_cents,
)
from deedbook.operators.joins import lookup, union_all
from deedbook.operators.merge import first_per_key
from deedbook.reports.deals import get_closed_deals_with_listing, is_converted
from deedbook.schema.types import MONEY, MONEY_TOTAL
from deedbook.schema.warehouse import COMMISSION_RATE_COLUMN
from deedbook.sources.books import Source, open_books

_COMMISSION_ITEM = "Commission"


def reconcile_commissions(spark: SparkSession, source: Source) -> DataFrame:
    """Return closed-deal commissions and standard expenses that are missing or do not match the firm's rates."""
    books = open_books(spark, source)
    rates = books["service_types"].dropna()
    commission_due = commission("agreed_price", F.col(COMMISSION_RATE_COLUMN))
    expected = {
        _COMMISSION_ITEM: round_to_cents(commission_due),
        **standard_expenses(commission_due),
    }
    entries = union_all(
        [
            books["revenues"].select(
                "transaction_id", F.lit(_COMMISSION_ITEM).alias("item"), "amount"
            ),
            books["expenses"].select(
                "transaction_id", F.col("category_name").alias("item"), "amount"
            ),
        ]
    )
    booked_amounts = entries.groupBy("transaction_id").agg(
        *(
            F.sum(F.when(F.col("item") == item, F.col("amount"))).alias(item)
            for item in expected
        )
    )
    items = {
        item: F.struct(amount.alias("expected"), F.col(item).alias("booked"))
        for item, amount in expected.items()
    }
    return (
        lookup(get_closed_deals_with_listing(books), rates, "service_name")
        .join(booked_amounts, "transaction_id", "left")
        .select("transaction_id", F.explode(as_map(items)).alias("item", "amounts"))
        .where(~F.equal_null("amounts.booked", "amounts.expected"))
        .select(
            "transaction_id",
            "item",
            "amounts.expected",
            F.col("amounts.booked").try_cast(MONEY).alias("booked"),
            (null_to_zero("amounts.booked") - F.col("amounts.expected"))
            .cast(MONEY_TOTAL)
            .alias("difference"),
        )
    )


def reconcile_attendance(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each open house's reported attendance with its sign-in count, and count out-of-hours sign-ins."""
    books = open_books(spark, source)
    open_houses = books["open_houses"]
    is_within_hours = F.col("signed_in_at").between(
        F.col("start_time"), F.col("end_time")
    )
    sign_in_counts = (
        lookup(books["open_house_attendees"], open_houses, "open_house_id")
        .groupBy("open_house_id")
        .agg(
            F.count("*").alias("sign_ins"),
            F.count_if(~is_within_hours).alias("outside_hours"),
        )
    )
    diff = F.col("sign_ins") - F.col("attendees_count")
    finding = (
        F.when(diff == 0, "match")
        .when(diff < 0, "fewer")
        .when(diff > 0, "more")
        .otherwise("unstated")
    )
    return (
        open_houses.select("open_house_id", "attendees_count")
        .join(sign_in_counts, "open_house_id", "left")
        .fillna(0, ["sign_ins", "outside_hours"])
        .withColumns({"difference": diff, "finding": finding})
    )


def reconcile_listing_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per inconsistency between a listing's status, date or seller and its deal or service type."""
    books = open_books(spark, source)
    status = F.col("listing_status")
    service = F.col("service_name")
    converted = is_converted("listing_status")
    closed = F.col("deal_status").eqNullSafe(policy.CLOSED)
    checks = {
        "converted_without_deal": converted & ~closed,
        "deal_not_converted": closed & ~converted,
        "wrong_outcome": ((status == policy.SOLD) & (service == policy.LEASE_SERVICE))
        | ((status == policy.RENTED) & service.isin(*policy.SALE_SERVICES)),
        "closed_before_listed": F.col("closing_date") < F.col("list_date"),
        "buyer_is_seller": F.col("buyer_client_id") == F.col("seller_client_id"),
    }
    # Deduplicate to one deal per listing, preferring closed deals and then the lowest transaction_id.
    deals = books["deals"].withColumnRenamed("status", "deal_status")
    deals = first_per_key(
        deals.withColumn("order", F.struct(~closed, "transaction_id")),
        ["listing_id"],
        "order",
    )
    return (
        books["listings"]
        .withColumnRenamed("status", "listing_status")
        .join(deals, "listing_id", "left")
        .select("*", F.explode(as_map(checks)).alias("finding", "applies"))
        .where("applies")
        .select(
            "listing_id", "finding", "listing_status", "transaction_id", "deal_status"
        )
    )
