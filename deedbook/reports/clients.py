"""Reports on buyers and sellers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.functions.labels import full_name
from deedbook.functions.money import total
from deedbook.operators.ordering import assign_ntiles
from deedbook.reports.deals import booked_deals
from deedbook.sources.books import Source, open_books


def buyer_value_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Rank buyers into quartiles by net contribution, with quartile 1 the highest.

    Deals of any status are included if they have both revenue and expense records. Ties are
    broken by client ID.
    """
    books = open_books(spark, source)
    contributions = (
        booked_deals(books)
        .where(F.isnotnull("revenue") & F.isnotnull("expenses"))
        .groupBy(F.col("buyer_client_id").alias("client_id"))
        .agg(
            F.count("*").alias("total_deals"),
            total(F.col("revenue") - F.col("expenses")).alias("net_contribution"),
        )
    )
    clients = books["brokerage_clients"].select(
        "client_id", full_name().alias("client_name")
    )
    sort_order = [F.desc("net_contribution"), "client_id"]
    return assign_ntiles(
        clients.join(contributions, "client_id"), sort_order, 4, "clv_quartile"
    ).orderBy(sort_order)


def cross_sell_clients(spark: SparkSession, source: Source) -> DataFrame:
    """Return cross-sell leads: sellers whose listings all use the same service type."""
    books = open_books(spark, source)
    single_service_sellers = (
        books["listings"]
        .groupBy(F.col("seller_client_id").alias("client_id"))
        .agg(F.count_distinct("service_name").alias("services_used"))
        .where(F.col("services_used") == 1)
    )
    clients = books["brokerage_clients"].select(
        "client_id", full_name().alias("client_name"), "email"
    )
    return clients.join(single_service_sellers, "client_id").orderBy("client_id")
