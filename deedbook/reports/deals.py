"""Deal views shared by reports, analyses and models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook import policy
from deedbook.functions.labels import full_name
from deedbook.functions.money import total
from deedbook.operators.buckets import cobucket_tables, bucketed_lookup
from deedbook.operators.joins import lookup, union_all
from deedbook.sources.books import Tables, shared

_AMOUNT_COLUMNS = ["total_transaction_volume", "gross_revenue", "total_expenses"]
METRIC_COLUMNS = ["closed_deals", *_AMOUNT_COLUMNS, "net_profit"]


def is_closed() -> Column:
    return F.col("status") == policy.CLOSED


def is_converted(status_col: str = "status") -> Column:
    return F.col(status_col).isin(policy.SOLD, policy.RENTED)


def get_closed_deals(books: Tables) -> DataFrame:
    return books["deals"].where(is_closed()).drop("status")


def with_amounts(deals: DataFrame, books: Tables) -> DataFrame:
    """Add each deal's total ``revenue`` and ``expenses``. A total is null if there are no matching records.

    Both are aggregated before the join so that multiple expenses cannot duplicate revenue. Large tables are
    aggregated and joined in buckets, which reads ``deals`` multiple times.
    """
    entries = union_all(
        [
            books["revenues"].select(
                "transaction_id", F.col("amount").alias("revenue")
            ),
            books["expenses"].select(
                "transaction_id", F.col("amount").alias("expenses")
            ),
        ]
    )
    deals, entries = cobucket_tables([deals, entries], ["transaction_id"])
    sums = entries.groupBy("transaction_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("expenses").alias("expenses")
    )
    return deals.join(sums, "transaction_id", "left")


@shared
def booked_deals(books: Tables) -> DataFrame:
    """Return deals of any status with their revenue and expense totals."""
    return with_amounts(books["deals"], books)


def get_agents_with_office(books: Tables) -> DataFrame:
    """Inner join agents to their offices, adding the office name and city."""
    agents = books["agents"].select(
        "agent_id", full_name().alias("agent_name"), "email", "office_id"
    )
    return lookup(
        agents,
        books["offices"].select("office_id", "office_name", "city_name"),
        "office_id",
    )


def with_state(df: DataFrame, books: Tables) -> DataFrame:
    """Add ``state_abbr`` and ``state_name`` by city. Both are null if the city is unknown or has no state."""
    return lookup(
        lookup(df, books["cities"], "city_name", "left"),
        books["states"],
        "state_id",
        "left",
    )


def aggregate_agent_metrics(books: Tables, per: Sequence[Column] = ()) -> DataFrame:
    """Aggregate closed deals by agent and any ``per`` columns, before joining to agents to avoid skew.

    ``net_profit`` includes only deals that have both revenue and expense records.
    """
    metrics = (
        booked_deals(books)
        .where(is_closed())
        .groupBy(F.col("closing_agent_id").alias("agent_id"), *per)
        .agg(
            F.count("*").alias("closed_deals"),
            total("agreed_price").alias("total_transaction_volume"),
            total("revenue").alias("gross_revenue"),
            total("expenses").alias("total_expenses"),
            total(F.col("revenue") - F.col("expenses")).alias("net_profit"),
        )
    )
    return metrics.join(get_agents_with_office(books), "agent_id")


@shared
def agent_totals(books: Tables) -> DataFrame:
    """Return ``aggregate_agent_metrics`` with one row per agent."""
    return aggregate_agent_metrics(books)


def sum_agent_metrics() -> list[Column]:
    """Return sum expressions for the deal count and three amounts of ``aggregate_agent_metrics``, defaulting to 0."""
    deal_count = F.coalesce(F.sum("closed_deals"), F.lit(0)).alias("closed_deals")
    return [deal_count, *(total(column).alias(column) for column in _AMOUNT_COLUMNS)]


def get_monthly_office_revenue(books: Tables) -> DataFrame:
    """Return closed-deal ``monthly_rev`` by ``office_name`` and closing ``month``, omitting months without revenue."""
    deals = get_closed_deals(books).select(
        "transaction_id", "closing_agent_id", "closing_date"
    )
    revenues = bucketed_lookup(
        books["revenues"].select("transaction_id", "amount"), deals, ["transaction_id"]
    )
    by_agent = revenues.groupBy(
        F.col("closing_agent_id").alias("agent_id"),
        F.trunc("closing_date", "month").alias("month"),
    ).agg(F.sum("amount").alias("amount"))
    by_office = by_agent.join(get_agents_with_office(books), "agent_id").groupBy(
        "office_name", "month"
    )
    return by_office.agg(total("amount").alias("monthly_rev"))


def get_listings_with_property(books: Tables) -> DataFrame:
    """Inner join listings to their properties."""
    return lookup(books["listings"], books["brokerage_properties"], "property_id")


def get_closed_deals_with_listing(books: Tables) -> DataFrame:
    """Inner join closed deals to their listings."""
    return lookup(get_closed_deals(books), books["listings"], "listing_id")


def closed_homes(books: Tables) -> DataFrame:
    """Inner join closed deals to their listings and properties."""
    return lookup(
        get_closed_deals_with_listing(books),
        books["brokerage_properties"],
        "property_id",
    )


def is_sale_with_sqft() -> Column:
    return F.col("service_name").isin(*policy.SALE_SERVICES) & (F.col("sqft") > 0)


def get_valid_sales(books: Tables) -> DataFrame:
    """Return closed deals usable for valuation: sales (not leases) with a positive price and square footage.

    ``ppsf`` is the price per square foot, as a double.
    """
    sales = closed_homes(books).where(is_sale_with_sqft() & (F.col("agreed_price") > 0))
    return sales.withColumn(
        "ppsf", F.col("agreed_price").cast("double") / F.col("sqft")
    )
