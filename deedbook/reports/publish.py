"""Publish reports and a denormalized deal fact table for dashboards.

``target`` is a table store and defaults to a new one in the cluster's shared directory. Republishing
replaces its tables in one atomic commit, so dashboards never read a mix of old and new data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.concurrency import LazyTables
from deedbook.functions.labels import code_id, full_name, month_label
from deedbook.functions.money import difference, null_to_zero
from deedbook.operators.joins import lookup
from deedbook.operators.summaries import row_counts
from deedbook.reports import clients, market, profit
from deedbook.reports.deals import with_amounts
from deedbook.schema.books import NEIGHBORHOOD_KEY
from deedbook.sources.books import SharedBooks, Source, Tables, open_books
from deedbook.sources.store import TableStore

REPORTS = {
    report.__name__: report
    for report in (
        profit.agent_scorecard,
        clients.buyer_value_quartiles,
        profit.office_monthly_growth,
        market.neighborhood_price_per_sqft,
        market.listing_conversion,
        market.school_tier_prices,
        clients.cross_sell_clients,
        market.open_house_turnout,
        profit.expense_breakdown,
        profit.state_market_dashboard,
    )
}

DEAL_FACTS = "deal_facts"


def publish_reports(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write all ten reports from one snapshot of the books and return the row count written for each."""
    books = SharedBooks(spark, open_books(spark, source))
    store = TableStore(spark, target)
    store.replace_all(
        LazyTables(spark, REPORTS, lambda name: REPORTS[name](spark, books))
    )
    store.commit()
    return row_counts({name: store[name] for name in REPORTS}).select(
        code_id("table_name", REPORTS).cast("int").alias("report_no"),
        F.col("table_name").alias("report_name"),
        "row_count",
    )


def export_deal_facts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write one denormalized row per deal, partitioned by closing month, and return the written table."""
    # Rebalance to limit the files per month while still splitting months that are too large for one task.
    facts = _build_deal_facts(open_books(spark, source)).hint("rebalance", "tx_month")
    store = TableStore(spark, target)
    written_facts = store.replace(DEAL_FACTS, facts, partition_by=["tx_month"])
    store.commit()
    return written_facts


def _build_deal_facts(books: Tables) -> DataFrame:
    """Build the fact table for deals of any status. Columns derived from a missing parent row are null."""
    deals = with_amounts(books["deals"], books)
    deals = lookup(deals, books["listings"].drop("status"), "listing_id", "left")
    deals = lookup(deals, books["brokerage_properties"], "property_id", "left")
    deals = lookup(
        deals,
        books["agents"].withColumnRenamed("agent_id", "closing_agent_id"),
        "closing_agent_id",
        "left",
    )
    return (
        lookup(
            deals,
            books["offices"].select("office_id", "office_name"),
            "office_id",
            "left",
        )
        .select(
            "transaction_id",
            "status",
            "closing_date",
            month_label("closing_date").alias("tx_month"),
            "agreed_price",
            "service_name",
            "asking_price",
            F.datediff("closing_date", "list_date").alias("days_to_close"),
            *NEIGHBORHOOD_KEY,
            "property_type",
            "sqft",
            full_name().alias("agent_name"),
            "office_name",
            null_to_zero("revenue").alias("gross_revenue"),
            null_to_zero("expenses").alias("total_expenses"),
        )
        .withColumn("net_profit", difference("gross_revenue", "total_expenses"))
    )
