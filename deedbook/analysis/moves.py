"""Chains of deals in which each seller goes on to buy the next home."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook import policy
from deedbook.operators.graphs import follow_chains
from deedbook.operators.timelines import with_next_event
from deedbook.reports.deals import get_closed_deals_with_listing
from deedbook.schema.types import MONEY_TOTAL
from deedbook.sources.books import Source, open_books
from deedbook.sources.scratch import materialize


def move_chains(spark: SparkSession, source: Source, days: int = 60) -> DataFrame:
    """Link each closed sale to the seller's next purchase within ``days`` and summarize the resulting chain.

    If several purchases match, the earliest is used, with ties broken by lowest id. ``links`` counts the hops
    to the chain's last deal, and ``chain_volume`` sums the prices from this deal through the last one.
    """
    deals_df = get_closed_deals_with_listing(open_books(spark, source)).where(
        F.col("service_name").isin(*policy.SALE_SERVICES)
    )
    weight = F.col("agreed_price").cast(MONEY_TOTAL).alias("weight")
    deals_df = materialize(
        deals_df.select(
            "transaction_id",
            "seller_client_id",
            "buyer_client_id",
            "closing_date",
            weight,
        )
    )
    sales_df = deals_df.selectExpr(
        "transaction_id AS node", "seller_client_id AS mover", "closing_date", "weight"
    )
    purchases_df = deals_df.selectExpr(
        "transaction_id AS next", "buyer_client_id AS mover", "closing_date"
    )
    return follow_chains(
        with_next_event(sales_df, purchases_df, ["mover"], "closing_date", days, "next")
    ).toDF(
        "transaction_id",
        "next_transaction_id",
        "last_transaction_id",
        "links",
        "chain_volume",
    )
