"""Aggregate tables maintained incrementally from deal, revenue, expense and sign-in streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from deedbook import policy
from deedbook.functions.labels import month_label, tier_label
from deedbook.functions.money import difference, null_to_zero, total
from deedbook.operators.joins import lookup, union_all
from deedbook.operators.ranges import key_range_filter
from deedbook.reports.deals import get_closed_deals, is_closed, get_agents_with_office
from deedbook.schema.types import MONEY_TOTAL
from deedbook.sources.books import Tables
from deedbook.sources.store import TableStore
from deedbook.streaming.tables import fold_into, build_store_writer

OFFICE_REVENUE = "office_revenue"
DEAL_PROFIT = "deal_profit"
TURNOUT = "open_house_turnout"


def office_revenue(revenues: DataFrame, books: Tables, target: str) -> DataStreamWriter:
    """Return a stream writer that maintains ``office_revenue``: closed-deal revenue per office and closing month.

    Deals, agents and offices come from the static ``books``. Each micro-batch reads only the deals in its
    id ranges, is pre-aggregated by agent before the office join, and is merged into the stored totals.
    """
    deals = get_closed_deals(books).select(
        "transaction_id",
        F.col("closing_agent_id").alias("agent_id"),
        month_label("closing_date").alias("tx_month"),
    )

    def aggregate_revenue(df: DataFrame, group_col: str) -> DataFrame:
        return df.groupBy(group_col, "tx_month").agg(
            F.sum("revenue_count").alias("revenue_count"),
            total("monthly_rev").alias("monthly_rev"),
            F.max("last_revenue_date").alias("last_revenue_date"),
        )

    def apply_batch(store: TableStore, batch_df: DataFrame) -> None:
        pruned_deals = deals.where(key_range_filter(batch_df, "transaction_id"))
        agent_revenue = aggregate_revenue(
            lookup(batch_df, pruned_deals, "transaction_id"), "agent_id"
        ).join(get_agents_with_office(books), "agent_id")
        stored_totals = [store[OFFICE_REVENUE]] if OFFICE_REVENUE in store else []
        store.replace(
            OFFICE_REVENUE,
            aggregate_revenue(
                union_all([agent_revenue, *stored_totals]), "office_name"
            ),
        )

    events = revenues.selectExpr(
        "transaction_id",
        "1 AS revenue_count",
        "amount AS monthly_rev",
        "revenue_date AS last_revenue_date",
    )
    return build_store_writer(events, target, apply_batch)


def deal_profit(
    deals: DataFrame, revenues: DataFrame, expenses: DataFrame, target: str
) -> DataStreamWriter:
    """Return a stream writer that maintains ``deal_profit``. Deals and their amounts may arrive in any order.

    The three streams are unioned and aggregated per deal rather than joined, so no watermark is
    needed. Amounts whose closed deal hasn't arrived yet have a null ``closing_agent_id`` and are
    filtered out by ``closed_deal_profits``.
    """
    events = union_all(
        [
            deals.where(is_closed()).select("transaction_id", "closing_agent_id"),
            revenues.selectExpr("transaction_id", "amount AS gross_revenue"),
            expenses.selectExpr(
                "transaction_id", "amount AS total_expenses", "1 AS expense_count"
            ),
        ]
    )

    def aggregate_by_deal(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("transaction_id")
            .agg(
                F.max("closing_agent_id").alias("closing_agent_id"),
                F.sum("gross_revenue").cast(MONEY_TOTAL).alias("gross_revenue"),
                F.sum("total_expenses").cast(MONEY_TOTAL).alias("total_expenses"),
                null_to_zero(F.sum("expense_count")).alias("expense_count"),
            )
            .withColumn("net_profit", difference("gross_revenue", "total_expenses"))
        )

    def apply_batch(store: TableStore, batch_df: DataFrame) -> None:
        fold_into(store, DEAL_PROFIT, batch_df, "transaction_id", aggregate_by_deal)

    return build_store_writer(events, target, apply_batch)


def closed_deal_profits(store: TableStore) -> DataFrame:
    """Return the ``deal_profit`` rows whose closed deal has arrived."""
    return store[DEAL_PROFIT].where(F.isnotnull("closing_agent_id"))


def open_house_turnout(
    sign_ins: DataFrame, books: Tables, target: str
) -> DataStreamWriter:
    """Return a stream writer that maintains ``open_house_turnout``: sign-ins and turnout tier per open house.

    Sign-ins for open houses missing from the static ``books`` are dropped.
    """

    def aggregate_by_open_house(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("open_house_id", "listing_id")
            .agg(
                F.sum("sign_ins").alias("sign_ins"),
                F.sum("high_interest").alias("high_interest"),
                F.min("first_sign_in").alias("first_sign_in"),
                F.max("last_sign_in").alias("last_sign_in"),
            )
            .withColumn(
                "turnout_tier", tier_label(F.col("sign_ins"), policy.TURNOUT_TIERS)
            )
        )

    def apply_batch(store: TableStore, batch_df: DataFrame) -> None:
        pruned_open_houses = books["open_houses"].where(
            key_range_filter(batch_df, "open_house_id")
        )
        matched_df = lookup(
            batch_df,
            pruned_open_houses.select("open_house_id", "listing_id"),
            "open_house_id",
        )
        fold_into(store, TURNOUT, matched_df, "open_house_id", aggregate_by_open_house)

    events = sign_ins.select(
        "open_house_id",
        F.lit(1).alias("sign_ins"),
        F.col("interest_level")
        .eqNullSafe(policy.INTEREST_LEVELS[0])
        .cast("int")
        .alias("high_interest"),
        F.col("signed_in_at").alias("first_sign_in"),
        F.col("signed_in_at").alias("last_sign_in"),
    )
    return build_store_writer(events, target, apply_batch)
