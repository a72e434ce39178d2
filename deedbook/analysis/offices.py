"""Profit and revenue across the firm's organizational hierarchy."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedbook.functions.labels import month_label
from deedbook.functions.money import difference, growth_pct
from deedbook.reports.deals import (
    METRIC_COLUMNS,
    aggregate_agent_metrics,
    get_monthly_office_revenue,
    sum_agent_metrics,
    with_state,
)
from deedbook.schema.types import MONEY_TOTAL
from deedbook.sources.books import Source, open_books


def profit_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up closed deals and profit at the firm, state, office and agent levels.

    Net profit is computed here as revenue minus expenses, so every metric equals the sum of its child rows.
    """
    books = open_books(spark, source)
    metrics_df = with_state(aggregate_agent_metrics(books), books).fillna(
        {"state_abbr": "Other"}
    )
    hierarchy_path = F.array(F.lit("All"), "state_abbr", "office_name", "email")

    def get_at_depth(values: Column, levels_up: int = 0) -> Column:
        return F.get(values, F.col("depth") - levels_up)

    return (
        metrics_df.rollup("state_abbr", "office_name", "email")
        .agg((3 - F.bit_count(F.grouping_id())).alias("depth"), *sum_agent_metrics())
        .withColumn("net_profit", difference("gross_revenue", "total_expenses"))
        .select(
            get_at_depth(F.lit(["firm", "state", "office", "agent"])).alias("level"),
            get_at_depth(hierarchy_path).alias("member"),
            get_at_depth(hierarchy_path, levels_up=1).alias("parent"),
            *METRIC_COLUMNS,
        )
    )


def top_agents_per_office(
    spark: SparkSession, source: Source, places: int = 3
) -> DataFrame:
    """Return the top ``places`` agents by net profit per office and year, including ties.

    Spark applies the rank limit in each task before the shuffle, so a large office's
    window partition receives only the top-ranked rows from each task.
    """
    metrics_df = aggregate_agent_metrics(
        open_books(spark, source), per=[F.year("closing_date").alias("closing_year")]
    )
    rank = F.rank().over(
        Window.partitionBy("office_name", "closing_year").orderBy(F.desc("net_profit"))
    )
    return (
        metrics_df.select(
            "office_name",
            "closing_year",
            "agent_id",
            "agent_name",
            "closed_deals",
            "net_profit",
        )
        .withColumn("office_rank", rank)
        .where(F.col("office_rank") <= places)
        .withColumn("office_rank", F.col("office_rank").cast("bigint"))
    )


def office_yearly_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return gap-filled monthly revenue per office, with year-to-date totals and year-over-year growth."""
    # Each office has one row per month, so window partition size is bounded by the number of months.
    office_window = Window.partitionBy("office_name").orderBy("month")
    ytd_window = Window.partitionBy("office_name", F.year("month")).orderBy("month")
    months_to_next = F.coalesce(
        F.lead(_month_index("month")).over(office_window) - _month_index("month"),
        F.lit(1),
    )
    gap_filled_df = (
        get_monthly_office_revenue(open_books(spark, source))
        .withColumn("span", months_to_next)
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
        .select(
            "office_name",
            F.add_months("month", "step").alias("month"),
            F.when(F.col("step") == 0, F.col("monthly_rev"))
            .otherwise(0)
            .alias("monthly_rev"),
        )
    )
    return gap_filled_df.select(
        "office_name",
        month_label("month").alias("tx_month"),
        "monthly_rev",
        F.sum("monthly_rev").over(ytd_window).cast(MONEY_TOTAL).alias("ytd_rev"),
        F.lag("monthly_rev", 12).over(office_window).alias("year_ago_rev"),
    ).withColumn("yoy_growth_pct", growth_pct("monthly_rev", "year_ago_rev"))


def _month_index(date_col: str) -> Column:
    return F.year(date_col) * 12 + F.month(date_col)
