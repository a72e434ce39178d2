"""Open house visitor reach and lead conversion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook import policy
from deedbook.functions.labels import code_ids, decode, month_label
from deedbook.functions.money import percentage
from deedbook.operators.joins import lookup
from deedbook.reports.deals import get_closed_deals
from deedbook.sources.books import Source, open_books

# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def open_house_buyer_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Compute open house lead conversion rates by service and each lead's highest interest level.

    A lead is a client who signed in at any of a listing's open houses. It is won if that client
    closes on the listing on or after the date of their first visit.
    """
    books = open_books(spark, source)
    lead_keys = ["listing_id", "client_id"]
    level_ids = code_ids(policy.INTEREST_LEVELS)
    leads_df = (
        lookup(books["open_house_attendees"], books["open_houses"], "open_house_id")
        .groupBy(lead_keys)
        .agg(
            F.count("*").alias("visits"),
            F.min(decode("interest_level", level_ids)).alias("level"),
            F.min("signed_in_at").cast("date").alias("first_visit"),
        )
    )
    closings_df = (
        get_closed_deals(books)
        .groupBy("listing_id", F.col("buyer_client_id").alias("client_id"))
        .agg(F.max("closing_date").alias("closing_date"))
    )
    interest = F.coalesce(
        decode("level", {level_id: name for name, level_id in level_ids.items()}),
        F.lit("Other"),
    )
    return (
        lookup(
            leads_df.join(closings_df, lead_keys, "left"),
            books["listings"],
            "listing_id",
        )
        .groupBy("service_name", interest.alias("interest"))
        .agg(
            F.count("*").alias("leads"),
            F.count_if(F.col("visits") > 1).alias("repeat_leads"),
            F.count_if(F.col("closing_date") >= F.col("first_visit")).alias(
                "won_leads"
            ),
        )
        .withColumn("win_rate_pct", percentage(F.col("won_leads"), F.col("leads")))
    )


def approx_visitor_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each office's distinct visitors per month, per year and overall.

    HyperLogLog sketches are built once at monthly grain, then merged for the longer periods.
    """
    books = open_books(spark, source)
    open_houses_df = lookup(books["open_houses"], books["agents"], "agent_id")
    open_houses_df = lookup(open_houses_df, books["offices"], "office_id").select(
        "open_house_id", "office_name"
    )
    monthly_df = (
        lookup(books["open_house_attendees"], open_houses_df, "open_house_id")
        .groupBy(
            "office_name",
            F.trunc(F.col("signed_in_at").cast("date"), "month").alias("month"),
        )
        .agg(
            F.count("*").alias("sign_ins"),
            F.hll_sketch_agg("client_id", _SKETCH_BITS).alias("visitors"),
        )
    )
    month = month_label("month")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("visitors"))
    return (
        monthly_df.withColumn(
            "period",
            F.explode(F.array(month, F.substring_index(month, "-", 1), F.lit("all"))),
        )
        .groupBy("office_name", "period")
        .agg(
            F.sum("sign_ins").alias("sign_ins"),
            F.least(estimate, F.sum("sign_ins")).alias("approx_visitors"),
        )
    )
