"""Reports on prices and listing performance.

Deals, school links and open houses are pre-aggregated by property or listing. The joins then share
one partitioning and avoid both hot keys and row-level fan-out.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook import policy
from deedbook.functions.labels import as_map, tier_label
from deedbook.functions.money import mean_ratio, percentage, safe_divide, ratio
from deedbook.operators.buckets import cobucket_tables, bucketed_lookup
from deedbook.operators.joins import lookup
from deedbook.reports.deals import get_closed_deals, is_converted
from deedbook.schema.books import NEIGHBORHOOD_KEY
from deedbook.sources.books import Source, Tables, open_books, shared


def neighborhood_price_per_sqft(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average price per square foot of closed deals by neighborhood, including leases.

    Deals with zero or null ``sqft`` are counted but excluded from the average.
    """
    return (
        _deals_per_home(open_books(spark, source))
        .groupBy(NEIGHBORHOOD_KEY)
        .agg(
            F.sum("deals").alias("closed_deals"),
            _mean_price_per("sqft").alias("avg_price_per_sqft"),
        )
        .orderBy(F.desc_nulls_first("avg_price_per_sqft"), *NEIGHBORHOOD_KEY)
    )


def listing_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Return the percentage of listings sold or rented for each service type."""
    return (
        open_books(spark, source)["listings"]
        .groupBy("service_name")
        .agg(
            F.count("*").alias("total_listings"),
            F.count_if(is_converted()).alias("converted_listings"),
        )
        .withColumn(
            "conversion_rate_pct",
            percentage(F.col("converted_listings"), F.col("total_listings")),
        )
        .orderBy(F.desc("conversion_rate_pct"), "service_name")
    )


def school_tier_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Compare closing prices of properties near top-rated schools with those near other schools.

    Each deal is weighted by its number of linked schools, and a property can appear in both tiers.
    """
    books = open_books(spark, source)
    weights = _compute_tier_weights(
        books["school_proximity"], "property_id", "school_rating", policy.SCHOOL_TIERS
    )
    return _aggregate_prices_by_tier(books, weights)


def rerated_tier_prices(books: Tables, schools: DataFrame) -> DataFrame:
    """Compute tier prices from the ratings in ``schools``. ``moved_pairs`` counts deal-link pairs that changed tier."""
    new_tier, old_tier = (
        tier_label(F.col(column), policy.SCHOOL_TIERS)
        for column in ("rating", "school_rating")
    )
    weights = (
        lookup(
            books["school_proximity"],
            schools.select("school_id", "rating"),
            "school_id",
        )
        .groupBy("property_id", new_tier.alias("tier"))
        .agg(
            F.count("*").alias("weight"),
            F.count_if(new_tier != old_tier).alias("moved_links"),
        )
    )
    moved_pairs = F.sum(F.expr("deals div weight") * F.col("moved_links"))
    return _aggregate_prices_by_tier(books, weights, moved_pairs.alias("moved_pairs"))


def _aggregate_prices_by_tier(
    books: Tables, weights: DataFrame, *extra_aggs: Column
) -> DataFrame:
    return (
        _apply_weights(
            _deals_per_home(books).join(weights, "property_id"), "deals", "prices"
        )
        .groupBy(F.col("tier").alias("school_tier"))
        .agg(
            F.count("*").alias("property_count"),
            _mean_price_per("sqft").alias("avg_agreed_ppsf"),
            safe_divide(F.sum("prices"), F.sum("deals")).alias("avg_agreed_price"),
            *extra_aggs,
        )
        .orderBy(F.desc_nulls_first("avg_agreed_ppsf"), "school_tier")
    )


def open_house_turnout(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average days to close and price-to-ask ratio by tier of reported open house turnout.

    Each deal is weighted by the number of open houses for its listing.
    """
    books = open_books(spark, source)
    open_houses = books["open_houses"].select("listing_id", "attendees_count")
    listings = books["listings"].select("listing_id", "list_date", "asking_price")
    open_houses, listings, deals = cobucket_tables(
        [open_houses, listings, _get_closings(books)], ["listing_id"]
    )
    weights = _compute_tier_weights(
        open_houses, "listing_id", "attendees_count", policy.TURNOUT_TIERS
    )
    listing_totals = (
        _aggregate_deals_by(deals, "listing_id")
        .join(listings, "listing_id")
        .withColumn(
            "days", F.col("closing_days") - F.col("deals") * F.unix_date("list_date")
        )
    )
    return (
        _apply_weights(
            listing_totals.join(weights, "listing_id"), "deals", "prices", "days"
        )
        .groupBy(F.col("tier").alias("turnout_tier"))
        .agg(
            F.sum("deals").alias("closed_deals"),
            safe_divide(F.sum("days"), F.sum("deals"), places=1).alias(
                "avg_days_to_close"
            ),
            _mean_price_per("asking_price", factor=100).alias("price_to_ask_ratio_pct"),
        )
        .orderBy("avg_days_to_close", "turnout_tier")
    )


def _get_closings(books: Tables) -> DataFrame:
    return get_closed_deals(books).select("listing_id", "agreed_price", "closing_date")


def _aggregate_deals_by(deals: DataFrame, key: str) -> DataFrame:
    return deals.groupBy(key).agg(
        F.count("*").alias("deals"),
        F.sum("agreed_price").alias("prices"),
        F.sum(F.unix_date("closing_date")).alias("closing_days"),
    )


@shared
def _deals_per_home(books: Tables) -> DataFrame:
    deals = bucketed_lookup(
        _get_closings(books),
        books["listings"].select("listing_id", "property_id"),
        ["listing_id"],
    )
    properties = books["brokerage_properties"].select(
        "property_id", *NEIGHBORHOOD_KEY, "sqft"
    )
    return (
        _aggregate_deals_by(deals, "property_id")
        .drop("closing_days")
        .join(properties, "property_id")
    )


def _compute_tier_weights(
    df: DataFrame, key: str, value_col: str, tiers: policy.Tiers
) -> DataFrame:
    """Count rows per key and ``tier`` as ``weight``, omitting empty tiers."""
    label = tier_label(F.col(value_col), tiers)
    counts = {
        name: F.count_if(label == name)
        for name in [*tiers.from_bounds, tiers.otherwise]
    }
    counts_by_key = df.groupBy(key).agg(as_map(counts).alias("counts"))
    return counts_by_key.select(key, F.explode("counts").alias("tier", "weight")).where(
        F.col("weight") > 0
    )


def _apply_weights(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: F.col(name) * F.col("weight") for name in columns})


def _mean_price_per(denominator_col: str, factor: int = 1) -> Column:
    """Return an aggregate that averages price / ``denominator_col`` over deals, excluding zero or null denominators."""
    valid_deal_count = F.sum(F.when(F.col(denominator_col) != 0, F.col("deals")))
    return mean_ratio(
        F.sum(ratio(F.col("prices"), denominator_col)), valid_deal_count, factor
    )
