"""Sale price trends, comparables and quantiles."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedbook.concurrency import run_concurrently
from deedbook.operators.joins import lookup
from deedbook.operators.medians import exact_medians
from deedbook.operators.timelines import with_trailing_sums
from deedbook.reports.deals import (
    get_closed_deals,
    is_sale_with_sqft,
    get_listings_with_property,
    get_valid_sales,
)
from deedbook.schema.books import NEIGHBORHOOD_KEY
from deedbook.sources.books import Source, open_books
from deedbook.sources.scratch import materialize

_COMPARABLE_KEYS = [*NEIGHBORHOOD_KEY, "property_type", "bedrooms"]
_QUANTILES = {"p10_ppsf": 0.1, "p50_ppsf": 0.5, "p90_ppsf": 0.9}


def neighborhood_price_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact median price per square foot by neighborhood and year, with city and prior-year medians."""
    neighborhood_keys = [*NEIGHBORHOOD_KEY, "closing_year"]
    city_keys = ["city_name", "closing_year"]
    sales_df = get_valid_sales(open_books(spark, source)).withColumn(
        "closing_year", F.year("closing_date")
    )
    get_medians = partial(
        exact_medians,
        materialize(sales_df.select(*neighborhood_keys, "ppsf")),
        value="ppsf",
    )
    neighborhood_df, city_df = run_concurrently(
        spark,
        [partial(get_medians, neighborhood_keys), partial(get_medians, city_keys)],
    )

    prev_year_window = (
        Window.partitionBy(NEIGHBORHOOD_KEY)
        .orderBy("closing_year")
        .rangeBetween(-1, -1)
    )
    return lookup(
        neighborhood_df,
        city_df.select(*city_keys, F.col("median").alias("city_median_ppsf")),
        city_keys,
    ).select(
        *neighborhood_keys,
        F.col("size").alias("sale_count"),
        F.col("median").alias("median_ppsf"),
        "city_median_ppsf",
        F.first("median").over(prev_year_window).alias("prev_year_median_ppsf"),
    )


def comparable_sales(spark: SparkSession, source: Source, days: int = 365) -> DataFrame:
    """Estimate each sale listing's price from comparable sales in the ``days`` before its list date.

    Comparables match on neighborhood, property type and bedroom count. Their sales are summed over
    a trailing window, and the property's own earlier sales are then subtracted.
    """
    books = open_books(spark, source)
    for_sale_df = (
        get_listings_with_property(books)
        .where(is_sale_with_sqft())
        .withColumnRenamed("list_date", "day")
    )
    listings_df = materialize(
        for_sale_df.select(
            "listing_id",
            "property_id",
            *_COMPARABLE_KEYS,
            "day",
            "asking_price",
            "sqft",
        )
    )
    deals_df = (
        get_closed_deals(books)
        .where(F.col("agreed_price") > 0)
        .withColumnRenamed("closing_date", "day")
    )
    sales_df = lookup(deals_df, listings_df.drop("day"), "listing_id")

    measures = {
        "count": F.lit(1),
        "price": F.col("agreed_price"),
        "sqft": F.col("sqft"),
    }
    similar_df, same_property_df = (
        with_trailing_sums(
            listings_df,
            sales_df,
            keys,
            "day",
            days,
            {f"{prefix}_{name}": m for name, m in measures.items()},
        )
        for prefix, keys in [("similar", _COMPARABLE_KEYS), ("own", ["property_id"])]
    )
    resales_df = same_property_df.where(F.col("own_count") > 0).select(
        "listing_id", *(f"own_{name}" for name in measures)
    )
    comparable_totals = {
        name: F.col(f"similar_{name}") - F.coalesce(f"own_{name}", F.lit(0))
        for name in measures
    }
    return (
        similar_df.join(resales_df, "listing_id", "left")
        .withColumn(
            "comparable_ppsf",
            F.try_divide(
                comparable_totals["price"].cast("double"), comparable_totals["sqft"]
            ),
        )
        .withColumn("indicated_price", F.col("comparable_ppsf") * F.col("sqft"))
        .select(
            "listing_id",
            comparable_totals["count"].alias("comparable_count"),
            "comparable_ppsf",
            "indicated_price",
            (F.col("asking_price") / F.col("indicated_price")).alias("ask_ratio"),
        )
    )


def approx_price_quantiles(
    spark: SparkSession, source: Source, accuracy: int = 2000
) -> DataFrame:
    """Estimate price per square foot quantiles by city and property type, with rank error ``1 / accuracy``."""
    quantiles = F.percentile_approx("ppsf", list(_QUANTILES.values()), accuracy)
    return (
        get_valid_sales(open_books(spark, source))
        .groupBy("city_name", "property_type")
        .agg(
            F.count("*").alias("sale_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )
