"""Estimate the effect of school ratings on sale prices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.models.linear import DAYS_PER_YEAR
from deedbook.operators.joins import lookup
from deedbook.operators.regression import least_squares
from deedbook.reports.deals import get_valid_sales
from deedbook.sources.books import Source, Tables, open_books

_TIME_ORIGIN = date(2019, 1, 1)


def with_best_school_rating(
    df: DataFrame, books: Tables, how: str = "inner"
) -> DataFrame:
    """Add ``rating``, the highest rating among the schools linked to each row's property."""
    rated_schools = books["school_proximity"].where(F.isnotnull("school_rating"))
    ratings = rated_schools.groupBy("property_id").agg(
        F.max("school_rating").cast("double").alias("rating")
    )
    return lookup(df, ratings, "property_id", how)


def school_premium_fit(
    spark: SparkSession, source: Source, min_sales: int = 30
) -> DataFrame:
    """Per city, regress the log sale price on log floor area, best school rating and years since 2019.

    ``rating_coef`` approximates the relative price increase per rating point. The fit is null
    for cities with fewer than ``min_sales`` rated sales or without a unique solution.
    """
    books = open_books(spark, source)
    regressors = {
        "size_coef": F.log("sqft"),
        "rating_coef": F.col("rating"),
        "year_coef": F.datediff("closing_date", F.lit(_TIME_ORIGIN)) / DAYS_PER_YEAR,
    }
    sales = with_best_school_rating(get_valid_sales(books), books).withColumns(
        {"log_price": F.log("agreed_price"), **regressors}
    )
    has_min_sales = F.col("size") >= min_sales
    return least_squares(sales, ["city_name"], "log_price", list(regressors)).select(
        "city_name",
        F.col("size").alias("sale_count"),
        *(
            F.when(has_min_sales, F.col(name)).alias(name)
            for name in ["intercept", *regressors, "rmse"]
        ),
    )
