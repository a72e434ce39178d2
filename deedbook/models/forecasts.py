"""Train on rows before a cutoff date and predict on rows from that date onward.

Each job returns the test rows with both the label and the prediction, so accuracy can be evaluated.
Test labels are never used in training. If the training set is empty, the prediction is null.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook import policy
from deedbook.functions.money import null_to_zero
from deedbook.models.linear import (
    DAYS_PER_YEAR,
    NeighborhoodModel,
    clamp,
    fit_logistic_probability,
    one_hot_encode,
    seasonal_features,
)
from deedbook.models.schools import with_best_school_rating
from deedbook.reports.deals import (
    closed_homes,
    is_converted,
    get_listings_with_property,
    get_valid_sales,
)
from deedbook.schema.books import NEIGHBORHOOD_KEY
from deedbook.sources.books import Source, open_books
from deedbook.sources.scratch import materialize

DEFAULT_CUTOFF = date(2023, 1, 1)

_HOME_COLUMNS = [*NEIGHBORHOOD_KEY, "property_type", "sqft", "list_date"]

# Log-scale predictions are clamped to this bound so that extreme inputs still give a finite result.
_MAX_LOG = 30.0


def _home_features() -> list[Column]:
    return [
        *one_hot_encode("property_type", policy.PROPERTY_TYPES),
        *one_hot_encode("city_name", policy.CITY_STATES),
        *seasonal_features("list_date"),
    ]


def _listing_features() -> list[Column]:
    return [*_home_features(), *one_hot_encode("service_name", policy.COMMISSION_PCT)]


def _years_from(cutoff: date) -> Column:
    return F.datediff("list_date", F.lit(cutoff)) / DAYS_PER_YEAR


def _split(
    df: DataFrame, date_column: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    df = materialize(df)
    return df.where(F.col(date_column) < cutoff), df.where(F.col(date_column) >= cutoff)


def _null_double(name: str) -> Column:
    return F.lit(None).cast("double").alias(name)


def sale_price_model(
    spark: SparkSession, source: Source, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict sale prices from property attributes, school rating and list date, excluding the asking price.

    The model is a linear regression on log price per square foot.
    """
    books = open_books(spark, source)
    sales = with_best_school_rating(get_valid_sales(books), books, "left")
    train_df, test_df = _split(
        sales.select(
            "transaction_id",
            "closing_date",
            "agreed_price",
            "ppsf",
            "rating",
            *_HOME_COLUMNS,
        ),
        "closing_date",
        cutoff,
    )
    if train_df.isEmpty():
        return test_df.select(
            "transaction_id", "agreed_price", _null_double("predicted_price")
        )

    school_features = [null_to_zero("rating"), F.isnull("rating").cast("double")]
    features = [*_home_features(), *school_features, F.log("sqft"), _years_from(cutoff)]
    model = NeighborhoodModel.fit(train_df, F.log("ppsf"), features, prior_rows=0.2)
    price = F.exp(clamp("log_ppsf", -_MAX_LOG, _MAX_LOG)) * F.col("sqft")
    return model.predict(test_df, "log_ppsf").select(
        "transaction_id",
        "agreed_price",
        F.greatest(F.round(price, 2), F.lit(0.01)).alias("predicted_price"),
    )


def days_to_close_model(
    spark: SparkSession, source: Source, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict days from listing to closing using property attributes, service and seasonality.

    The model is a linear regression on log days, so it estimates the typical duration rather than the mean.
    """
    deals = closed_homes(open_books(spark, source)).select(
        "transaction_id",
        F.datediff("closing_date", "list_date").alias("days_to_close"),
        "service_name",
        *_HOME_COLUMNS,
    )
    train_df, test_df = _split(
        deals.where(F.col("days_to_close") >= 0), "list_date", cutoff
    )
    if train_df.isEmpty():
        return test_df.select(
            "transaction_id", "days_to_close", _null_double("predicted_days")
        )

    model = NeighborhoodModel.fit(
        train_df, F.log1p("days_to_close"), _listing_features(), prior_rows=20
    )
    days = F.round(F.expm1(clamp("log_days", 0.0, _MAX_LOG)), 3)
    return model.predict(test_df, "log_days").select(
        "transaction_id", "days_to_close", days.alias("predicted_days")
    )


def listing_conversion_model(
    spark: SparkSession, source: Source, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability that a listing is sold or rented.

    A first-stage model estimates the expected asking price. The listing's premium over that estimate
    feeds a logistic regression, along with property attributes, service and seasonality.
    """
    listings = get_listings_with_property(open_books(spark, source)).select(
        "listing_id",
        is_converted().alias("converted"),
        F.log(F.try_divide(F.col("asking_price").cast("double"), "sqft")).alias(
            "log_asking"
        ),
        "service_name",
        *_HOME_COLUMNS,
    )
    train_df, test_df = _split(listings, "list_date", cutoff)
    if train_df.isEmpty():
        return test_df.select("listing_id", "converted", _null_double("probability"))

    features = _listing_features()
    priced_df = train_df.where(F.isnotnull("log_asking"))
    if not priced_df.isEmpty():
        price_model = NeighborhoodModel.fit(
            priced_df,
            F.col("log_asking"),
            [*features, _years_from(cutoff)],
            prior_rows=0.2,
        )
        train_df = price_model.predict(train_df, "log_usual")
        test_df = price_model.predict(test_df, "log_usual")
        features.append(
            clamp(null_to_zero(F.col("log_asking") - F.col("log_usual")), -0.5, 0.5)
        )

    label = F.col("converted").cast("double")
    model = NeighborhoodModel.around(
        fit_logistic_probability(train_df, label, features),
        train_df,
        label,
        prior_rows=40,
    )
    probability = F.round(clamp("chance", 0.0, 1.0), 6)
    return model.predict(test_df, "chance").select(
        "listing_id", "converted", probability.alias("probability")
    )
