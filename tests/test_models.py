"""Tests for model holdout accuracy, target leakage and edge-case handling."""

import math
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from deedbook.definitions import get_definition
from deedbook.models.forecasts import (
    DEFAULT_CUTOFF,
    days_to_close_model,
    listing_conversion_model,
    sale_price_model,
)
from deedbook.models.schools import school_premium_fit
from deedbook.models.segments import buyer_segments
from deedbook.sources.books import open_books
from tests.support import records, run_sql, make_source, collect_tuples

FORECASTS = [sale_price_model, days_to_close_model, listing_conversion_model]


def outcomes_and_predictions(result_df):
    return np.array([row[1:] for row in collect_tuples(result_df)], float).T


def scalar(folder, query):
    return run_sql(folder, query)[0][0].as_py()


def test_sale_price_model_beats_median_price_per_sqft_baseline(spark, sample):
    actual, predicted = outcomes_and_predictions(sale_price_model(spark, sample))
    baseline_error = scalar(
        sample,
        f"""WITH sold AS ({get_definition("sales")})
            SELECT median(abs((SELECT median(ppsf) FROM sold WHERE closing_year < 2023) / ppsf - 1))
            FROM sold WHERE closing_year >= 2023""",
    )
    assert np.median(abs(predicted / actual - 1)) <= 0.5 * baseline_error


def test_days_to_close_model_beats_mean_baseline(spark, sample):
    actual, predicted = outcomes_and_predictions(days_to_close_model(spark, sample))
    mean_days = scalar(
        sample,
        f"""SELECT avg(closing_date - list_date) FROM ({get_definition("closed_homes")})
            WHERE year(list_date) < 2023 AND closing_date >= list_date""",
    )
    assert abs(predicted - actual).mean() <= 0.5 * abs(mean_days - actual).mean()


def test_conversion_model_meets_auc_and_calibration_thresholds(spark, sample):
    converted, probability = outcomes_and_predictions(
        listing_conversion_model(spark, sample)
    )
    margins = np.subtract.outer(
        probability[converted == 1], probability[converted == 0]
    )
    assert (np.sign(margins).mean() + 1) / 2 >= 0.65
    assert probability.mean() == pytest.approx(converted.mean(), abs=0.05)


@pytest.mark.parametrize("forecast", FORECASTS)
def test_forecast_has_no_target_leakage_and_scores_edge_cases(
    spark, awkward_folder, forecast
):
    books = dict(open_books(spark, awkward_folder))
    listed_in_holdout = F.col("list_date") >= DEFAULT_CUTOFF
    deals_df = books["deals"].join(
        books["listings"].select("listing_id", "list_date"), "listing_id", "left"
    )

    def replace_where(df, column, condition, value):
        return df.withColumn(column, F.when(condition, value).otherwise(F.col(column)))

    is_holdout_sale = (F.col("closing_date") >= DEFAULT_CUTOFF) & (
        F.col("agreed_price") > 0
    )
    is_holdout_closing = listed_in_holdout & (
        F.col("closing_date") >= F.col("list_date")
    )
    name, modified_df = {
        sale_price_model: (
            "deals",
            replace_where(deals_df, "agreed_price", is_holdout_sale, Decimal(77)),
        ),
        days_to_close_model: (
            "deals",
            replace_where(
                deals_df,
                "closing_date",
                is_holdout_closing,
                F.date_add("closing_date", 99),
            ),
        ),
        listing_conversion_model: (
            "listings",
            replace_where(books["listings"], "status", listed_in_holdout, "Sold"),
        ),
    }[forecast]
    before, after = (
        {
            row_id: prediction
            for row_id, _, prediction in collect_tuples(forecast(spark, source))
        }
        for source in (books, books | {name: modified_df.select(books[name].columns)})
    )
    assert before and after == pytest.approx(before)
    assert all(
        math.isfinite(prediction) and prediction >= 0 for prediction in before.values()
    )


@pytest.mark.parametrize("forecast", FORECASTS)
def test_predictions_are_null_without_training_rows(spark, awkward_folder, forecast):
    assert {
        row[-1]
        for row in collect_tuples(
            forecast(spark, awkward_folder, cutoff=date(2000, 1, 1))
        )
    } == {None}


@pytest.mark.parametrize("status", ["Sold", "Expired"])
@pytest.mark.parametrize("forecast", FORECASTS)
def test_forecast_fits_single_training_row(spark, forecast, status):
    property_row = {
        "property_id": 1,
        "neighborhood_name": "",
        "city_name": "Albany",
        "property_type": "Barn",
        "sqft": 100,
    }
    listing_fields = {
        "property_id": 1,
        "service_name": "Sell",
        "asking_price": Decimal(0),
        "status": status,
    }
    deal_fields = {"agreed_price": Decimal(500), "status": "Closed"}
    source = make_source(
        spark,
        brokerage_properties=[property_row],
        listings=[
            {"listing_id": year, "list_date": date(year, 1, 1), **listing_fields}
            for year in (2022, 2023)
        ],
        deals=[
            {
                "transaction_id": n,
                "listing_id": n,
                "closing_date": date(n, 1, 31),
                **deal_fields,
            }
            for n in (2022, 2023)
        ],
    )
    ((row_id, outcome, prediction),) = collect_tuples(forecast(spark, source))
    assert (row_id, prediction) == (2023, pytest.approx(float(outcome)))


@pytest.mark.parametrize("job", [*FORECASTS, school_premium_fit, buyer_segments])
def test_empty_input_returns_no_rows(spark, empty_folder, job):
    assert records(job(spark, empty_folder)) == []


def test_school_premium_fit_matches_numpy(spark, sample):
    rated_sales = run_sql(
        sample,
        f"""SELECT city_name, ln(agreed_price) AS y, 1 AS one, ln(sqft), max(school_rating)::DOUBLE,
                   (closing_date - DATE '2019-01-01') / 365.25::DOUBLE
            FROM ({get_definition("sales")}) JOIN school_proximity USING (property_id)
            WHERE school_rating IS NOT NULL
            GROUP BY transaction_id, city_name, agreed_price, sqft, closing_date""",
    ).to_pandas()
    fits = {
        city: fit
        for city, *fit in collect_tuples(
            school_premium_fit(spark, sample, min_sales=100)
        )
    }
    assert fits.keys() == set(rated_sales.city_name)
    for city, sales in rated_sales.groupby("city_name"):
        coefficients, (rss,), *_ = np.linalg.lstsq(
            sales.iloc[:, 2:].to_numpy(float), sales.y
        )
        expected_fit = [
            pytest.approx(value) for value in [*coefficients, (rss / len(sales)) ** 0.5]
        ]
        assert fits[city] == [
            len(sales),
            *(expected_fit if len(sales) >= 100 else [None] * 5),
        ]


def test_segments_are_compact_clusters_ordered_by_volume(spark, sample):
    _, deal_count, volume, recency, segment = np.array(
        collect_tuples(buyer_segments(spark, sample)), float
    ).T
    features = np.c_[np.log1p(deal_count), np.log1p(volume.clip(0)), recency]
    features = (features - features.mean(0)) / features.std(0)
    distances = np.array(
        [
            ((features - features[segment == n].mean(0)) ** 2).sum(1)
            for n in (1, 2, 3, 4)
        ]
    )
    assert (distances.argmin(0) + 1 == segment).mean() >= 0.97
    assert (
        np.choose(segment.astype(int) - 1, distances).sum() <= 0.5 * (features**2).sum()
    )
    assert all(np.diff([volume[segment == n].mean() for n in (1, 2, 3, 4)]) < 0)


def test_identical_buyers_share_segment_and_recency_uses_all_closed_deals(spark):
    deal_fields = {"status": "Closed", "agreed_price": Decimal(-5)}
    closing_dates = {1: date(2024, 1, 1), 2: date(2024, 1, 1), 9: date(2024, 1, 8)}
    deals = [
        {"buyer_client_id": buyer_id, "closing_date": day, **deal_fields}
        for buyer_id, day in closing_dates.items()
    ]
    source = make_source(
        spark, brokerage_clients=[{"client_id": n} for n in (1, 2, 3)], deals=deals
    )
    assert sorted(collect_tuples(buyer_segments(spark, source))) == [
        (1, 1, -5, 7, 1),
        (2, 1, -5, 7, 1),
    ]


def visits_and_offers(folder):
    listings_join = "listings JOIN brokerage_properties USING (property_id)"
    columns = "listing_id, neighborhood_name, city_name"
    visits_join = f"open_house_attendees JOIN open_houses USING (open_house_id) JOIN ({listings_join}) USING (listing_id)"
    visits = run_sql(
        folder, f"SELECT DISTINCT client_id, {columns} FROM {visits_join}"
    ).to_pylist()
    active_listings = run_sql(
        folder, f"SELECT {columns} FROM {listings_join} WHERE status = 'Active'"
    ).to_pylist()
    return (
        [
            (client_id, listing_id, tuple(area))
            for client_id, listing_id, *area in map(dict.values, visits)
        ],
        [
            (listing_id, tuple(area))
            for listing_id, *area in map(dict.values, active_listings)
        ],
    )
