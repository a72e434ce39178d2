"""Tests for parsing, formatting and decimal arithmetic. All malformed input is synthetic."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deedbook.functions.labels import month_label, split_full_name, office_email
from deedbook.functions.money import mean_ratio, safe_divide, ratio
from deedbook.functions.parsing import (
    parse_date,
    parse_decimal,
    parse_integer,
    parse_price,
    parse_state,
)
from deedbook.schema.types import ONE_DECIMAL_PLACE
from tests.support import make_df, session_settings, collect_tuples

TEXT = "text"


def assert_evaluates_to(spark, expression, cases):
    for ansi in ("true", "false"):
        with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
            input_df = make_df(
                spark, "text string", [(text,) for text in cases]
            ).repartition(1)
            assert (
                dict(collect_tuples(input_df.select(TEXT, expression.alias("value"))))
                == cases
            )


def to_decimal_cases(cases):
    return {text: value and Decimal(value) for text, value in cases.items()}


def test_parse_price(spark):
    valid = {
        "$1,234.50": "1234.50",
        "\t $ 1,763,000 \xa0": "1763000",
        "\u2003-4,500\u3000\x85": "-4500",
        ".5": "0.50",
        "+5.": "5",
        "1.25e6": "1250000",
        "5E-3": "0.01",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00" + "4" + "9" * 60: "1.00",
        "0" * 3000 + "7": "7",
        "1" + "0" * 3000 + "e-3000": "1",
        "9999999999.994": "9999999999.99",
    }
    invalid = [
        None,
        "",
        "$",
        ".",
        "N/A",
        "(5)",
        "12d",
        "1f",
        "nan",
        "inf",
        "1_000",
        "0x10",
        "1 000",
        "٣",
        "5\x00",
        "1e",
    ]
    near_zero = ["0e50", "-0.0e99999999999", "1e-999999999", "1e-99999999999999999999"]
    too_large = [
        "9999999999.995",
        "-1e10",
        "1e40",
        "1e2147483647",
        "1e99999999999",
        "9" * 3000,
    ]
    cases = valid | dict.fromkeys(invalid + near_zero, "0") | dict.fromkeys(too_large)
    assert_evaluates_to(spark, parse_price(F.col(TEXT)), to_decimal_cases(cases))


@given(
    st.lists(
        st.from_regex(
            r"[+-]?[0-9]{1,12}(\.[0-9]{0,5})?([eE][+-]?[0-9])?", fullmatch=True
        ),
        min_size=30,
    )
)
def test_parse_price_matches_python_decimal_regardless_of_formatting(spark, numbers):
    def expected_price(number):
        rounded = Decimal(number).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return rounded if abs(rounded) < 10**10 else None

    cases = {
        text: expected_price(number)
        for number in numbers
        for text in (number, "$" + ",".join(number))
    }
    assert_evaluates_to(spark, parse_price(F.col(TEXT)), cases)


def test_parse_integer(spark):
    valid = {
        "+007": 7,
        "\xa0-3\n": -3,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
        "0" * 50: 0,
    }
    invalid = [None, "", "+", "3.0", "1,200", "2147483648", "٣", "1e3", "7\x00", "7 7"]
    assert_evaluates_to(
        spark, parse_integer(F.col(TEXT), "int"), valid | dict.fromkeys(invalid)
    )


def test_parse_decimal(spark):
    valid = {
        "2.25": "2.3",
        "-2.25": "-2.3",
        " .5\xa0": "0.5",
        "99.949": "99.9",
        "1e1": "10",
        "0e77": "0",
    }
    invalid = [None, "", "1,5", "$1", "nan", "99.95", "-150"]
    assert_evaluates_to(
        spark,
        parse_decimal(F.col(TEXT), ONE_DECIMAL_PLACE),
        to_decimal_cases(valid | dict.fromkeys(invalid)),
    )


def test_parse_date(spark):
    valid = {
        text: date.fromisoformat(text)
        for text in ["2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
    }
    invalid = [
        None,
        "2023-02-29",
        "0000-01-01",
        "2024",
        "2024-3-5",
        " 2024-01-01",
        "2024-01-01\n",
        "2024-01-01 00:00",
    ]
    assert_evaluates_to(spark, parse_date(F.col(TEXT)), valid | dict.fromkeys(invalid))


def test_parse_state(spark):
    valid = {"ny": "NY", "\xa0New Jersey\t": "NJ", "CONNECTICUT": "CT", "CT": "CT"}
    invalid = [None, "", "N.J.", "PA", "New  York", "New\xa0York"]
    assert_evaluates_to(spark, parse_state(F.col(TEXT)), valid | dict.fromkeys(invalid))


def test_split_full_name_splits_on_every_space(spark):
    cases = {
        "Mary Jo Kim": ["Mary", "Jo"],
        "Lux": ["Lux", ""],
        "Di  Okoro": ["Di", ""],
        " Bo": ["", "Bo"],
    }
    assert_evaluates_to(spark, F.array(split_full_name(TEXT)), cases | {"": ["", ""]})


def test_office_email(spark):
    assert_evaluates_to(
        spark,
        office_email(TEXT),
        {"École  Nord": "écolenord@example.com", "": "@example.com"},
    )


def test_month_label(spark):
    assert_evaluates_to(
        spark,
        month_label(F.col(TEXT).cast("date")),
        {"2024-12-31": "2024-12", "0001-01-09": "0001-01"},
    )


@pytest.mark.parametrize(
    "dividend, divisor, expected",
    [
        ("1", "8", "0.13"),
        ("-1", "8", "-0.13"),
        ("1", "-8", "-0.13"),
        ("1", "0", None),
        ("49999999999999.99", "1e16", "0"),
    ],
)
def test_safe_divide_avoids_double_rounding(spark, dividend, divisor, expected):
    operands_df = make_df(
        spark,
        "a decimal(22,2), b decimal(22,2)",
        [(Decimal(dividend), Decimal(divisor))],
    )
    assert operands_df.select(safe_divide(F.col("a"), F.col("b"))).first()[0] == (
        expected and Decimal(expected)
    )


@given(
    st.lists(
        st.tuples(st.integers(-(10**12) + 1, 10**12 - 1), st.integers(1, 9)),
        min_size=1,
        max_size=4,
    )
)
def test_mean_ratio_matches_exact_arithmetic(spark, sales):
    rows = [(Decimal(cents) / 100, sqft) for cents, sqft in sales]
    with localcontext(prec=60):
        exact_mean = sum(price * (2520 // sqft) for price, sqft in rows) / (
            2520 * len(rows)
        )
    assert _mean_ratio(spark, rows) == exact_mean.quantize(
        Decimal("0.01"), ROUND_HALF_UP
    )


def test_mean_ratio_of_repeating_decimals_rounds_half_cent_up(spark):
    assert _mean_ratio(
        spark, [(Decimal("0.01"), 3)] * 3 + [(Decimal("0.01"), 1)]
    ) == Decimal("0.01")


def _mean_ratio(spark, rows):
    unit_price = ratio(F.col("price"), "sqft")
    sales_df = make_df(spark, "price decimal(12,2), sqft int", rows)
    return sales_df.agg(mean_ratio(F.sum(unit_price), F.count(unit_price))).first()[0]
