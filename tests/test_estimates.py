"""Compare sketch-based approximations with exact results."""

import math

import pytest

from deedbook.analysis.prices import approx_price_quantiles
from deedbook.analysis.visitors import approx_visitor_reach
from deedbook.definitions import get_definition
from tests.support import run_sql, collect_tuples

EXACT_REACH_SQL = """
SELECT office_name, period, count(*) AS sign_ins, count(DISTINCT client_id) AS visitors
FROM (
    SELECT *, unnest([strftime(signed_in_at, '%Y-%m'), strftime(signed_in_at, '%Y'), 'all']) AS period
    FROM open_house_attendees
)
JOIN open_houses USING (open_house_id) JOIN agents USING (agent_id) JOIN offices USING (office_id)
GROUP BY ALL
ORDER BY ALL
"""


@pytest.fixture(params=["large_sample", "awkward_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_visitor_reach_is_within_five_percent(spark, folder):
    estimates = sorted(collect_tuples(approx_visitor_reach(spark, folder)))
    for (*group, estimate), exact in zip(
        estimates, run_sql(folder, EXACT_REACH_SQL).to_pylist(), strict=True
    ):
        assert group == [exact["office_name"], exact["period"], exact["sign_ins"]]
        assert 1 <= estimate <= exact["sign_ins"]
        assert abs(estimate - exact["visitors"]) <= max(2, 0.05 * exact["visitors"])


def test_price_quantile_rank_error_is_within_one_percent(spark, folder):
    query = f"SELECT city_name, property_type, list(ppsf ORDER BY ppsf) FROM ({get_definition('sales')}) GROUP BY ALL"
    exact = {
        (city, property_type): prices
        for city, property_type, prices in map(
            dict.values, run_sql(folder, query).to_pylist()
        )
    }
    for city, property_type, count, *estimates in collect_tuples(
        approx_price_quantiles(spark, folder)
    ):
        prices = exact.pop((city, property_type))
        assert count == len(prices)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip([0.1, 0.5, 0.9], estimates):
            low = max(math.floor((quantile - 0.01) * count), 1)
            high = min(math.ceil((quantile + 0.01) * count) + 1, count)
            assert (
                round(prices[low - 1], 6)
                <= round(estimate, 6)
                <= round(prices[high - 1], 6)
            )
    assert not exact
