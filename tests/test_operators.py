"""Compare the generic operators with brute-force results on both the small-data and large-data code paths."""

import random
import statistics
from datetime import date, timedelta

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from deedbook.operators.graphs import connected_components, follow_chains
from deedbook.operators.joins import lookup
from deedbook.operators.medians import exact_medians
from deedbook.operators.merge import (
    absent_rows,
    changed_rows,
    first_per_key,
    get_latest_per_key,
    match_stored,
    upsert,
)
from deedbook.operators.ordering import assign_ntiles, add_row_numbers, rank_descending
from deedbook.operators.ranges import key_ranges
from deedbook.operators.regression import least_squares
from deedbook.operators.timelines import with_next_event, with_trailing_sums
from deedbook.operators.windows import OrderedGroups
from tests.support import assert_same_rows, make_df, records, collect_tuples

KEYS = st.integers(0, 5)
VALUES = st.none() | st.integers(0, 9)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@given(
    stored=st.dictionaries(KEYS, st.tuples(VALUES, VALUES), min_size=2),
    batch=st.lists(st.tuples(KEYS, VALUES, VALUES), min_size=8),
)
def test_merge_operators_match_row_by_row_processing(spark, stored, batch):
    upserted, inserted, latest = dict(stored), {}, {}
    for key, insert_only_value, update_value in batch:
        upserted[key] = (upserted.get(key, [insert_only_value])[0], update_value)
        latest[key] = (insert_only_value, update_value)
        if key not in stored:
            inserted.setdefault(key, (insert_only_value, update_value))

    def assert_rows_match(result_df, expected):
        assert sorted(collect_tuples(result_df, "key", "kept", "refreshed")) == sorted(
            (k, *v) for k, v in expected.items()
        )

    existing_df = make_df(
        spark,
        "key int, kept int, refreshed int",
        [(key, *values) for key, values in stored.items()],
    )
    batch_df = make_df(
        spark,
        "at int, key int, kept int, refreshed int",
        [(pos, *row) for pos, row in enumerate(batch)][::-1],
    )
    target_df = existing_df.select((-1 - F.col("key")).alias("at"), "*")
    matched_df = match_stored(
        target_df,
        first_per_key(batch_df, ["key"], "at", ["refreshed"]),
        ["key"],
        ["refreshed"],
    )
    assert_rows_match(upsert(target_df, matched_df, ["refreshed"]), upserted)
    assert_rows_match(absent_rows(existing_df, batch_df, ["key"], "at"), inserted)
    assert_rows_match(get_latest_per_key(batch_df, ["key"], "at"), latest)


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="id is int on one side of a lookup and bigint"):
        lookup(make_df(spark, "id int", [(1,)]), spark.range(3), "id")


def test_key_ranges_are_capped_cover_all_keys_and_skip_largest_gaps(spark):
    keys = [-(2**63), 2**63 - 1, *range(-50, 5000, 7), *range(10**9, 10**9 + 40)]
    ranges = key_ranges(make_df(spark, "id bigint", zip([*keys, None])), "id")
    assert len(ranges) <= 16 and (10**9, 10**9 + 39) in ranges
    assert all(any(low <= key <= high for low, high in ranges) for key in keys)
    assert key_ranges(spark.range(0), "id") == []


def test_change_detection_is_null_safe(spark):
    before_df = make_df(
        spark, "id int, value int", [(1, None), (2, None), (3, 5), (4, 5)]
    )
    after_df = make_df(
        spark, "id int, value int", [(1, None), (2, 5), (3, None), (4, 5), (5, 5)]
    )
    assert sorted(collect_tuples(changed_rows(before_df, after_df, "id"))) == [
        (2,),
        (3,),
    ]


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("partitions", [1, 4])
def test_row_numbers_are_consecutive_in_sort_order(spark, partitions):
    ids = [-(2**63), 2**63 - 1, *random.Random(1).sample(range(-999, 999), 200)]
    numbered_df = add_row_numbers(
        make_df(spark, "id bigint", zip(ids)).repartition(partitions),
        ["id"],
        "n",
        start=2**40,
    )
    assert dict(collect_tuples(numbered_df, "n", "id")) == dict(
        enumerate(sorted(ids), 2**40)
    )
    assert collect_tuples(
        numbered_df.where(F.col("id") == 2**63 - 1).groupBy().max("n")
    ) == [(2**40 + 201,)]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("size", [0, 1, 3, 6, 41])
def test_rank_and_ntile_match_spark_window_functions(spark, size):
    df = spark.range(size).withColumn(
        "score", F.least(F.pmod(F.hash("id"), F.lit(9)), F.lit(4))
    )
    order_by = [F.desc("score"), "id"]
    expected_ranks_df = df.withColumn("n", F.rank().over(Window.orderBy(order_by[0])))
    assert_same_rows(
        records(rank_descending(df, "score", "id", "n")), records(expected_ranks_df)
    )
    expected_ntiles_df = df.withColumn("n", F.ntile(4).over(Window.orderBy(order_by)))
    assert_same_rows(
        records(assign_ntiles(df, order_by, 4, "n")), records(expected_ntiles_df)
    )


@pytest.mark.usefixtures("either_size")
def test_ordered_groups_match_spark_window_functions(spark):
    rng = random.Random(2)
    positions = [*rng.sample(range(-500, 500), 150), *range(2**62, 2**62 + 5)]
    df = make_df(
        spark,
        "key int, at bigint, v int",
        [(rng.choice([0, 0, 1, pos % 70]), pos, pos % 7) for pos in positions],
    )
    groups = OrderedGroups.of(df, ["key"], "at")
    actual_df = (
        groups.lag(F.col("v"), "before")
        .lead(F.col("v"), "after")
        .running_sum(F.col("v"), "so_far")
        .rows
    )
    window = Window.partitionBy("key").orderBy("at")
    window_exprs = {"before": F.lag("v"), "after": F.lead("v"), "so_far": F.sum("v")}
    assert_same_rows(
        records(actual_df),
        records(
            df.withColumns(
                {name: expr.over(window) for name, expr in window_exprs.items()}
            )
        ),
    )


@pytest.mark.usefixtures("either_size")
def test_medians_are_exact(spark):
    rng = random.Random(3)
    groups = [
        [5.0],
        [-1e300, 1e300],
        [1.0, 1.0, 2.0, 2.0],
        [7.0] * 40 + [1.0, 9.0],
        [1000 + rng.random() for _ in range(100)],
        [rng.uniform(-50, 50) for _ in range(101)],
    ]
    df = make_df(
        spark,
        "key int, v double",
        [(key, v) for key, values in enumerate(groups) for v in values],
    )
    expected = [
        (key, len(values), statistics.median(values))
        for key, values in enumerate(groups)
    ]
    assert sorted(collect_tuples(exact_medians(df, ["key"], "v"))) == expected


def test_timeline_operators_match_pairwise_comparison(spark):
    rng = random.Random(4)

    def make_dated_rows(count):
        return [
            (
                n,
                rng.choice([0, 0, n % 6]),
                date(1969, 12, 1) + timedelta(rng.randrange(60)),
            )
            for n in range(count)
        ]

    queries = make_dated_rows(80)
    events = make_dated_rows(60)
    queries_df = make_df(spark, "id int, key int, day date", queries)
    events_df = make_df(spark, "v int, key int, day date", events)

    def get_events_in_window(key, day, direction):
        return sorted(
            (event_date, v)
            for v, event_key, event_date in events
            if event_key == key and 1 <= direction * (event_date - day).days <= 5
        )

    sums_df = with_trailing_sums(
        queries_df, events_df, ["key"], "day", 5, {"total": F.col("v")}
    )
    assert sorted(collect_tuples(sums_df, "id", "total")) == [
        (n, sum(v for _, v in get_events_in_window(*query, -1)))
        for n, *query in queries
    ]
    next_event_df = with_next_event(queries_df, events_df, ["key"], "day", 5, "v")
    expected = [
        (n, next((v for _, v in get_events_in_window(*query, 1)), None))
        for n, *query in queries
    ]
    assert sorted(collect_tuples(next_event_df, "id", "v")) == expected


def test_connected_components_of_long_path_star_and_cycle(spark):
    nodes = random.Random(5).sample(range(-5000, 5000), 905)
    path = nodes[:600]
    star = nodes[600:900]
    cycle = nodes[900:904]
    self_loop = nodes[904:]
    edges = [
        *zip(path, path[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle),
        (*self_loop, *self_loop),
    ]
    by_component = connected_components(
        make_df(spark, "a bigint, b bigint", edges)
    ).groupBy("component")
    components = [
        sorted(group)
        for (group,) in collect_tuples(
            by_component.agg(F.collect_list("node").alias("nodes")), "nodes"
        )
    ]
    assert sorted(components) == sorted(map(sorted, [path, star, cycle, self_loop]))


def test_chains_resolve_to_terminal_node(spark):
    successors = (
        {n: n + 1 for n in range(70)}
        | {70: None, 100: None}
        | dict.fromkeys(range(200, 230), 40)
    )

    def traverse(node):
        path = [node]
        while successors[path[-1]] is not None:
            path.append(successors[path[-1]])
        return node, successors[node], path[-1], len(path) - 1, sum(path)

    nodes_df = make_df(
        spark,
        "node bigint, next bigint, weight bigint",
        [(n, successor, n) for n, successor in successors.items()],
    )
    assert sorted(collect_tuples(follow_chains(nodes_df))) == sorted(
        map(traverse, successors)
    )


def test_least_squares_matches_numpy_and_is_null_when_rank_deficient(spark):
    rng = np.random.default_rng(6)
    x = rng.normal([7, 5], [0.3, 2], (50, 2))
    y = 3 + x @ [1.0, -0.02] + rng.normal(0, 0.1, 50)
    design_matrices = {
        "sound": x,
        "constant": x * [1, 0] + [0, 9.8],
        "collinear": x[:, [0, 0]] * [1, 0.3] + 1,
        "few": x[:2],
    }
    rows = [
        (name, *xs, target)
        for name, matrix in design_matrices.items()
        for xs, target in zip(matrix.tolist(), y.tolist())
    ]
    training_df = make_df(
        spark, "name string, p double, q double, y double", rows
    ).repartition(7)
    fits = {
        name: fit
        for name, _, *fit in collect_tuples(
            least_squares(training_df, ["name"], "y", ["p", "q"])
        )
    }

    coefficients, (rss,), *_ = np.linalg.lstsq(np.c_[np.ones(50), x], y)
    assert fits.pop("sound") == pytest.approx([*coefficients, (rss / 50) ** 0.5])
    assert list(fits.values()) == [[None] * 4] * 3
