import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, first, last

from tests.comparing import collect_sorted_rows
from wattledger.operators.ordered import number_rows, run_length_encode, prefix_scan
from wattledger.operators.quantiles import (
    approx_weighted_quantiles,
    weighted_bins,
    weighted_quantiles,
)

pytestmark = pytest.mark.usefixtures("many_blocks")


@pytest.fixture(scope="module")
def skewed_rows() -> list[tuple]:
    rng = random.Random(0)
    return [
        (
            rng.choice(["hot"] * 8 + ["a", None]),
            position,
            rng.choice([None] * 12 + [1, 2]),
        )
        for position in range(300)
    ]


def test_prefix_scan_matches_window_functions_when_groups_span_blocks(
    frame, skewed_rows
):
    df = frame("k string, place int, x int", skewed_rows)
    window = Window.partitionBy("k").orderBy("place")
    expected = df.select(
        "*",
        F.sum("x").over(window),
        F.sum("x").over(Window.partitionBy("k")),
        last("x", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        first("x", True).over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    actual = prefix_scan(
        df,
        ["k"],
        ["place"],
        running={"r": "x"},
        total={"t": "x"},
        before={"b": "x"},
        after={"a": "x"},
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_number_rows_without_partition_keys(frame, skewed_rows):
    numbered = number_rows(
        frame("k string, place int, x int", skewed_rows), [], [desc("place")], "number"
    )
    assert all(row.number == 300 - row.place for row in numbered.collect())


def test_run_length_encode(frame, skewed_rows):
    hot_key_rows = [row for row in skewed_rows if row[0] == "hot"]
    runs = [list(run) for _, run in groupby(hot_key_rows, key=lambda row: row[2])]
    actual = run_length_encode(
        frame("k string, place int, x int", skewed_rows), ["k"], "place", "x"
    ).filter("k = 'hot'")
    assert collect_sorted_rows(actual.select("run_start", "x", "run_length")) == [
        (run[0][1], run[0][2], len(run)) for run in runs
    ]


def test_exact_quantiles_match_full_sort_reference(frame):
    rng = random.Random(1)
    rows = [
        ("a", rng.randint(-20, 20) / 2, rng.choice([0.5, 1.0, 40.0]))
        for _ in range(400)
    ]
    invalid_rows = [
        ("a", None, 1.0),
        ("a", float("nan"), 1.0),
        ("a", 99.0, 0.0),
        ("a", 99.0, float("inf")),
    ]
    values, weights = np.array(sorted(row[1:] for row in rows)).T
    percentiles = list(range(0, 101, 4))
    expected = np.interp(
        np.array(percentiles) / 100,
        (weights.cumsum() - weights / 2) / weights.sum(),
        values,
    )
    actual = weighted_quantiles(
        frame("k string, x double, w double", rows + invalid_rows),
        ["k"],
        "x",
        "w",
        percentiles,
    )
    assert [value for _, _, value in collect_sorted_rows(actual)] == pytest.approx(
        expected
    )


def test_approx_quantiles_meet_rank_error_bound_on_edge_case_distributions(frame):
    rng = random.Random(2)
    groups = {
        "wide": [
            (rng.lognormvariate(0, 5) * rng.choice([-1, 0, 1]), rng.random())
            for _ in range(1000)
        ],
        "narrow": [(1 + rng.randrange(500) * 1e-13, rng.random()) for _ in range(1000)],
        "one_heavy_row": [
            (5.0, 1000.0),
            *((5 + offset * 1e-6, 1.0) for offset in range(-50, 50)),
        ],
        "single": [(-3.0, 1.0)],
    }
    df = frame(
        "k string, x double, w double",
        [(name, *row) for name, rows in groups.items() for row in rows],
    )
    actual = approx_weighted_quantiles(
        df, ["k"], "x", "w", [0, 5, 50, 95, 100], tolerance=0.01
    ).collect()
    assert len(actual) == 20
    for name, percentile, count, estimate in actual:
        values, weights = np.array(groups[name]).T
        assert count == len(values)
        assert (
            weights[values < estimate].sum() / weights.sum() <= percentile / 100 + 0.01
        )
        assert (
            weights[values <= estimate].sum() / weights.sum() >= percentile / 100 - 0.01
        )


def test_bins_include_lower_edge_and_last_bin_includes_upper_edge(frame):
    rows = [("a", value, 1.0) for value in (0.0, 0.1, 0.3, 0.3, 0.4)] + [
        ("flat", 1.0, 1.0)
    ]
    bins = weighted_bins(
        frame("k string, x double, w double", rows), ["k"], "x", "w", 4, (0, 100)
    )
    assert collect_sorted_rows(bins.select("bin_no", "row_count")) == [
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 3),
    ]
