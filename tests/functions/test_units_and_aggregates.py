import random

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.comparing import collect_sorted_rows
from wattledger.functions import aggregates
from wattledger.functions.likeness import exponential_similarity, jaro_winkler
from wattledger.functions.units import (
    MWH,
    Unit,
    UnitRepair,
    convert_units,
    repair_units,
)
from wattledger.plans.filings.steam import HEAT_CONTENT_REPAIRS


def test_unit_conversion_round_trips(check):
    celsius = Unit("temperature", "_c", 1.8, zero=32)
    fahrenheit = Unit("temperature", "_f")
    check(
        lambda raw: convert_units(raw, celsius, fahrenheit),
        {100.0: 212.0, None: None},
        "double",
    )
    check(
        lambda raw: convert_units(raw, fahrenheit, celsius),
        {212.0: pytest.approx(100.0)},
        "double",
    )
    with pytest.raises(ValueError):
        convert_units("steam_c", celsius, MWH)


def test_repair_units_corrects_scale_errors_and_is_idempotent(frame):
    rng, rows = random.Random(0), []
    for fuel, repair in HEAT_CONTENT_REPAIRS.items():
        for _ in range(50):
            expected = rng.uniform(repair.low, repair.high)
            rows.append((fuel, expected / rng.choice([1, *repair.factors]), expected))
    rows += [("coal", 500.0, None), ("peat", 500.0, 500.0), (None, 1.0, 1.0)]
    repaired_once = repair_units("filed", "fuel", HEAT_CONTENT_REPAIRS)
    repaired_twice = repair_units(repaired_once, "fuel", HEAT_CONTENT_REPAIRS)
    reported_df = frame("fuel string, filed double, truth double", rows)
    for expected, first_pass, second_pass in reported_df.select(
        "truth", repaired_once, repaired_twice
    ).collect():
        assert first_pass == second_pass == pytest.approx(expected)


def test_unit_repair_rejects_overlapping_ranges():
    with pytest.raises(ValueError, match="overlap"):
        UnitRepair(1, 200, (0.01,))


def test_aggregate_null_handling(frame):
    df = frame(
        "k string, x double",
        [("full", 1), ("full", 2), ("part", 1), ("part", None), ("none", None)],
    )
    agg_fns = (
        aggregates.strict_sum,
        F.sum,
        aggregates.sum_or_zero,
        aggregates.only_value,
        aggregates.unanimous_value,
    )
    result_df = df.groupBy("k").agg(
        *(agg_fn("x") for agg_fn in agg_fns), aggregates.sum_with_min_count("x", 2)
    )
    assert collect_sorted_rows(result_df) == [
        ("full", 3, 3, 3, None, None, 3),
        ("none", None, None, 0, None, None, None),
        ("part", None, 1, 1, 1, None, None),
    ]


def test_weighted_average_ignores_weights_of_null_values(frame):
    df = frame("x double, w double", [(10, 1), (20, 3), (None, 100), (99, None)])
    assert df.agg(aggregates.weighted_average("x", "w")).first()[0] == 17.5


def test_correlation_is_null_for_zero_variance(frame):
    df = frame(
        "k int, a double, b double",
        [(1, 0.1, 1), (1, 0.1, 2), (1, 0.1, 3), (2, 1, 4), (2, 2, 2), (3, 1, 1)],
    )
    assert collect_sorted_rows(
        df.groupBy("k").agg(aggregates.correlation("a", "b"))
    ) == [(1, None), (2, -1.0), (3, None)]


def test_set_signatures_match_only_for_equal_sets(frame):
    members_df = frame(
        "k int, m string", [(1, "a"), (1, "b"), (2, "b"), (2, "a"), (3, "a"), (4, "ab")]
    )
    signatures = dict(
        collect_sorted_rows(members_df.groupBy("k").agg(aggregates.set_signature("m")))
    )
    assert signatures[1] == signatures[2] and len(set(signatures.values())) == 3


def test_jaro_winkler_matches_duckdb(frame):
    rng = random.Random(0)
    pairs = [
        tuple("".join(rng.choices("abc ", k=rng.randint(1, 12))) for _ in "12")
        for _ in range(300)
    ]
    scored_df = frame(
        "a string, b string", [*pairs, ("martha", "marhta"), ("a", "")]
    ).select("*", jaro_winkler("a", "b"))
    for left, right, score in scored_df.collect():
        assert score == pytest.approx(
            duckdb.sql(
                f"SELECT jaro_winkler_similarity('{left}', '{right}')"
            ).fetchall()[0][0]
        )


def test_exponential_similarity_halves_per_scale_beyond_offset(check):
    scores = {102.0: 1.0, 112.0: 0.5, 78.0: 0.25, 1e9: 1e-12, None: 0.5}
    check(
        lambda raw: exponential_similarity(
            raw, lit(100.0), scale=10, offset=2, unknown=0.5
        ),
        scores,
        "double",
    )
