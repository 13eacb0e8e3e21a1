"""Shuffle tests for hourly demand processing. All demand data is synthetic."""

import random
from itertools import pairwise

from tests.comparing import collect_sorted_rows
from wattledger import Source
from wattledger.plans.demand.hourly import load_hourly_demand
from wattledger.plans.demand.imputation import masked_hours
from wattledger.plans.demand.screening import compute_coverage

HOURLY_SCHEMA = "respondent_id bigint, report_year int, hour bigint, utc_offset int, clean_mwh double"


def test_coverage_gaps_are_computed_without_shuffling_hourly_rows(frame, shuffled_rows):
    rng = random.Random(0)
    hour_range = range(-700, 1300)
    valid_hours = [
        [hour for hour in hour_range if rng.random() < fraction]
        for fraction in (0.01, 0.5, 0.95, 1, 0)
    ]
    rows = [
        (key, 1970, hour, 0, 1.0 if hour in hours else None)
        for key, hours in enumerate(valid_hours)
        for hour in hour_range
    ]
    coverage_df = compute_coverage(frame(HOURLY_SCHEMA, rows))
    assert shuffled_rows(coverage_df) < len(rows) / 10
    expected = []
    for key, hours in enumerate(valid_hours[:-1]):
        gaps = [
            current - previous - 1
            for previous, current in pairwise(hours)
            if current - previous > 1
        ]
        expected.append(
            (key, hours[0], hours[-1], len(hours), len(gaps), max(gaps, default=0))
        )
    actual_df = coverage_df.select(
        "respondent_id", "first_hour", "last_hour", "good_hours", "gaps", "longest_gap"
    )
    assert collect_sorted_rows(actual_df) == [*expected, (4, None, None, 0, 0, 0)]


def test_values_are_masked_without_shuffling_hourly_rows(spark, frame, shuffles):
    gaps = {1: {-250, -174, -173, -77, 18, 19, 290}, 2: {-100}}
    rows = [
        (key, 1970, hour, 0, None if hour in gap_hours else 500.0 + hour)
        for key, gap_hours in gaps.items()
        for hour in range(-300, 300)
    ]
    masked_df = masked_hours(
        spark, Source(tables={"clean_hours": frame(HOURLY_SCHEMA, rows)})
    )
    assert shuffles(masked_df, "local_hour") == 0
    expected = [
        (key, hour, None, 500.0 + hour)
        for key, _, hour, _, value in rows
        if value and hour - 173 in gaps[key]
    ]
    actual_df = masked_df.filter("actual_mwh IS NOT NULL").select(
        "respondent_id", "hour", "value", "actual_mwh"
    )
    assert collect_sorted_rows(actual_df) == expected and masked_df.count() == len(rows)


def test_repeated_and_overlapping_days_are_deduplicated_in_one_shuffle(
    spark, made_up, shuffles
):
    day = {"respondent_id": 1, "report_year": 2020, "plan_date": "1/1/2020"}
    hourly_df = load_hourly_demand(
        spark,
        made_up(
            demand_days=[day | {"zone_code": zone} for zone in ("EST", "EST", "CST")]
        ),
    )
    assert shuffles(hourly_df, "hour01") == 1 and hourly_df.count() == 25
