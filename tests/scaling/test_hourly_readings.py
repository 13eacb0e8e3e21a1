from datetime import datetime

from tests.comparing import collect_sorted_rows
from wattledger.plans.emissions.hourly import load_hourly_emissions


def test_readings_are_shuffled_once_before_write(spark, small, shuffles):
    assert (
        shuffles(load_hourly_emissions(spark, small, consolidate=False), "so2_lbs") == 1
    )


def test_revision_replaces_reading_even_when_state_differs(spark, made_up, many_blocks):
    reading_key = {
        "monitor_plant_id": 1,
        "stack_id": "1",
        "op_date": "12-31-2020",
        "op_hour": 23,
    }
    source = made_up(
        stack_hours=[{**reading_key, "state": state} for state in ("XA", None, "XB")],
        assign_plant_timezones=[{"plant_id": 1, "utc_offset": -6}],
        generator_links=[],
    )
    readings_df = load_hourly_emissions(spark, source, consolidate=False)
    assert collect_sorted_rows(
        readings_df.select("report_year", "state", "utc_time")
    ) == [(2020, "XB", datetime(2021, 1, 1, 5))]
