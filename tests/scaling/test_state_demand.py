from datetime import datetime

from tests.comparing import collect_sorted_rows
from wattledger.plans.demand.states import apportion_demand


def test_hourly_demand_is_shuffled_once_before_fan_out_to_states(frame, shuffles):
    times = [datetime(2020, 1, 1, 23), datetime(2020, 1, 2, 0)]
    demand_df = frame(
        "respondent_id int, report_year int, utc_time timestamp_ntz, demand_mwh double",
        [(respondent_id, 2020, time, 40) for respondent_id in (1, 2) for time in times],
    )
    counties_df = frame(
        "respondent_id int, report_year int, state string, population bigint",
        [(1, 2020, "XA", 100), (1, 2020, "XB", 300), (2, 2020, "XB", 50)],
    )
    sales_df = frame(
        "state string, report_year int, sales_mwh double",
        [("XA", 2020, 40), ("XB", 2020, 70)],
    )
    state_demand_df = apportion_demand(demand_df, counties_df, sales_df)
    assert (
        shuffles(state_demand_df, "utc_time") == 1
        and shuffles(state_demand_df, "utc_time", "state") == 0
    )
    expected = [
        (state, time, *totals)
        for state, *totals in [("XA", 1, 10, 20), ("XB", 2, 70, 35)]
        for time in times
    ]
    assert collect_sorted_rows(state_demand_df) == expected
