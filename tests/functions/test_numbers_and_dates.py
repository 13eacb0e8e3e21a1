from datetime import date, datetime

import pytest

from tests.comparing import collect_sorted_rows
from wattledger.functions import dates, numbers


def test_number_accepts_only_plain_decimals(check):
    cases = {
        " 12 ": 12.0,
        "-.5": -0.5,
        "+3.": 3.0,
        "1e3": None,
        "1,000": None,
        "1d": None,
        ".": None,
        "W": None,
    }
    check(
        numbers.number,
        cases | {"Infinity": None, "9" * 400: None, "0" * 400 + "7": 7.0},
    )


def test_parses_json_whole_and_archived_numbers(check):
    check(numbers.json_number, {"1.5E-3": 0.0015, "NaN": None, "1e999": None})
    check(
        numbers.whole_number,
        {" 12 ": 12, "12.00": 12, "12.5": None, "9" * 30: None, "": None},
    )
    check(
        numbers.archived_number,
        {"*0012": 12.0, "about -1.5 MW": -1.5, " .*": 0.0, "****": None, "2e5": 2.0},
    )


def test_infinite_and_out_of_range_values_become_null(check):
    check(numbers.finite, {float("inf"): None, -float("inf"): None, 1.5: 1.5}, "double")
    check(
        lambda raw: numbers.null_out_of_range(raw, 0, 4000),
        {-3.0: None, 0.0: 0.0, 4000.0: 4000.0, 6000.0: None},
        "double",
    )
    check(
        lambda raw: numbers.null_out_of_range(raw, high=1),
        {-3.0: -3.0, 2.0: None},
        "double",
    )


def test_date_parsers_reject_invalid_dates_and_formats(check):
    leap_day = date(2020, 2, 29)
    check(
        dates.dashed_date,
        {
            "02-29-2020": leap_day,
            "02-29-2021": None,
            "2-29-2020": None,
            "2020-02-29": None,
            "": None,
        },
    )
    check(
        dates.slashed_date,
        {
            " 2/29/2020 0:00": leap_day,
            "02/29/2020": leap_day,
            "2/29/20": None,
            "1/1/0000": None,
        },
    )
    check(
        dates.iso_date,
        {
            "2020-02-29": leap_day,
            "2020-2-29": None,
            "2020-02-29T00": None,
            "2020-02-29\n": None,
        },
    )


def test_parses_contract_months_and_period_labels(check):
    check(
        dates.contract_month,
        {
            "321": date(2021, 3, 1),
            "1219.0": date(2019, 12, 1),
            "1321": None,
            "21": None,
        },
    )
    labels = {
        "2021": date(2021, 1, 1),
        "2021Q4": date(2021, 10, 1),
        "202102": date(2021, 2, 1),
    }
    check(
        dates.period_label_start,
        labels | {"2021Q5": None, "202113": None, "20210101": None},
    )


def test_epoch_hours_round_trip_across_dst_transitions(check):
    times = [
        datetime(2021, 3, 14, 2),
        datetime(2021, 11, 7, 1),
        datetime(1969, 12, 31, 23),
    ]
    check(
        lambda raw: dates.from_epoch_hour(dates.to_epoch_hour(raw)),
        dict(zip(times, times)),
        "timestamp_ntz",
    )


def test_unknown_timezones_return_null(check):
    offsets = {
        "America/Chicago": -6,
        "Pacific/Honolulu": -10,
        "Mars/Olympus": None,
        "": None,
        None: None,
    }
    check(
        lambda raw: dates.standard_utc_offset(dates.valid_timezone_or_null(raw)),
        offsets,
    )


@pytest.mark.parametrize(("utc_hour", "returned_hour"), [(5, 5), (6, 5), (7, 7)])
def test_ambiguous_dst_hour_resolves_to_first_occurrence(
    frame, utc_hour, returned_hour
):
    hours_df = frame(
        "utc timestamp_ntz, zone string",
        [(datetime(2021, 11, 7, utc_hour), "America/New_York")],
    )
    result_df = hours_df.select(
        dates.local_time_to_utc(dates.clock_time("utc", "zone"), "zone")
    )
    assert collect_sorted_rows(result_df) == [(datetime(2021, 11, 7, returned_hour),)]
