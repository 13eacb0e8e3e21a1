from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_sorted_rows
from wattledger import DataCheckError, TableSpec
from wattledger.operators import validation
from wattledger.operators.allocation import (
    ReportedShareAllocator,
    distribute_annual_to_months,
)
from wattledger.operators.joins import with_group_values
from wattledger.schema import Field

SHARES = ReportedShareAllocator("reported", weight="capacity")
AMOUNTS = st.integers(-50, 200).map(float)
GROUPS = st.tuples(
    AMOUNTS,
    st.lists(
        st.tuples(st.none() | AMOUNTS, st.none() | st.integers(1, 9)),
        min_size=1,
        max_size=4,
    ),
)


def split(frame, groups: list, allocate) -> list[list[float]]:
    rows = [
        (group_id, position, total, *member)
        for group_id, (total, members) in enumerate(groups)
        for position, member in enumerate(members)
    ]
    members = frame(
        "k int, place int, total double, reported double, capacity double", rows
    )
    allocations = collect_sorted_rows(
        with_group_values(members, ["k"], **SHARES.group_values()).select(
            "k", "place", allocate("total")
        )
    )
    return [
        [value for key, _, value in allocations if key == group_id]
        for group_id in range(len(groups))
    ]


def test_exact_allocation_cases(frame):
    cases = [
        ((100, [(10, 1), (30, 1)]), [25, 75]),
        ((100, [(40, 1), (None, 1), (None, 3)]), [40, 15, 45]),
        ((100, [(120, 1), (None, 1)]), [100, 0]),
        ((100, [(70, 1), (60, 1), (None, 1)]), [70, 60, -30]),
        ((100, [(0, 1), (0, 3)]), [25, 75]),
        ((100, [(None, None), (None, None)]), [50, 50]),
        ((None, [(10, 1), (None, 1)]), [None, None]),
    ]
    assert split(frame, [group for group, _ in cases], SHARES.exact_part) == [
        expected for _, expected in cases
    ]


def test_floored_share_is_non_negative_for_non_reporting_members(frame):
    groups = [
        (100, [(150, 1), (None, 1)]),
        (100, [(50, 1), (None, 1)]),
        (0, [(5, 1), (None, 3)]),
    ]
    assert split(frame, groups, SHARES.floored_share) == [
        [1.5, 0],
        [0.5, 0.5],
        [0.25, 0.75],
    ]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(groups=st.lists(GROUPS, min_size=30, max_size=40))
def test_exact_allocation_preserves_group_totals(frame, groups):
    assert [
        sum(allocations) for allocations in split(frame, groups, SHARES.exact_part)
    ] == pytest.approx([total for total, _ in groups])


def test_distributes_only_values_reported_solely_in_january_or_december(frame):
    reported = {
        "january": {1: 24},
        "december": {12: -12, 3: 0},
        "june": {6: 24},
        "twice": {1: 12, 12: 12},
    }
    rows = [
        (name, date(2020, month, 1), values.get(month))
        for name, values in reported.items()
        for month in range(1, 13)
    ]
    monthly_df = distribute_annual_to_months(
        frame("k string, report_date date, x double", rows), ["k"], "x"
    )
    assert collect_sorted_rows(
        monthly_df.filter("was_spread").groupBy("k", "x").count()
    ) == [("december", -1, 12), ("january", 2, 12)]


def test_counts_constraint_violations(frame):
    fields = [
        Field("id", unique=True, required=True),
        Field("code", pattern="a|b", max_length=1),
    ]
    df = frame(
        "id int, code string",
        [(1, " a "), (1, "ab"), (1, None), (None, "."), (None, "c")],
    )
    violations = validation.count_constraint_violations(
        df, TableSpec("t", "id int, code string", fields=fields)
    )
    assert [row[1:3] for row in collect_sorted_rows(violations)] == [
        ("length", 1),
        ("pattern", 2),
        ("required", 2),
        ("unique", 2),
    ]
    with pytest.raises(DataCheckError):
        validation.require_passed(violations, "broken")


def test_find_orphan_keys_applies_foreign_key_rules_and_skips_null_keys(frame):
    tables = {
        "generators": frame("plant int, unit string", [(1, "a")]),
        "output": frame(
            "plant int, unit string", [(1, "a"), (1, "b"), (1, "b"), (2, None)]
        ),
        "plans": frame("plant int, unit string", [(9, "z")]),
        "plants": frame("plant int", [(7,)]),
    }
    rules = [
        validation.ForeignKeyRule(
            "generator", ["plant", "unit"], "generators", exempt=["plans"]
        )
    ]
    assert collect_sorted_rows(validation.find_orphan_keys(tables, rules)) == [
        ("output", "generator", "1|b", 2)
    ]


def test_row_count_check_passes_at_tolerance_boundary(frame):
    profile = frame(
        "year int, column_name string, row_count bigint",
        [(1, "a", 100), (2, "a", 105), (3, "a", 100), (4, "a", 106)],
    )
    assert [
        row[3]
        for row in collect_sorted_rows(
            validation.check_row_counts(profile, "year", 0.05)
        )
    ] == [None, True, True, False]
    assert [
        row[3]
        for row in collect_sorted_rows(
            validation.check_row_counts(profile, "year", 0, {1: 100, 4: 106})
        )
    ] == [
        True,
        False,
        False,
        True,
    ]


def test_frequency_ratio(frame):
    annual = frame(
        "report_date date", [(date(year, 1, 1),) for year in (2020, 2021, 2022)]
    )
    monthly = frame(
        "report_date date",
        [(date(2020, month, 1),) for month in range(1, 13)] + [(date(2021, 5, 1),)],
    )
    expected = [(2020, 1, 12, True), (2021, 1, 1, False), (2022, 1, 0, False)]
    assert (
        collect_sorted_rows(validation.check_frequency_ratio(annual, monthly, 12))
        == expected
    )
