import random
import statistics
from datetime import date, datetime
from decimal import Decimal
from operator import add

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from wattledger import DataCheckError, TableSpec
from wattledger.operators import reducing
from wattledger.operators.cleaning import conform_schema
from wattledger.operators.harvesting import (
    HarvestSpec,
    compute_conflict_rates,
    harvest_from_specs,
    harvest_table,
)
from wattledger.operators.reducers import (
    MAX,
    ONLY_VALUE,
    UNIQUE_MODE,
    Fold,
    PagedValues,
    Reducer,
    GroupValues,
)
from wattledger.operators.reducing import explode_errors, reduce_groups
from wattledger.operators.voting import UNIQUE, FieldRule


def test_group_values_behave_like_sorted_list():
    values = GroupValues([2, 5, 9], [1, 3, 1])
    assert (list(values), values[1:3], values[-1], len(values)) == (
        [2, 5, 5, 5, 9],
        [5, 5],
        9,
        5,
    )
    assert (sum(values), statistics.median(values), values.most_common(2)) == (
        26,
        5,
        [(5, 3), (2, 1)],
    )
    with pytest.raises(IndexError):
        values[5]


def test_reducers_receive_typed_values_and_errors_are_isolated_per_cell(frame):
    rows = [
        ("a", 9, Decimal("1.10"), date(2020, 1, 2), "x"),
        ("a", 10, Decimal("1.10"), date(2021, 1, 1), "y"),
        (None, 0, Decimal("0.05"), None, "x"),
        ("void", None, None, None, None),
    ]
    df = frame("k string, n int, price decimal(5, 2), day date, mark string", rows)
    rules = {
        "n": lambda values: max(values) ** 2 // max(values),
        "price": sum,
        "day": min,
        "mark": UNIQUE,
    }
    reduced = reduce_groups(df, ["k"], rules)
    assert reduced.select(*df.columns).dtypes == df.dtypes
    assert collect_sorted_rows(reduced.drop("errors")) == [
        (None, 1, None, Decimal("0.05"), None, "x"),
        ("a", 2, 10, Decimal("2.20"), date(2020, 1, 2), None),
        ("void", 1, None, None, None, None),
    ]
    assert collect_sorted_rows(explode_errors(reduced, ["k"])) == [
        (None, "n", "integer division or modulo by zero"),
        ("a", "mark", "not_unique"),
    ]
    with pytest.raises(DataCheckError, match="'mark'.*not_unique"):
        reduce_groups(df, ["k"], {"n": max, "mark": ONLY_VALUE}, strict=True)


def test_result_type_mismatch_is_error_unless_return_type_is_declared(frame):
    df = frame("a int, b int, c int, d int", [(9, 9, 9, 9), (10, 10, 10, 10)])
    rules = {
        "a": statistics.mean,
        "b": Reducer(statistics.mean, "double"),
        "c": repr,
        "d": lambda _: None,
    }
    (row,) = reduce_groups(df, [], rules).collect()
    assert (row.a, row.b, row.c, row.d, sorted(row.errors)) == (
        None,
        9.5,
        None,
        None,
        ["a", "c"],
    )


def test_large_groups_send_only_required_values_to_python(
    frame, monkeypatch, many_blocks
):
    rng = random.Random(0)
    sizes = {1: 1000, 2: 301, 3: 4, None: 200}
    rows = [
        (key, *[rng.randrange(400)] * 6)
        for key, size in sizes.items()
        for _ in range(size)
    ]
    rules = {
        "top": MAX,
        "mode": UNIQUE_MODE,
        "middle": Reducer(
            lambda values: values[(len(values) - 1) // 2] + values[len(values) // 2],
            quantiles=[0.5],
        ),
        "total": sum,
        "held": Reducer(lambda values: len(values.most_common(10**6)), quantiles=[0.5]),
        "greedy": Reducer(sum, quantiles=[0.5]),
    }
    df = frame(f"k int, {', '.join(f'{name} int' for name in rules)}", rows)
    baseline = {row.k: row for row in reduce_groups(df, ["k"], rules).collect()}
    monkeypatch.setattr(reducing, "VALUES_PER_TASK", 50)
    for row in reduce_groups(df, ["k"], rules).collect():
        group_values = [value for key, value, *_ in rows if key == row.k]
        assert (row.row_count, row.top, row.total) == (
            len(group_values),
            max(group_values),
            sum(group_values),
        )
        assert row.middle == 2 * statistics.median(group_values)
        assert (row.mode, row.errors.get("mode")) == (
            baseline[row.k].mode,
            baseline[row.k].errors.get("mode"),
        )
        assert row.held <= 4 and row.errors.get("greedy") == (
            None if row.k == 3 else "undeclared_value"
        )


def test_paged_values_behave_like_list_and_load_pages_lazily():
    pages = {
        "a": GroupValues([1, 2], [1, 2]),
        "b": GroupValues([5], [1]),
        "c": GroupValues([7, 9], [2, 1]),
    }
    loaded_pages = []
    values = PagedValues(
        "abc", [3, 1, 3], lambda page: loaded_pages.append(page) or pages[page]
    )
    assert (len(values), values[-1], values[4], values[0], loaded_pages) == (
        7,
        9,
        7,
        1,
        ["c", "a"],
    )
    assert list(values) == values[:] == [1, 2, 2, 5, 7, 7, 9] and values.most_common(
        2
    ) == [(2, 2), (7, 2)]


def test_splitting_large_groups_preserves_fold_and_plain_callable_results(
    frame, monkeypatch
):
    def count_or_raise(values: GroupValues) -> int:
        if out_of_range := [value for value in values if value >= 150]:
            raise ValueError(f"met {out_of_range[0]}")
        return len(values)

    rng = random.Random(1)
    rows = [
        (key, rng.randrange(limit))
        for key, limit in {1: 400, 2: 120, 3: 4, None: 90}.items()
        for _ in range(500)
    ]
    df = frame("k int, n int", rows).selectExpr(
        "k",
        "n AS listed",
        "n AS failing",
        "n / 4 AS spread",
        "timestamp_seconds(n) AS time",
        "string(n) AS text",
    )
    rules = {
        "listed": Fold(list, add, returns="array<int>"),
        "failing": Fold(count_or_raise, add),
        "spread": statistics.pstdev,
        "time": lambda values: values[len(values) // 3],
        "text": "".join,
    }
    baseline = {row.k: row for row in reduce_groups(df, ["k"], rules).collect()}
    monkeypatch.setattr(reducing, "VALUES_PER_TASK", 25)
    assert {row.k: row for row in reduce_groups(df, ["k"], rules).collect()} == baseline
    assert baseline[1].listed == sorted(n for key, n in rows if key == 1)
    assert (list(baseline[1].errors), baseline[2].errors, baseline[2].failing) == (
        ["failing"],
        {},
        500,
    )

    diagnostic_rules = {
        "listed": Fold(lambda _: {TaskContext.get().partitionId()}, set.union, len),
        "failing": Fold(lambda values: len(set(values)), max),
        "text": lambda values: type(values).__name__,
    }
    (stats,) = reduce_groups(df, [], diagnostic_rules).collect()
    assert stats.listed >= 4 and (stats.failing, stats.text, stats.row_count) == (
        25,
        "PagedValues",
        len(rows),
    )


def test_harvest_compares_numerically_and_rolls_up_dates_to_year_key(frame):
    tables = {
        "yearly": frame(
            "id int, report_year int, size int, staff int", [(1, 2020, 9, 9)]
        ),
        "monthly": frame(
            "id int, report_month date, size bigint, staff int",
            [(1, date(2020, 7, 1), 10, 10)],
        ),
    }
    harvested = harvest_table(
        tables,
        ["id", "report_year"],
        {"size": FieldRule(F.max, "never"), "staff": ONLY_VALUE},
    )
    assert collect_sorted_rows(harvested) == [
        (1, 2020, "size", "10", 2, None, None),
        (1, 2020, "staff", None, 2, "not_unique", "monthly=10|yearly=9"),
    ]


def make_period_harvest(period: str, **options) -> HarvestSpec:
    return HarvestSpec(
        TableSpec(
            period, f"id int, seen_{period} date, size double", ["id", f"seen_{period}"]
        ),
        **options,
    )


def test_inputs_populate_tables_of_equal_or_coarser_granularity(frame):
    inputs = {
        "years": frame(
            "id int, seen_year int, size string", [(1, 2020, " 5 "), (None, 2020, "1")]
        ),
        "quarters": frame(
            "id int, seen_year int, seen_quarter int", [(1, 2020, 2), (1, 2020, 5)]
        ),
        "months": frame(
            "id int, seen_year int, seen_month int, size int",
            [(1, 2020, 5, 5), (1, 2020, 13, 0)],
        ),
        "days": frame(
            "id int, seen_date timestamp_ntz, size double",
            [(1, datetime(2020, 6, 30, 23), 7.0)],
        ),
        "undated": frame("id int, size int", [(1, 99)]),
    }
    specs = [
        make_period_harvest("year", rules={"size": max}),
        make_period_harvest("quarter"),
        make_period_harvest("month"),
        make_period_harvest("day"),
    ]
    annual, quarterly, monthly, daily = harvest_from_specs(inputs, specs)
    assert annual.collect() == [(1, date(2020, 1, 1), 4, 4, 7.0, {})]
    assert quarterly.collect() == [
        (1, date(2020, 4, 1), 3, 3, None, {"size": "no_majority"})
    ]
    assert collect_sorted_rows(monthly.select("seen_month", "size")) == [
        (date(2020, 5, 1), 5.0),
        (date(2020, 6, 1), 7.0),
    ]
    assert collect_sorted_rows(daily.select("seen_day", "size")) == [
        (date(2020, 6, 30), 7.0)
    ]
    assert collect_sorted_rows(compute_conflict_rates(quarterly, specs[1])) == [
        ("size", 0.0, 1, 1, 1.0, False)
    ]
    assert (
        compute_conflict_rates(
            quarterly, make_period_harvest("quarter", tolerances={"size": 1})
        )
        .first()
        .is_tolerated
    )


def test_harvest_rejects_ambiguous_dates_missing_keys_and_unknown_fields(frame):
    ambiguous_df = frame("id int, seen_month date, seen_day date, size double")
    with pytest.raises(ValueError, match="seen_month.*seen_day"):
        harvest_from_specs({"both": ambiguous_df}, [make_period_harvest("year")])
    assert harvest_from_specs({"both": ambiguous_df}, [make_period_harvest("month")])[
        0
    ].isEmpty()
    with pytest.raises(ValueError, match="No input"):
        harvest_from_specs(
            {"coarse": frame("id int, seen_year int")}, [make_period_harvest("month")]
        )
    with pytest.raises(ValueError, match="colour"):
        make_period_harvest("year", rules={"colour": max}).field_rules()


def test_conform_schema_truncates_period_keys_to_period_start(frame):
    raw = frame(
        "paid_quarter string, seen_date date",
        [("2021-08-17", date(2020, 2, 29)), ("soon", None)],
    )
    key_columns = ["paid_quarter", "seen_month", "seen_year"]
    spec = TableSpec(
        "payments", "paid_quarter date, seen_month date, seen_year int", key_columns
    )
    assert collect_sorted_rows(conform_schema(raw, spec)) == [
        (None, None, None),
        (date(2021, 7, 1), date(2020, 2, 1), 2020),
    ]
