from datetime import date

import pytest
from pyspark.sql.functions import desc, isnull, spark_partition_id

from tests.comparing import collect_sorted_rows
from wattledger import DataCheckError
from wattledger.functions.aggregates import only_value
from wattledger.operators import dedupe, filling, joins
from wattledger.operators.periods import Period, expand_timeseries, period_join_filled
from wattledger.operators.voting import most_frequent


@pytest.fixture
def monthly(frame):
    return frame(
        "id int, report_date date, mwh int",
        [(1, date(2019, 2, 1), 1), (1, date(2019, 3, 1), 2), (1, date(2020, 11, 1), 3)],
    )


@pytest.fixture
def annual(frame):
    return frame(
        "id int, report_date date, name string",
        [(1, date(2019, 1, 1), "old"), (1, date(2021, 1, 1), "new")],
    )


def test_period_join_keeps_finer_grained_date(monthly, annual):
    assert collect_sorted_rows(
        joins.period_join(monthly, annual, ["id"], how="full")
    ) == [
        (1, date(2019, 2, 1), 1, "old"),
        (1, date(2019, 3, 1), 2, "old"),
        (1, date(2020, 11, 1), 3, None),
        (1, date(2021, 1, 1), None, "new"),
    ]


def test_period_join_with_period_end_dates(frame, monthly):
    quarterly = frame(
        "id int, report_date date, price int", [(1, date(2020, 12, 31), 9)]
    )
    joined = joins.period_join(
        monthly, quarterly, ["id"], "quarter", stamped_at_start=False
    )
    assert collect_sorted_rows(joined) == [(1, date(2020, 11, 1), 3, 9)]


def test_expand_timeseries_forward_fills_rows_through_end_of_final_year(
    monthly, annual
):
    assert [
        mwh for _, _, mwh in collect_sorted_rows(expand_timeseries(monthly, ["id"]))
    ] == [1] + [2] * 20 + [3] * 2
    assert (
        expand_timeseries(
            monthly.where("mwh = 3"), ["id"], step="day", through="month"
        ).count()
        == 30
    )
    filled = period_join_filled(monthly, annual, ["id"]).selectExpr(
        "month(report_date)", "month(source_date)", "mwh", "name"
    )
    assert collect_sorted_rows(filled) == [
        (2, 2, 1, "old"),
        *((month, 3, 2, "old") for month in range(3, 13)),
    ]


def test_tiled_join_distributes_right_side_skew_across_partitions(spark):
    left = spark.range(10).selectExpr("1 AS k", "id AS a")
    right = spark.range(2001).selectExpr("int(id > 0) AS k", "id AS b")
    pairs = (
        joins.tiled_join(left, right, ["k"], 20)
        .select("a", "b", spark_partition_id().alias("task"))
        .toPandas()
    )
    assert len(pairs) == len(pairs.drop_duplicates(["a", "b"])) == 20_000
    assert pairs["task"].value_counts().max() < 6000


def test_period_totals_filter_date_range_before_aggregating(monthly):
    totals = Period("annual", start="2019-03-01", end=date(2020, 11, 1)).totals(
        monthly, ["id"], "mwh"
    )
    assert collect_sorted_rows(totals) == [
        (1, date(2019, 1, 1), 2),
        (1, date(2020, 1, 1), 3),
    ]


@pytest.mark.parametrize(
    "arguments", [("weekly",), ("annual", "2021-01-01", "2020-01-01"), ("raw", "soon")]
)
def test_rejects_invalid_periods(arguments):
    with pytest.raises(ValueError):
        Period(*arguments)


def test_checked_join(frame):
    left = frame("id int", [(1,), (1,), (2,)])
    right = frame("id int", [(1,), (3,)])
    joined = joins.checked_join(left, right, ["id"], "full", relation="m:1")
    assert collect_sorted_rows(joined) == [
        (1, "both"),
        (1, "both"),
        (2, "left_only"),
        (3, "right_only"),
    ]
    with pytest.raises(DataCheckError, match="not 1:1"):
        joins.checked_join(left, right, ["id"])


def test_nearest_period_join_prefers_earlier_period_on_tie(frame):
    source_df = frame(
        "id int, year int, county string",
        [(1, 2010, "a"), (1, 2010, "b"), (1, 2014, "c")],
    )
    target_df = frame("id int, year int", [(1, 2012), (1, 2013), (1, 2013), (2, 2012)])
    filled = joins.nearest_period_join(
        target_df, source_df, ["id"], "year", "source"
    ).select("year", "county")
    assert collect_sorted_rows(filled) == [
        (2010, "a"),
        (2010, "b"),
        (2012, "a"),
        (2012, "b"),
        (2013, "c"),
        (2014, "c"),
    ]


def test_effective_dated_join_applies_mapping_until_superseded(frame):
    mapping = frame(
        "row_no int, since int, item string",
        [(5, 2000, "poles"), (5, 2002, None), (6, 2002, "poles")],
    )
    df = frame(
        "row_no int, year int", [(5, 1999), (5, 2001), (5, 2002), (6, 2001), (6, 2030)]
    )
    mapped = joins.effective_dated_join(df, mapping, ["row_no"], "year", "since")
    assert [item for _, _, item in collect_sorted_rows(mapped)] == [
        None,
        "poles",
        None,
        None,
        "poles",
    ]


def test_crosswalk_falls_back_for_unmatched_ids_and_flags_ambiguous_ids(frame):
    crosswalk = frame(
        "old int, new int", [(1, 10), (1, 10), (1, None), (2, 20), (2, 21)]
    )
    mapped = joins.crosswalk_ids(
        frame("old int", [(1,), (2,), (3,)]), crosswalk, ["old"], "new", fallback="old"
    )
    assert collect_sorted_rows(mapped) == [
        (1, 10, False),
        (2, None, True),
        (3, 3, False),
    ]


def test_upsert_ignores_null_updates_and_is_idempotent(frame):
    base = frame("id int, name string", [(1, "a"), (2, "b")])
    updates = frame("id int, name string", [(1, None), (2, "c"), (3, "d")])
    upserted = joins.upsert(base, updates, ["id"])
    assert (
        collect_sorted_rows(upserted)
        == collect_sorted_rows(joins.upsert(upserted, updates, ["id"]))
        == [(1, "a"), (2, "c"), (3, "d")]
    )


def test_deduplicates_by_priority_and_completeness(frame):
    df = frame(
        "id int, kind string, a int, b int",
        [(1, "odd", 1, 1), (1, "early", 1, None), (1, "final", None, None)],
    )
    by_kind = dedupe.top_per_key(
        df, ["id"], dedupe.priority_order("kind", ["final", "early"])
    )
    assert by_kind.first().kind == "final"
    assert (
        dedupe.top_per_key(df, ["id"], dedupe.completeness_order(["a", "b"]))
        .first()
        .kind
        == "odd"
    )
    assert dedupe.top_per_key(df, ["id"], desc("a"), ties=True).count() == 2


def test_set_operations_on_keys(frame):
    tables = [
        frame("id int, a int", [(1, 1), (2, None)]),
        frame("id int", [(2,), (3,), (None,)]),
        frame("a int", [(5,)]),
    ]
    assert collect_sorted_rows(dedupe.union_distinct(tables, ["id"])) == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(dedupe.intersect_keys(tables[:2], ["id"])) == [(2,)]


def test_fill_directional_records_fill_method(frame):
    df = frame(
        "id int, year int, unit int",
        [(1, 1, None), (1, 2, 7), (1, 3, None), (2, 1, None)],
    )
    filled = filling.fill_directional(df, ["id"], "year", "unit", "rule")
    assert [row[2:] for row in collect_sorted_rows(filled)] == [
        (7, "backfill"),
        (7, "reported"),
        (7, "forward_fill"),
        (None, None),
    ]


def test_fill_from_group_imputes_nulls_with_unique_value_or_mode(frame):
    prime_movers = frame(
        "id int, mover string",
        [(1, "ST"), (1, None), (2, "GT"), (2, "GT"), (2, "IC"), (2, None)],
    )
    flagged = prime_movers.withColumn("was_null", isnull("mover"))
    for rule, expected in ((only_value, "UNK"), (most_frequent, "GT")):
        filled = filling.fill_from_group(flagged, ["id"], "mover", rule, default="UNK")
        assert collect_sorted_rows(filled.where("was_null").drop("was_null")) == [
            (1, "ST"),
            (2, expected),
        ]


def test_rolling_average_is_centered_and_partitioned_by_key(frame):
    assert filling.triangular_weights(4) == [1, 3, 3, 1] and filling.triangular_weights(
        3
    ) == [1, 2, 1]
    prices = frame(
        "id int, month int, price double",
        [(1, 1, 8), (1, 2, 4), (1, 5, None), (1, 6, 0), (2, 3, 99)],
    )
    averages = filling.rolling_average(
        prices, ["id"], "month", "price", [1, 3, 3, 1], 2, "mean"
    )
    assert [row[3] for row in collect_sorted_rows(averages)] == [
        7.0,
        6.0,
        4.0,
        1.0,
        None,
    ]
