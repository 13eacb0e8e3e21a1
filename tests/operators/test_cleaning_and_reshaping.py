from datetime import date

import pytest
from pyspark.sql.functions import lower

from tests.comparing import collect_sorted_rows
from wattledger import DataCheckError, TableSpec
from wattledger.functions.units import KWH, MWH, Unit
from wattledger.operators import cleaning, reshape, rules
from wattledger.schema import Field
from wattledger.sources.raw import RAW_SCHEMAS


@pytest.mark.parametrize(
    "make_step",
    [
        lambda: cleaning.Bounds(5, 1),
        lambda: cleaning.MapColumns("name", lower),
        lambda: cleaning.MapColumns(["name"], "lower"),
        lambda: cleaning.ConvertUnits(["net_mw"], KWH, MWH),
        lambda: cleaning.DropInvalidRows([0], columns=["a"], pattern="b"),
        lambda: cleaning.DropInvalidRows([], columns=["a"]),
        lambda: cleaning.NormalizeColumns(rename={"a": "c", "b": "c"}),
        lambda: Unit("energy", "_j", 0),
    ],
)
def test_invalid_steps_raise_on_construction(make_step):
    with pytest.raises((TypeError, ValueError)):
        make_step()


def test_steps_run_in_order_and_skip_missing_columns(frame):
    raw = frame(
        "`Plant Name` string, `Net (kWh)` double, name_note string, id int",
        [("A", 2000, "x", 1), ("B", 0, "y", 2)],
    )
    steps = [
        cleaning.NormalizeColumns(
            rename={"id": "plant_id"}, drop="_note$", first=["plant_id"]
        ),
        cleaning.MapColumns(["plant_name", "owner_name"], lower),
        cleaning.ConvertUnits(["net_kwh", "gross_kwh"], KWH, MWH),
        lambda df: df.filter("net_mwh > 0"),
    ]
    cleaned = cleaning.apply_transforms(raw, steps)
    assert (cleaned.columns, collect_sorted_rows(cleaned)) == (
        ["plant_id", "net_mwh", "plant_name"],
        [(1, 2.0, "a")],
    )


@pytest.mark.parametrize(
    "choice",
    [{"columns": ["cost", "cost_note"]}, {"all_but": ["id"]}, {"pattern": "^cost"}],
)
def test_drops_row_only_if_all_selected_columns_are_invalid(frame, choice):
    raw = frame(
        "id int, cost double, cost_note string",
        [(1, 0, ""), (2, None, None), (3, 5, ""), (4, 0, "free")],
    )
    assert collect_sorted_rows(
        cleaning.DropInvalidRows([None, 0, ""], **choice)(raw).select("id")
    ) == [(3,), (4,)]
    assert collect_sorted_rows(
        cleaning.DropInvalidRows([0, ""], **choice)(raw).select("id")
    ) == [(2,), (3,), (4,)]


def test_conform_schema(frame):
    spec = TableSpec(
        "t",
        "id bigint, mw double, kind string, ok boolean, day date",
        fields=[Field("kind", allowed=["a"])],
    )
    raw = frame(
        "ok string, id string, mw double, kind string, extra int",
        [("true", "7.0", float("nan"), "b", 1)],
    )
    conformed = cleaning.conform_schema(raw, spec)
    spec.require_columns(conformed)
    assert collect_sorted_rows(conformed) == [(7, None, None, True, None)]


def test_patches_can_set_null_and_ignore_unmatched_keys(frame):
    raw = frame("id int, name string", [(1, "a"), (2, "b"), (2, "c"), (3, "d")])
    patches = frame("id int, name string", [(1, None), (2, "z"), (9, "y")])
    assert collect_sorted_rows(cleaning.apply_patches(raw, patches, ["id"])) == [
        (1, None),
        (2, "z"),
        (2, "z"),
        (3, "d"),
    ]
    with pytest.raises(DataCheckError, match="several rows"):
        cleaning.apply_patches(raw, patches, ["id"], unique=True)


def test_code_rules_map_values_and_report_unmapped_codes(frame):
    rules_df = frame(
        RAW_SCHEMAS["code_rules"],
        [("fuel", "NGAS", "NG", "gas"), ("fuel", "NONE"), ("other", "ZZ", "Z")],
    )
    raw = frame("fuel string", [("NGAS",), ("NONE",), ("ZZ",), ("ZZ",), (None,)])
    decoded = rules.decode(
        raw, rules_df, "fuel", "fuel", fuel="clean_value", kind="label"
    )
    assert collect_sorted_rows(decoded) == [(None, None)] * 4 + [("NG", "gas")]
    assert collect_sorted_rows(
        rules.apply_fixes(raw, rules_df, "fuel", "fuel", "fuel")
    ) == [
        (None,),
        (None,),
        ("NG",),
        ("ZZ",),
        ("ZZ",),
    ]
    assert collect_sorted_rows(
        rules.count_unmapped_values(raw, rules_df, {"fuel": ["fuel"]})
    ) == [("fuel", "ZZ", 2)]


def test_unpivot_months_returns_all_twelve_months(frame):
    wide_df = frame(
        "report_year int, mwh_january int, mwh_june int, other_june int",
        [(2020, 1, 6, 9)],
    )
    long_df = reshape.unpivot_months(wide_df, ["mwh"])
    assert long_df.count() == 12
    assert collect_sorted_rows(long_df.dropna()) == [
        (2020, 1, date(2020, 1, 1)),
        (2020, 6, date(2020, 6, 1)),
    ]


def test_slots_to_array_drops_nulls_and_duplicates_and_preserves_order(frame):
    slots = frame("a string, b string, c string", [("MSN", None, "MSW")])
    assert slots.select(
        reshape.slots_to_array(["a", "b", "c"], {"MSW": ["MSB", "MSN"]})
    ).first()[0] == ["MSN", "MSB"]


def test_coalesce_dimensions(frame):
    facts = frame("a string, b string", [("x", None), (None, None), ("x", "y")])
    merged = reshape.coalesce_dimensions(
        facts, {"homes": "a", "shops": "b"}, "kind", "rate"
    ).drop("a", "b")
    assert collect_sorted_rows(merged) == [
        ("homes", "x", 1),
        ("homes", "x", 2),
        ("total", "total", 0),
    ]
