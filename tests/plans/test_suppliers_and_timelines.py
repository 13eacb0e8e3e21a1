"""Supplier and timeline tests using synthetic suppliers, mines, states and plants."""

from datetime import date

import pytest

from tests.comparing import collect_sorted_rows
from wattledger import DataCheckError
from wattledger.operators.geocoding import build_state_lookup, resolve_states
from wattledger.plans.operations.suppliers import (
    aggregate_with_errors,
    geocode_coal_mines,
)
from wattledger.plans.registry.timelines import harvest_across_periods

COUNTIES = [
    {"county_fips": fips, "state": state, "county_name": f"County {fips}"}
    for fips, state in (
        ("07003", "XA"),
        ("09001", "xa "),
        ("61005", "XC"),
        ("61007", "XB"),
    )
]


def test_supply_term_aggregation_reports_errors_per_column(spark, made_up, warehouse):
    def make_receipts(supplier: str | None, *rows: tuple) -> list[dict]:
        base_row = {
            "plant_id": 1,
            "supplier_name": supplier,
            "energy_source": "BIT",
            "report_date": date(2020, 3, 1),
        }
        columns = ("fuel_units", "contract_type", "contract_end", "cost_per_mmbtu")
        return [base_row | dict(zip(columns, row)) for row in rows]

    early, late = date(2021, 1, 1), date(2022, 1, 1)
    source = made_up(
        load_fuel_receipts=[
            *make_receipts(
                "sound",
                (9.0, "C", late, 2.0),
                (9.0, "C", late, 2.0),
                (10.0, None, early, 20.0),
            ),
            *make_receipts(
                "torn",
                (1.0, "C", early, 1.0),
                (2.0, "S", late, 1.0),
                (None, None, None, 10.5),
            ),
            *make_receipts("even", (None, None, None, 1.0), (None, None, None, 4.0)),
            *make_receipts(None, (5.0,)),
        ]
    )
    terms = aggregate_with_errors(spark, source, warehouse=warehouse).drop(
        "plant_id", "energy_source", "report_year"
    )
    assert collect_sorted_rows(terms) == [
        ("even", 2, None, None, None, 2.5, None),
        ("sound", 3, 10.0, "C", late, 2.0, None),
        (
            "torn",
            3,
            2.0,
            None,
            None,
            None,
            "contract_end=tied|contract_type=not_unique|cost_per_mmbtu=outlier",
        ),
    ]
    assert collect_sorted_rows(
        warehouse.read("supply_term_errors").select("message")
    ) == [("not_unique",), ("outlier",), ("tied",)]
    with pytest.raises(DataCheckError, match="cost_per_mmbtu"):
        aggregate_with_errors(
            spark,
            source,
            rules={"contract_type": min, "contract_end": max},
            strict=True,
        )


def test_resolves_state_by_code_name_or_fips_of_any_type(frame):
    names = frame(
        "state string, state_name string, state_fips int",
        [("xa", "North Alder", 99), ("XI", "Isle", 3)],
    )
    state_lookup = build_state_lookup(
        frame("county_fips string, state string, county_name string", COUNTIES), names
    )
    expected = {
        **dict.fromkeys([" xA\t", "north  ALDER", "7", "007", "7.0"], ("XA", "07")),
        **dict.fromkeys(["isle", "03"], ("XI", "03")),
        "61": ("XB", "61"),
        **dict.fromkeys(["7.5", "9", "99", "north", "", None], (None, None)),
    }
    resolved = resolve_states(
        frame("given string", zip(expected)), "given", state_lookup
    )
    assert {row.given: row[1:] for row in resolved.collect()} == expected
    assert collect_sorted_rows(
        resolve_states(frame("state double", [(7.0,)]), "state", state_lookup)
    ) == [("XA", "07")]


def test_geocoding_retains_mines_with_unresolved_locations(
    spark, frame, made_up, warehouse
):
    locations = [
        ("007", "3"),
        ("007", "3.0"),
        ("xb", "999"),
        ("XC", None),
        ("North Alder", "3"),
        (None, "3"),
    ]
    receipts = [
        {
            "plant_id": 1,
            "report_year": 2020,
            "report_month": 1,
            "mine_name": "Pit",
            "mine_state": s,
            "mine_county": c,
        }
        for s, c in locations
    ]
    source = made_up(fuel_receipts=receipts, county_shapes=COUNTIES)
    mines = geocode_coal_mines(spark, source, warehouse=warehouse)
    assert collect_sorted_rows(
        mines.select(
            "first_row_id", "deliveries", "state", "county_fips", "county_name"
        )
    ) == [
        (0, 2, "XA", "07003", "County 07003"),
        (2, 1, "XB", "61999", None),
        (3, 1, "XC", None, None),
        (4, 1, None, None, None),
    ]
    assert collect_sorted_rows(warehouse.read("unresolved_mine_states")) == [
        ("NORTH ALDER", 1, 1)
    ]
    with pytest.raises(DataCheckError, match="NORTH ALDER"):
        geocode_coal_mines(spark, source, strict=True)
    names = frame("state string, state_name string", [("XA", "North Alder")])
    assert (
        geocode_coal_mines(spark, source, state_names=names, strict=True)
        .filter("state = 'XA'")
        .count()
        == 2
    )


def test_resolves_plant_attributes_at_reported_and_coarser_grains(
    spark, made_up, warehouse
):
    stack_key = {"monitor_plant_id": 8, "stack_id": "01"}
    reading = {
        **stack_key,
        "op_date": "05-31-2020",
        "facility_name": " Mill",
        "state": "xa",
    }
    invalid = [
        {**reading, **override}
        for override in (
            {"stack_id": "2"},
            {"stack_id": "."},
            {"op_date": "02-30-2020"},
        )
    ]
    receipt = {
        "plant_id": 1,
        "report_year": 2020,
        "report_month": 4,
        "plant_name": "MILL",
    }
    source = made_up(
        plant_filings=[
            {"plant_id": 1, "report_year": 2020, "plant_name": "mill", "utility_id": 5}
        ],
        fuel_receipts=[receipt] * 3 + [{**receipt, "report_month": 13}],
        stack_hours=[reading] * 7 + [{**reading, "row_id": 0}] + invalid,
        generator_links=[
            {
                "sheet": "crosswalk",
                "monitor_plant_id": 8,
                "stack_id": stack_id,
                "plant_id": plant_id,
            }
            for stack_id, plant_id in (("1", 1), ("2", 1), ("2", 3))
        ],
    )
    assert collect_sorted_rows(
        harvest_across_periods(spark, source, warehouse=warehouse).drop("plant_id")
    ) == [
        ("month", date(2020, 4, 1), 3, 1, "MILL", None, None, 0),
        ("month", date(2020, 5, 1), 7, 1, "Mill", "XA", None, 0),
        ("quarter", date(2020, 4, 1), 10, 2, "Mill", "XA", None, 0),
        ("year", date(2020, 1, 1), 11, 3, None, "XA", 5, 1),
    ]
    conflicts = warehouse.read("plant_period_conflicts")
    assert collect_sorted_rows(
        conflicts.filter("NOT is_tolerated").select("period", "field_name")
    ) == [("year", "plant_name")]
    with pytest.raises(DataCheckError, match="plant_name"):
        harvest_across_periods(spark, source, strict=True)
    assert (
        harvest_across_periods(
            spark, source, tolerances={"plant_name": 1}, strict=True
        ).count()
        == 4
    )
