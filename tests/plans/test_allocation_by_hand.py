"""Allocation and cost rule tests on synthetic plants, covering ties, nulls and boundary cases."""

from datetime import date

import pytest

from tests.comparing import collect_sorted_rows
from wattledger.plans.allocation.generators import allocate_fuel, allocate_generation
from wattledger.plans.allocation.members import active_generator_fuels
from wattledger.plans.economics.costs import combined_plant_cost
from wattledger.plans.economics.performance import generator_calendar, unit_heat_rates
from wattledger.plans.operations.monthly import spread_annual_output
from wattledger.plans.parts.hierarchy import plant_part_members
from wattledger.plans.registry.units import unit_coverage_shares

JUNE = date(2021, 6, 1)
PLANT_YEAR_KEY = {"plant_id": 1, "report_year": 2021}
GROUP_KEY = {"report_date": JUNE, "prime_mover": "ST", "energy_source": "NG"}

# Each case is (group total, [(reported value, capacity) per member], [expected allocation per member]).
GENERATION_CASES = {
    "all report": (100, [(10, 1), (30, 1)], [25, 75]),
    "one report equals the total": (100, [(100, 1), (25, 1), (None, 9)], [80, 20, 0]),
    "the reports cancel": (100, [(5, 1), (-5, 3)], [25, 75]),
    "some report": (100, [(40, 5), (None, 1), (None, 2)], [40, 20, 40]),
    "the rest is negative": (100, [(60, 1), (70, 1), (None, 1)], [60, 70, -30]),
    "a capacity is unknown": (100, [(None, None), (None, 4)], [0, 100]),
    "no sharer has a capacity": (
        100,
        [(10, 7), (None, None), (None, None)],
        [10, 45, 45],
    ),
    "no total": (None, [(10, 1), (None, 1)], [None, None]),
}
FUEL_CASES = {
    "all report": (100, [(10, 9), (30, 1)], [25, 75]),
    "all report nothing": (100, [(0, 1), (0, 3)], [25, 75]),
    "some report": (100, [(40, 5), (None, 1), (None, 2)], [40, 20, 40]),
    "the reports exceed the total": (100, [(130, 1), (None, 1)], [130, 0]),
    "the total is zero": (0, [(40, 1), (None, 3)], [0, 0]),
    "none reports and none has a capacity": (
        100,
        [(None, None), (None, None)],
        [50, 50],
    ),
    "no total": (None, [(10, 1)], [None]),
}


@pytest.fixture(scope="module")
def one_plant_each(made_up):
    def build_source(cases: dict):
        members = [
            (
                {
                    "plant_id": plant_id,
                    "generator_id": str(i),
                    "report_date": JUNE,
                    "energy_source": "NG",
                },
                *member,
            )
            for plant_id, (_, group, _) in enumerate(cases.values())
            for i, member in enumerate(group)
        ]
        return made_up(
            active_generator_fuels=[
                {
                    **key,
                    **GROUP_KEY,
                    "slot": 1,
                    "reported_mwh": reported,
                    "capacity_mw": mw,
                }
                for key, reported, mw in members
            ],
            allocate_boiler_fuel=[
                {**key, "fuel_mmbtu": reported}
                for key, reported, _ in members
                if reported is not None
            ],
            reallocate_orphan_totals=[
                {
                    **GROUP_KEY,
                    "plant_id": plant_id,
                    "net_mwh": total,
                    "fuel_mmbtu": total,
                    "elec_mmbtu": total and total / 2,
                }
                for plant_id, (total, *_) in enumerate(cases.values())
            ],
        )

    return build_source


@pytest.mark.parametrize(
    ("allocate", "cases", "measure"),
    [
        (allocate_generation, GENERATION_CASES, "net_mwh"),
        (allocate_fuel, FUEL_CASES, "fuel_mmbtu"),
        (allocate_fuel, FUEL_CASES, "2 * elec_mmbtu"),
    ],
)
def test_allocates_total_by_reported_values_then_by_capacity(
    spark, one_plant_each, allocate, cases, measure
):
    rows = collect_sorted_rows(
        allocate(spark, one_plant_each(cases)).selectExpr(
            "plant_id", "generator_id", measure
        )
    )
    actual = {
        name: [allocation for plant_id, _, allocation in rows if plant_id == i]
        for i, name in enumerate(cases)
    }
    assert actual == {
        name: pytest.approx(expected) for name, (*_, expected) in cases.items()
    }


def test_generators_are_active_based_on_status_output_or_plant_generation(
    spark, made_up
):
    def make_generator(
        plant_id: int, generator_id: str, status: str, **overrides
    ) -> dict:
        defaults = {"prime_mover": "ST", "energy_source_1": "NG"}
        return {
            **PLANT_YEAR_KEY,
            "plant_id": plant_id,
            "generator_id": generator_id,
            "status": status,
            **defaults,
            **overrides,
        }

    source = made_up(
        load_generators=[
            make_generator(
                1,
                "waste",
                "existing",
                energy_source_1=None,
                energy_source_2="MSW",
                energy_source_3="MSB",
            ),
            make_generator(1, "old", "retired", retirement_date=date(2021, 3, 1)),
            make_generator(1, "undated", "retired"),
            make_generator(1, "early", "proposed"),
            make_generator(1, "no design", "existing", prime_mover=None),
            make_generator(1, "no fuel", "existing", energy_source_1=None),
            make_generator(1, "other year", "existing", report_year=2015),
            make_generator(2, "stale", "proposed"),
            make_generator(3, "idle", "proposed"),
        ],
        load_fuel_totals=[
            {**GROUP_KEY, "plant_id": plant_id, "net_mwh": mwh}
            for plant_id, mwh in ((1, 5), (2, -5), (3, 0))
        ],
        spread_annual_output=[
            (1, "early", JUNE, 0.0, False),
            (1, "undated", JUNE, None, False),
        ],
    )
    fuels_df = active_generator_fuels(spark, source)
    monthly_df = fuels_df.selectExpr(
        "generator_id", "slot", "energy_source", "month(report_date)", "reported_mwh"
    )
    assert collect_sorted_rows(monthly_df) == [
        ("early", 1, "NG", 6, 0.0),
        *(("old", 1, "NG", month, None) for month in (1, 2, 3)),
        ("stale", 1, "NG", 6, None),
        *(
            ("waste", *fuel, month, None)
            for fuel in ((1, "MSB"), (2, "MSN"))
            for month in range(1, 13)
        ),
    ]


def test_spreads_annual_output_only_for_a_single_january_or_december_value(
    spark, made_up
):
    cases = {
        "december": [None] * 11 + [24],
        "january": [-12] + [0] * 11,
        "june": [0] * 5 + [9] + [0] * 6,
    }
    cases["both"] = [6] + [None] * 10 + [6]
    rows = [
        (1, name, date(2021, month, 1), mwh)
        for name, values in cases.items()
        for month, mwh in enumerate(values, 1)
    ]
    spread_rows = collect_sorted_rows(
        spread_annual_output(spark, made_up(load_generator_output=rows))
    )
    actual = {name: [row[3] for row in spread_rows if row[1] == name] for name in cases}
    assert actual == cases | {"december": [2] * 12, "january": [-1] * 12}
    assert {row[1] for row in spread_rows if row[4]} == {"december", "january"}


def test_unit_heat_rates_count_each_boiler_and_generator_once(spark, made_up):
    links = [
        (1, "A", "X"),
        (1, "B", "X"),
        (1, "B", "Y"),
        (2, "C", "Z"),
        (3, "D", "W"),
        (4, "E", "V"),
        (5, "F", "U"),
    ]
    generator_output = {
        "A": 10,
        "B": 30,
        "C": 0,
        "D": -2,
        "E": 7,
        "F": None,
        "loose": 99,
    }
    boiler_fuel = [
        ("X", "NG", 100),
        ("X", "DFO", 60),
        ("Y", "NG", 240),
        ("Z", "NG", 5),
        ("W", "NG", 8),
        ("U", "NG", 1),
    ]
    source = made_up(
        infer_units=[
            {
                **PLANT_YEAR_KEY,
                "unit_id": unit,
                "generator_id": generator,
                "boiler_id": boiler,
            }
            for unit, generator, boiler in links
        ],
        load_generator_output=[
            (1, generator, JUNE, mwh) for generator, mwh in generator_output.items()
        ],
        load_boiler_fuel=[
            {
                **GROUP_KEY,
                "plant_id": 1,
                "boiler_id": boiler,
                "energy_source": fuel,
                "fuel_mmbtu": mmbtu,
            }
            for boiler, fuel, mmbtu in boiler_fuel
        ],
    )
    heat_rates_df = unit_heat_rates(spark, source).drop("plant_id", "report_date")
    assert collect_sorted_rows(heat_rates_df) == [
        (1, 40, 400, 10),
        (2, 0, 5, None),
        (3, -2, 8, -4),
        (5, None, 1, None),
    ]


def test_plant_cost_combines_available_operating_and_financial_data(spark, made_up):
    operating_rows = [(1, 30, 4), (1, None, 6), (2, 5, 0), (4, None, 3)]
    financial_rows = [
        (1, 100, 40),
        (1, 10, None),
        (3, 8, 1),
        (4, None, 2),
        (None, 999, 0),
    ]
    source = made_up(
        generator_marginal_cost=[
            {
                "plant_id": plant_id,
                "report_date": JUNE,
                "total_fuel_cost": cost,
                "net_mwh": mwh,
            }
            for plant_id, cost, mwh in operating_rows
        ],
        load_steam_plants=[
            {
                "filer_id": filer_id,
                "plant_name": "mill",
                "report_year": 2021,
                "mapped_plant_id": plant_id,
            }
            | {"opex_total": opex_total, "opex_fuel": opex_fuel}
            for filer_id, (plant_id, opex_total, opex_fuel) in enumerate(financial_rows)
        ],
    )
    assert collect_sorted_rows(
        combined_plant_cost(spark, source).drop("report_year")
    ) == [
        (1, "both", 30, 70, 100, 10, 10),
        (2, "operating_only", 5, None, 5, 0, None),
        (3, "financial_only", None, 7, 7, None, None),
        (4, "both", None, None, None, 3, None),
    ]


def test_calendar_forward_fills_attribute_rows_but_not_output_for_missing_years(
    spark, made_up
):
    generator_key = {"plant_id": 1, "generator_id": "A"}
    source = made_up(
        load_generators=[
            {**generator_key, "report_year": year, "capacity_mw": mw}
            for year, mw in ((2018, 5), (2019, None), (2021, 7))
        ],
        load_generator_output=[
            (1, "A", date(year, 6, 1), mwh)
            for year, mwh in ((2018, 3), (2020, None), (2022, 4))
        ],
    )
    calendar_df = generator_calendar(spark, source)
    june_df = calendar_df.filter("month(report_date) = 6")
    assert calendar_df.count() == 4 * 12 + 1
    assert collect_sorted_rows(
        june_df.selectExpr(
            "year(report_date)", "attribute_year", "capacity_mw", "net_mwh", "matched"
        )
    ) == [
        (2018, 2018, 5, 3, "both"),
        (2019, 2019, None, None, "calendar_only"),
        (2020, 2019, None, None, "both"),
        (2021, 2021, 7, None, "calendar_only"),
        (2022, None, None, 4, "output_only"),
    ]


def test_coverage_counts_existing_generators_and_requires_reported_output_to_mark_idle(
    spark, made_up
):
    generators = [
        ("A", "gas", 60, 9),
        ("B", "gas", 30, -1),
        ("C", "gas", 10, None),
        ("D", None, None, None),
    ]
    source = made_up(
        load_generators=[
            {
                **PLANT_YEAR_KEY,
                "generator_id": generator,
                "status": "existing",
                "fuel_type": fuel,
                "capacity_mw": mw,
            }
            for generator, fuel, mw, _ in generators
        ]
        + [
            {
                **PLANT_YEAR_KEY,
                "generator_id": "E",
                "status": "retired",
                "fuel_type": "gas",
                "capacity_mw": 500,
            }
        ],
        load_generator_output=[
            (1, generator, JUNE, mwh) for generator, *_, mwh in generators
        ],
        infer_units=[
            {**PLANT_YEAR_KEY, "unit_id": 1, "generator_id": "A", "boiler_id": boiler}
            for boiler in "XY"
        ],
    )
    assert collect_sorted_rows(
        unit_coverage_shares(spark, source).drop("report_year")
    ) == [
        ("gas", 3, 100, 8, 1 / 3, 0.6, 9 / 8, 0.3),
        ("unknown", 1, 0, 0, 0, None, None, None),
    ]


def test_generator_belongs_only_to_plant_parts_with_non_null_keys(spark, made_up):
    source = made_up(
        load_generators=[
            {
                **PLANT_YEAR_KEY,
                "generator_id": "A",
                "status": "retired",
                "retirement_date": JUNE,
                "prime_mover": "WT",
            },
            {**PLANT_YEAR_KEY, "generator_id": "B", "operating_date": date(1990, 5, 1)},
        ],
        assign_unit_ids=[
            {**PLANT_YEAR_KEY, "generator_id": "A", "unit_id": 4},
            {**PLANT_YEAR_KEY, "generator_id": "B"},
        ],
    )
    assert [
        part_id
        for (part_id,) in collect_sorted_rows(
            plant_part_members(spark, source).select("part_id")
        )
    ] == [
        *(
            f"1|2021|operating|{part}"
            for part in ("generator|A", "plant|all", "prime_mover|WT", "unit|4")
        ),
        *(
            f"1|2021|unknown|{part}"
            for part in ("generator|B", "operating_year|1990", "plant|all")
        ),
    ]
