"""Tests for utility, demand and filing rules, using synthetic rows to cover each tie, null and boundary case."""

from datetime import datetime

import pytest

from tests.comparing import collect_sorted_rows
from wattledger import Source
from wattledger.plans.demand.hourly import localize_hourly_demand
from wattledger.plans.demand.states import (
    apportion_state_demand,
    summarize_respondent_demand,
)
from wattledger.plans.filings.accounts import detect_row_label_changes
from wattledger.plans.filings.filers import filing_plant_view
from wattledger.plans.filings.small_plants import label_small_plant_rows
from wattledger.plans.linkage.to_parts import compare_link_candidates
from wattledger.plans.quality.agreement import check_region_agreement
from wattledger.plans.registry.entities import harvest_utilities
from wattledger.plans.registry.links import load_boiler_controls
from wattledger.plans.territories.counties import (
    classify_respondents,
    fill_territory_years,
)
from wattledger.plans.utilities.sales import utility_profile

NEW_YEAR = datetime(2021, 1, 1, 6)
SALES = {"sheet": "sales", "report_year": 2020}


@pytest.fixture(scope="module")
def served_states(made_up, frame) -> Source:
    """Respondents 1 and 2 share a county in different report years; 3 has zero population and 4 has null demand."""
    demand = [(1, 2021, 100), (2, 2020, 40), (3, 2021, 7), (4, 2021, None)]
    counties = [
        (1, 2021, "a", "XA", 30, 2),
        (1, 2021, "b", "XB", 10, 3),
        (1, 2021, "c", "XC", None, None),
    ]
    counties += [
        (2, 2020, "a", "XA", 30, 2),
        (3, 2021, "d", "XA", 0, 0),
        (4, 2021, "a", "XA", 30, 2),
    ]
    source = made_up(
        load_hourly_demand=[
            {
                "respondent_id": respondent_id,
                "report_year": year,
                "utc_time": NEW_YEAR,
                "demand_mwh": mwh,
            }
            for respondent_id, year, mwh in demand
        ],
        load_retail_sales=[
            {"state": state, "report_year": 2021, "sales_mwh": mwh}
            for state, mwh in (("XA", 150), ("XB", 0))
        ],
    )
    schema = "respondent_id long, report_year int, county_fips string, state string, population long, area_km2 double"
    source.tables["respondent_counties"] = frame(schema, counties)
    return source


def test_demand_is_apportioned_by_population_and_scaled_only_with_same_year_sales(
    spark, served_states
):
    state_demand_df = apportion_state_demand(spark, served_states).drop("utc_time")
    assert collect_sorted_rows(state_demand_df) == [
        ("XA", 2, 75 + 40, 150),
        ("XB", 1, 25, None),
    ]


def test_respondent_ratios_are_null_for_zero_denominators(spark, served_states):
    assert collect_sorted_rows(
        summarize_respondent_demand(spark, served_states).drop("report_year")
    ) == [
        (1, 3, 40, 5, 100, 2.5, 20, 8),
        (2, 1, 30, 2, 40, 4 / 3, 20, 15),
        (3, 1, 0, 0, 7, None, None, None),
        (4, 1, 30, 2, 0, 0, 0, 15),
    ]


def test_localization_handles_daylight_saving_transitions(spark, made_up):
    times = [
        *(datetime(2021, 3, 14, hour) for hour in (6, 7)),
        *(datetime(2021, 11, 7, hour) for hour in (5, 6)),
    ]
    zones = ["America/New_York"] * 4 + ["Nowhere/Town", None]
    hourly_rows = [
        {"respondent_id": index, "utc_time": time, "timezone": zone, "utc_offset": -5}
        for index, (time, zone) in enumerate(zip([*times, NEW_YEAR, NEW_YEAR], zones))
    ]
    localized_df = localize_hourly_demand(
        spark, made_up(load_hourly_demand=hourly_rows)
    )
    actual_df = localized_df.selectExpr(
        "respondent_id",
        "hour(standard_time)",
        "hour(clock_time)",
        "hour(round_trip_utc)",
    )
    assert [row[1:] for row in collect_sorted_rows(actual_df)] == [
        (1, 1, 6),
        (2, 3, 7),
        (0, 1, 5),
        (1, 1, 5),
        *[(1, None, None)] * 2,
    ]


def test_missing_territory_years_fill_from_nearest_year_with_ties_to_earlier(
    spark, made_up
):
    source = made_up(
        load_service_territory=[(1, 2012, "a", "XA"), (1, 2016, "b", "XA")],
        repair_authority_links=[(9, 1, "XA", year) for year in (2010, 2014, 2015, 2016)]
        + [(9, 1, "XB", 2014)],
    )
    assert collect_sorted_rows(
        fill_territory_years(spark, source).select(
            "report_year", "county_fips", "source_year"
        )
    ) == [
        *((year, "a", 2012) for year in (2010, 2012, 2014)),
        *((year, "b", 2016) for year in (2015, 2016)),
    ]


def test_respondent_classification_uses_latest_valid_code_and_prefers_authority(
    spark, made_up
):
    days = [
        (1, 2020, 6),
        (1, 2020, 5),
        (1, 2020, 0),
        (2, 2021, 6),
        (3, 2021, 7),
        (4, 2021, None),
        (99991, 2019, 5),
    ]
    source = made_up(
        demand_days=[
            dict(zip(("respondent_id", "report_year", "entity_code"), day))
            for day in days
        ],
        utility_surveys=[
            {**SALES, "utility_id": 5},
            {**SALES, "utility_id": 6, "authority_id": 5},
        ],
    )
    entities = {1: (5, "authority"), 2: (6, "utility"), 3: (7, None), 4: (None, None)}
    expected = [
        (respondent_id, year, *entity)
        for respondent_id, entity in entities.items()
        for year in (2020, 2021)
    ]
    assert collect_sorted_rows(classify_respondents(spark, source)) == expected


def test_home_region_must_match_an_operating_region_on_any_row(spark, made_up):
    reports = [
        (1, "aa", "bb"),
        (1, None, "cc / AA"),
        (2, "BB;aa", "cc,zz"),
        (3, "aa", "zz"),
        (4, "zz", "aa"),
    ]
    source = made_up(
        utility_surveys=[
            SALES | dict(zip(("utility_id", "home_region", "operating_regions"), row))
            for row in reports
        ],
        code_rules=[("region", name, name) for name in ("AA", "BB", "CC")],
    )
    mismatches_df = check_region_agreement(spark, source).drop("report_year")
    assert collect_sorted_rows(mismatches_df) == [
        (2, "UNK", "AA_BB", "CC"),
        (3, "UNK", "AA", "UNK"),
    ]


def test_utility_name_ties_break_lexicographically_and_conflicts_ignore_case_and_accents(
    spark, made_up
):
    utility_key = {"report_year": 2020, "utility_id": 1}
    source = made_up(
        plant_filings=[{**utility_key, "plant_id": 7, "utility_name": " Río Power"}],
        generator_filings=[{**utility_key, "row_id": 0, "utility_name": "rio  power"}]
        * 2,
        utility_surveys=[
            {**SALES, "utility_id": 88888, "utility_name": name, "state": "xa"}
            for name in "ba"
        ],
        generator_links=[
            {
                "sheet": "owner",
                "report_year": 2011,
                "owner_id": owner_id,
                "owner_name": ".",
            }
            for owner_id in (1, 2)
        ],
    )
    utilities = collect_sorted_rows(harvest_utilities(spark, source))
    assert utilities == [
        (1, "Río Power", 2, 0.5, 2011, 2020),
        (2, None, 0, None, 2011, 2011),
    ]
    assert collect_sorted_rows(utility_profile(spark, source).drop("report_year")) == [
        (1, False, False, True, True, False, 1, 0, "rio power", False),
        (88888, True, False, False, False, False, 0, 1, "a|b", True),
    ]


def test_equipment_flags_fill_empty_control_slots_by_position(spark, made_up):
    boiler = {
        "sheet": "boiler",
        "plant_id": 1,
        "report_year": 2020,
        "has_scrubber": " y",
        "has_sorbent": "Y",
    }
    links = [
        {**boiler, "boiler_id": "01", "control_1": "outdated"},
        {**boiler, "boiler_id": "1", "control_1": "Sorbent", "has_baghouse": "N"},
        {**boiler, "boiler_id": "2", "control_2": "Low  NOx", "has_baghouse": "Y"},
        {**boiler, "boiler_id": "."},
    ]
    controls_df = load_boiler_controls(spark, made_up(generator_links=links)).drop(
        "plant_id", "report_year"
    )
    assert collect_sorted_rows(controls_df) == [
        ("1", "sorbent", "sorbent", None),
        ("2", "baghouse", "low nox", "sorbent"),
    ]


def test_row_label_uses_most_frequent_text_and_is_reported_on_change(spark, made_up):
    texts_by_year = {
        2010: ["Land ", "Plant"],
        2011: ["Land"],
        2012: ["."],
        2014: ["land", "land", "Land"],
    }
    rows = [
        {"schedule": "income", "row_no": 1, "report_year": year, "row_text": text}
        for year, texts in texts_by_year.items()
        for text in texts
    ]
    changes_df = detect_row_label_changes(spark, made_up(schedule_rows=rows)).drop(
        "schedule", "row_no"
    )
    assert collect_sorted_rows(changes_df) == [
        (2010, "Land", None),
        (2014, "land", "Land"),
    ]


def test_empty_rows_are_headers_only_directly_above_plant_rows(spark, made_up):
    page = [
        ("Hydro", None, "header"),
        ("Mill", "1", "plant"),
        ("Gas #2", None, "plant"),
        ("Total hydro", "1", "total"),
        ("See page 4", None, "note"),
        ("Wind", None, "header"),
        ("Ridge", "2", "plant"),
        ("Other", None, "note"),
    ]
    filing = {
        "schedule": "small",
        "filer_id": 1,
        "report_year": 2015,
        "report_period": 12,
        "supplement": 0,
    }
    rows = [
        {**filing, "row_no": row_no, "row_text": text, "capacity_mw": capacity}
        for row_no, (text, capacity, _) in enumerate(page)
    ]
    labelled_df = label_small_plant_rows(
        spark, made_up(schedule_rows=rows, code_rules=[])
    )
    assert collect_sorted_rows(labelled_df.select("page_position", "row_type")) == list(
        enumerate((row[2] for row in page), 1)
    )


def test_unit_costs_require_positive_output_and_capacity_factor_uses_8760_hours(
    spark, made_up
):
    def make_plant(record_id: str, capacity: float, mwh: float, **costs: float) -> dict:
        return {
            "record_id": record_id,
            "filer_id": 1,
            "report_year": 2020,
            "capacity_mw": capacity,
            "net_mwh": mwh,
            **costs,
        }

    source = made_up(
        load_steam_plants=[
            make_plant("a", 1, 4380, opex_total=13140, opex_fuel=8760),
            make_plant("b", 0, -5, opex_total=10),
        ],
        load_small_plants=[make_plant("c", 1, 17520)],
        build_filer_dimension=[],
    )
    columns = (
        "record_id",
        "capacity_factor",
        "fuel_cost_per_mwh",
        "opex_nonfuel",
        "nonfuel_cost_per_mwh",
    )
    plants_df = filing_plant_view(spark, source).select(*columns)
    assert collect_sorted_rows(plants_df) == [
        ("a", 0.5, 2, 4380, 1),
        ("b", None, None, 10, None),
        ("c", 2, None, None, None),
    ]


def test_link_scores_decay_by_half_per_scale_beyond_offset(spark, frame):
    measures_ddl = "net_mwh double, capacity_mw double, fuel_mmbtu double, fuel_cost double, heat_rate double"
    filed_ddl = f"struct<name: string, fuel_type: string, year_built: int, capacity_factor double, {measures_ddl}>"
    filed_values = {
        "name": "marhta",
        "fuel_type": "gas",
        "year_built": 1990,
        "net_mwh": 3000,
        "capacity_mw": 5000,
    }
    parts = [
        ("p", 2020, True, "operating"),
        ("twin", 2020, False, "operating"),
        ("gone", 2020, True, "retired"),
    ]
    tables = {
        "linkable_records": frame(
            f"record_id string, plant_id long, report_year int, filed {filed_ddl}",
            [
                (
                    "full",
                    1,
                    2020,
                    filed_values | {"fuel_mmbtu": 501, "fuel_cost": 22_500},
                ),
                ("bare", 1, 2020, {"name": "zzz"}),
            ],
        ),
        "part_catalogue": frame(
            "part_id string, report_year int, is_canonical boolean, operating_status string",
            [*parts, ("later", 2021, True, "operating")],
        ).selectExpr(
            *("*", "1L AS plant_id", "'plant' AS part_level", "'all' AS part_key"),
            *("1993 AS construction_year", "'gas' AS fuel_type"),
        ),
        "part_totals": frame(
            f"part_id string, {measures_ddl}",
            [
                (part_id, 1000, 10, 500, 10_000)
                for part_id in ("p", "twin", "gone", "later")
            ],
        ),
        "harvest_plants": frame("plant_id long, plant_name string", [(1, "MARTHA")]),
    }
    assert collect_sorted_rows(
        compare_link_candidates(spark, Source(tables=tables))
    ) == [
        ("bare", "p", 0, 0, 0, 0, 0.5, 0.5, 0),
        (
            "full",
            "p",
            pytest.approx(0.9611, abs=1e-4),
            1 / 4,
            1e-12,
            1 / 8,
            1,
            1 / 2,
            1,
        ),
    ]
