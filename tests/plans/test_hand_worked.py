"""Edge-case tests (ties, nulls, boundaries) for individual jobs, using synthetic rows and hand-computed results."""

from datetime import date

import pytest

from tests.comparing import collect_sorted_rows
from wattledger import DataCheckError
from wattledger.operators.periods import Period
from wattledger.plans.demand import screening
from wattledger.plans.economics.costs import generator_cost_calendar
from wattledger.plans.economics.performance import capacity_factors
from wattledger.plans.filings.small_plants import load_small_plants
from wattledger.plans.operations.prices import fill_fuel_prices
from wattledger.plans.quality.cases import DriftCheck, PercentileLimit, Sample
from wattledger.plans.quality.plausibility import (
    validate_against_history,
    validate_filed_plants,
    validate_plant_operations,
)
from wattledger.plans.quality.structure import check_reporting_frequency
from wattledger.plans.registry.entities import harvest_boilers
from wattledger.plans.registry.fleet import shared_generators
from wattledger.plans.registry.plants import fill_authority_codes


def generator(generator_id: str, **fields) -> dict:
    return {"plant_id": 1, "generator_id": generator_id, **fields}


def test_boilers_are_extracted_from_all_sources(spark, made_up):
    fuel_row = {
        "sheet": "boiler",
        "plant_id": 1,
        "boiler_id": "007",
        "energy_source": "unheard of",
        "prime_mover": "st",
    }
    source = made_up(
        monthly_sheets=[
            {**fuel_row, "report_year": 2019},
            {**fuel_row, "report_year": 2020, "plant_id": None},
        ],
        generator_links=[
            {"sheet": "crosswalk", "plant_id": 1, "boiler_id": " B2"},
            {"sheet": "boiler", "plant_id": 1, "boiler_id": "7", "report_year": 2012},
            {"sheet": "boiler", "plant_id": 1, "boiler_id": ".", "report_year": 2012},
        ],
    )
    assert collect_sorted_rows(harvest_boilers(spark, source)) == [
        (1, "7", "ST", 2012, 2019),
        (1, "B2", None, None, None),
    ]


def test_year_without_monthly_data_fails_only_within_covered_years(spark, made_up):
    months = [(2018, month) for month in range(1, 13)] + [(2020, 5)]
    source = made_up(
        generator_filings=[{"report_year": year} for year in (2015, 2018, 2019, 2020)],
        fuel_receipts=[
            {"plant_id": 1, "report_year": y, "report_month": m, "fuel_units": 1.0}
            for y, m in months
        ],
    )
    findings = (
        check_reporting_frequency(spark, source)
        .filter("table_name = 'load_fuel_receipts'")
        .drop("table_name")
    )
    assert collect_sorted_rows(findings) == [
        (2015, 0, "not_covered", None),
        (2018, 12, "complete", True),
        (2019, 0, "missing", False),
        (2020, 1, "incomplete", False),
    ]
    with pytest.raises(DataCheckError, match="2019"):
        check_reporting_frequency(spark, source, covered_years=[2019], strict=True)


def test_annual_capacity_factor_counts_only_hours_in_date_range(spark, made_up):
    days_in_month = {6: 30, 7: 31, 8: 31, 9: 30}
    source = made_up(
        load_generators=[generator("A", report_year=2019, capacity_mw=10.0)],
        load_generator_output=[
            generator("A", report_date=date(2019, month, 1), net_mwh=120.0 * days)
            for month, days in days_in_month.items()
        ],
    )
    factors = capacity_factors(
        spark, source, period=Period("annual", "2019-06-02", "2019-08-01")
    )
    assert collect_sorted_rows(factors) == [
        (1, "A", date(2019, 1, 1), 120 * 62, 10, 0.5)
    ]


def test_cost_calendar_forward_fills_gaps_per_generator(spark, made_up):
    source = made_up(
        load_generators=[
            generator("A", report_year=2018, capacity_mw=1.0),
            generator("A", report_year=2020, capacity_mw=2.0),
            generator("B", report_year=2018, capacity_mw=3.0),
        ],
        generator_marginal_cost=[
            generator("A", report_date=date(2018, 9, 1), net_mwh=5.0),
            generator("A", report_date=date(2018, 12, 1)),
            generator("A", report_date=date(2019, 6, 1), net_mwh=99.0),
        ],
    )
    calendar = generator_cost_calendar(spark, source)
    assert collect_sorted_rows(
        calendar.groupBy(
            "generator_id", "source_date", "has_cost_row", "capacity_mw", "net_mwh"
        ).count()
    ) == [
        ("A", date(2018, 9, 1), True, 1, 5, 3),
        ("A", date(2018, 12, 1), True, 1, None, 13),
        ("A", date(2020, 1, 1), False, 2, None, 12),
        ("B", date(2018, 1, 1), False, 3, None, 12),
    ]


def test_shared_generators_must_appear_in_all_four_sources(spark, made_up):
    source = made_up(
        load_generators=[
            generator(generator_id, report_year=2020, capacity_mw=5.0)
            for generator_id in "ABCD"
        ],
        load_generator_output=[
            generator(
                generator_id,
                report_date=date(2020, month, 1),
                net_mwh=None if generator_id == "B" else 0.0,
            )
            for generator_id in "ABCDE"
            for month in (1, 2)
        ],
        infer_units=[
            generator(generator_id, report_year=2019 if generator_id == "C" else 2020)
            for generator_id in "AABCDE"
        ],
        build_stack_crosswalk=[
            generator(generator_id, is_ambiguous=True) for generator_id in "AABCdE"
        ],
    )
    assert collect_sorted_rows(shared_generators(spark, source)) == [
        (1, "A", 2020, None, 5)
    ]


def test_heat_content_in_wrong_unit_fails_bounds_check(spark, made_up):
    def make_source(heat_content: float):
        row = {
            "report_date": date(2020, 1, 1),
            "energy_source": "NG",
            "fuel_type": "gas",
            "mmbtu_per_unit": heat_content,
        }
        return made_up(
            load_fuel_totals=[{**row, "fuel_units": units} for units in (5.0, 0.0)],
            monthly_sheets=[],
            generator_filings=[],
        )

    findings = validate_plant_operations(spark, make_source(1.075), strict=True)
    assert collect_sorted_rows(
        findings.groupBy("observations", "quantile_value", "passed").count()
    ) == [(0, None, None, 36), (1, 1.075, True, 3)]
    with pytest.raises(DataCheckError, match="totals.mmbtu_per_unit.gas"):
        validate_plant_operations(spark, make_source(1075.0), strict=True)


def test_capacity_reported_in_kilowatts_fails_custom_percentile_limit(spark, made_up):
    source = made_up(
        load_steam_plants=[
            {"report_year": 2020, "capacity_mw": capacity}
            for capacity in (100.0, 300_000.0)
        ]
    )
    cases = [
        PercentileLimit(Sample("filings", "capacity_mw"), percentile, high=2000)
        for percentile in (25, 50)
    ]
    findings = validate_filed_plants(spark, source, cases=cases).drop(
        "measure", "subset"
    )
    assert collect_sorted_rows(findings) == [
        (25, 2, 100, True),
        (50, 2, 150_050, False),
    ]


def test_aggregate_containing_outlier_fails_drift_check(spark, made_up):
    row = {"plant_id": 1, "energy_source": "NG", "fuel_type": "gas", "fuel_units": 1.0}
    source = made_up(
        load_fuel_totals=[
            {
                **row,
                "report_date": date(2020, m, 1),
                "mmbtu_per_unit": 1.0 + 48 * (m == 4),
            }
            for m in range(1, 5)
        ],
        load_generators=[
            generator("A", report_year=year, capacity_mw=capacity)
            for year, capacity in ((2019, 10.0), (2020, 30.0))
        ],
        load_boiler_fuel=[],
    )
    findings = validate_against_history(
        spark,
        source,
        cases=[DriftCheck(Sample("generators", "capacity_mw"))],
        resampled="annual",
    )
    medians = findings.filter("percentile = 50").dropna().drop("measure", "percentile")
    assert collect_sorted_rows(medians) == [
        ("generators", "all", 10, 30, 20, True),
        ("totals", "gas", 1, 1, 13, False),
    ]


def test_small_plants_are_enriched_with_header_notes_and_licence(spark, made_up):
    page = [
        ("First Mill 1985", {"capacity_mw": "1", "fuel_kind": "n/a"}),
        ("HYDRO:", {}),
        ("Upper Falls (a) (b)", {"net_kwh": "2000"}),
        ("Standby No. 2001", {"capacity_mw": "0", "fuel_kind": "Diesel"}),
        ("Total hydro", {"capacity_mw": "9"}),
        ("(a) see page 410", {}),
        ("(a) licensed as 2345", {}),
        ("(b) project 777", {}),
    ]
    key = {
        "schedule": "small",
        "filer_id": 1,
        "report_year": 2015,
        "report_period": 12,
        "supplement": 0,
    }
    rows = [
        {**key, "row_no": row_no, "row_text": text, **cells}
        for row_no, (text, cells) in enumerate(page)
    ]
    rows.append(
        {
            **key,
            "filer_id": 2,
            "row_no": 9,
            "row_text": "Own Hydro (a)",
            "capacity_mw": "3",
        }
    )
    plants = load_small_plants(spark, made_up(schedule_rows=rows))
    assert collect_sorted_rows(
        plants.select(
            "plant_name", "header", "fuel_kind", "notes", "licence", "net_mwh"
        )
    ) == [
        ("first mill 1985", None, None, None, None, None),
        ("own hydro (a)", None, "hydro", None, None, None),
        ("standby no. 2001", "hydro:", "oil", None, "2001", None),
        (
            "upper falls (a) (b)",
            "hydro:",
            "hydro",
            "(a) see page 410, (a) licensed as 2345",
            "2345",
            2,
        ),
    ]


def test_missing_price_is_imputed_from_first_available_fallback(spark, made_up):
    # Before month 8, plant 1 has prices for six months and plant 2 for only five.
    prices = [
        (1, 1, 2.0),
        (1, 1, 4.0),
        (1, 1, None),
        (1, 2, None),
        *((1, m, 1.0) for m in (3, 4, 5, 6)),
        (1, 8, None),
    ]
    prices += [*((2, m, 1.0) for m in range(1, 6)), (2, 8, None)]
    receipt_fields = {"energy_source": "NG", "fuel_type": "gas"}
    series_fields = {
        "area": "XA",
        "sector": "all_electric_power",
        "frequency": "monthly",
        "fuel_type": "gas",
    }
    source = made_up(
        load_fuel_receipts=[
            {
                **receipt_fields,
                "plant_id": p,
                "report_date": date(2020, m, 1),
                "cost_per_mmbtu": c,
            }
            for p, m, c in prices
        ],
        load_bulk_fuel_series=[
            {**series_fields, "report_date": date(2020, 2, 1), "cost_per_mmbtu": cost}
            for cost in (6.0, 7.0)
        ],
        harvest_plants=[{"plant_id": 1, "state": "XA"}],
    )
    filled = fill_fuel_prices(spark, source).filter(
        "price_source IS DISTINCT FROM 'reported'"
    )
    assert collect_sorted_rows(
        filled.select("row_id", "cost_per_mmbtu", "price_source")
    ) == [
        (2, 3, "month"),
        (3, 7, "state"),
        (8, pytest.approx((1 * 3 + 3 * 7 + 5 + 7 + 9 + 11) / 36), "rolling"),
        (14, None, None),
    ]


def test_authority_codes_are_backfilled_only_when_supported_by_history(spark, made_up):
    histories = {1: "-ABAA", 2: "-AABB", 3: "-ABAAAAAABB", 4: "A-"}
    rows = [
        {
            "plant_id": plant_id,
            "report_year": year,
            "authority_code": None if code == "-" else code,
        }
        for plant_id, codes in histories.items()
        for year, code in enumerate(codes, 2010)
    ]
    code_name_pairs = [
        ("N", "North"),
        (None, "North"),
        (None, "north"),
        ("S", "Both"),
        ("T", "Both"),
        (None, "Both"),
    ]
    rows += [
        {
            "plant_id": plant_id,
            "report_year": 2010,
            "authority_code": code,
            "authority_name": name,
        }
        for plant_id, (code, name) in enumerate(code_name_pairs, 5)
    ]
    filled = fill_authority_codes(spark, made_up(plant_filings=rows)).filter(
        "fill_rule IS DISTINCT FROM 'reported'"
    )
    assert collect_sorted_rows(filled.drop("report_year")) == [
        (1, "A", "dominant"),
        (2, "A", "held"),
        (3, None, None),
        (4, None, None),
        (6, "N", "name"),
        (7, None, None),
        (10, None, None),
    ]


def test_coverage_measures_gaps_across_blocks_without_full_year_window(
    frame, monkeypatch
):
    monkeypatch.setattr(screening, "HOURS_PER_BLOCK", 4)
    valid_hours = {1, 3, 4, 13, 14, 5_000_000}
    rows = [
        (1, 2020, hour, 1.0 if hour in valid_hours else None)
        for hour in (*range(18), 5_000_000)
    ] + [(2, 2020, 0, None)]
    coverage = screening.compute_coverage(
        frame("respondent_id long, report_year int, hour long, clean_mwh double", rows)
    )
    assert collect_sorted_rows(
        coverage.select(
            "respondent_id",
            "span_hours",
            "good_hours",
            "gaps",
            "longest_gap",
            "is_usable",
        )
    ) == [
        (1, 5_000_000, 6, 3, 5_000_000 - 15, False),
        (2, 0, 0, 0, 0, False),
    ]
