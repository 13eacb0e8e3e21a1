"""Scaling tests for linking plants across years. All plant names are synthetic."""

import pytest

from tests.comparing import collect_sorted_rows
from tests.operators.test_similarity import yearly_records
from tests.scaling.test_pair_scoring import assert_matches_reference
from wattledger.operators.similarity import SimilaritySearch
from wattledger.plans.linkage import across_years


def test_yearly_name_variants_do_not_trigger_per_period_search(frame, monkeypatch):
    monkeypatch.setattr(
        SimilaritySearch, "_searched", lambda *_: pytest.fail("searched by period")
    )
    records = yearly_records(40)
    name_variants = [
        (len(records) + year, year, f"quixby junction {year}", "steam", 1, 0.5, 1.0)
        for year in range(8)
    ]
    assert_matches_reference(frame, records + name_variants)


def test_connected_components_receives_at_most_one_edge_per_record(
    spark, made_up, monkeypatch
):
    edge_dfs = []
    find_components = across_years.connected_components
    monkeypatch.setattr(
        across_years,
        "connected_components",
        lambda df, *args: edge_dfs.append(df) or find_components(df, *args),
    )
    years = range(2010, 2020)
    records = [(plant, year) for plant in "ab" for year in years]
    matches = [
        (f"{plant}{year}", match_year, f"{plant}{match_year}", 1.0)
        for plant, year in records
        for match_year in years
        if match_year != year
    ]
    source = made_up(
        load_steam_plants=[
            {"record_id": f"{plant}{year}", "report_year": year}
            for plant, year in records
        ],
        similar_steam_records=matches,
    )
    linked_df = across_years.link_plants_across_years(spark, source).select(
        "record_id", "plant_key"
    )
    assert collect_sorted_rows(linked_df) == [
        (f"{plant}{year}", f"{plant}2010") for plant, year in records
    ]
    assert edge_dfs[0].count() <= len(records)
