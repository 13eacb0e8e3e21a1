import pytest

from tests.comparing import collect_sorted_rows
from wattledger import Source
from wattledger.operators import gathering
from wattledger.plans.parts.ownership import PART_MEASURES, plant_parts_list
from wattledger.sources.raw import build_columns_ddl

GENERATOR_KEY_SCHEMA = "plant_id bigint, generator_id string, report_year int"
GENERATOR_ATTRIBUTE_SCHEMA = """operating_status string, unit_id bigint, prime_mover string, technology string, energy_source_1 string,
    account string, operating_date date"""


@pytest.mark.parametrize("rows_per_task", [1, 100])
def test_parts_are_not_shuffled_when_plants_fit_in_one_task(
    spark, frame, shuffles, monkeypatch, rows_per_task
):
    monkeypatch.setattr(gathering, "ROWS_PER_TASK", rows_per_task)
    first_key = (1, "1", 2020)
    second_key = (1, "2", 2020)
    measures_ddl = build_columns_ddl("double", PART_MEASURES)
    owners = [(*first_key, 5, 1), (*second_key, 5, 0.5), (*second_key, 6, 0.5)]
    tables = {
        "classified_generators": frame(
            f"{GENERATOR_KEY_SCHEMA}, {GENERATOR_ATTRIBUTE_SCHEMA}",
            [(*first_key, "operating"), (*second_key, "operating")],
        ),
        "generator_measures": frame(
            f"{GENERATOR_KEY_SCHEMA}, {measures_ddl}",
            [(*first_key, 60), (*second_key, 40)],
        ),
        "generator_owners": frame(
            f"{GENERATOR_KEY_SCHEMA}, owner_id bigint, fraction_owned double", owners
        ),
    }
    parts_df = plant_parts_list(spark, Source(tables=tables))
    assert (shuffles(parts_df, "part_id") == 0) == (rows_per_task == 100)
    plant_level_df = parts_df.filter("part_level = 'plant'").select(
        "owner_id", "ownership_type", "capacity_mw", "fraction_owned"
    )
    assert collect_sorted_rows(plant_level_df) == [
        (5, "owned", 80, 0.8),
        (5, "total", 100, 1),
        (6, "owned", 20, 0.2),
        (6, "total", 100, 1),
    ]
