"""Tests for pruning link candidates before the shuffle. All plants and labels are synthetic."""

import pytest

from tests.comparing import collect_sorted_rows
from wattledger import Source
from wattledger.operators.bloom import probably_among
from wattledger.plans.linkage.to_parts import candidate_scores, hand_labels
from wattledger.plans.parts.ownership import PART_MEASURES


@pytest.fixture
def one_filed_plant(spark, made_up) -> Source:
    record = {
        "record_id": "a",
        "filer_id": 1,
        "report_year": 2020,
        "mapped_plant_id": 7,
    }
    label = {
        "schedule": "steam",
        "report_period": 12,
        "label_level": "plant",
        "label_generator": "01",
    }
    source = made_up(
        load_steam_plants=[{**record, "plant_name": "alder mill"}],
        convert_legacy_archives=[record | label],
        harvest_plants=[{"plant_id": 7, "plant_name": "Alder Mill"}],
        steam_fuel_shares=[],
        source_files=[],
    )
    parts_df = spark.range(5000).selectExpr(
        *(
            "string(id) AS part_id",
            "id AS plant_id",
            "2020 AS report_year",
            "'plant' AS part_level",
        ),
        *(
            "'all' AS part_key",
            "'operating' AS operating_status",
            "'1' AS generator_id",
            "'gas' AS fuel_type",
        ),
        *(
            "true AS is_canonical",
            "part_id AS canonical_part_id",
            "1990 AS construction_year",
        ),
    )
    totals_df = parts_df.selectExpr(
        "part_id", *(f"1D AS {measure}" for measure in PART_MEASURES)
    )
    source.tables |= {
        "plant_part_members": parts_df,
        "part_catalogue": parts_df,
        "part_totals": totals_df,
    }
    return source


def test_label_resolution_shuffles_only_labelled_parts(
    spark, one_filed_plant, shuffled_rows
):
    labels_df = hand_labels(spark, one_filed_plant)
    assert shuffled_rows(labels_df) < 500 and collect_sorted_rows(labels_df) == [
        ("a", "7", False)
    ]


def test_candidate_join_shuffles_only_parts_of_filed_plants(
    spark, one_filed_plant, shuffled_rows
):
    scores_df = candidate_scores(spark, one_filed_plant).select(
        "record_id", "part_id", "name_score"
    )
    assert shuffled_rows(scores_df) < 500 and collect_sorted_rows(scores_df) == [
        ("a", "7", 1.0)
    ]


def test_bloom_filter_supports_composite_keys_with_mixed_integer_widths(spark):
    df = spark.range(10_000).selectExpr("id DIV 100 AS a", "id % 100 AS b")
    filtered_df = probably_among(
        df, spark.range(100).selectExpr("int(id) AS a", "smallint(id) AS b"), "a", "b"
    )
    assert filtered_df.filter("a = b").count() == 100 and filtered_df.count() < 200
