import os
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import raise_error

from tests.comparing import collect_sorted_rows
from wattledger import DataCheckError, TableSpec, Warehouse
from wattledger.scratch import materialize, scratch_scope
from wattledger.sources.folders import Folder

PLANTS = TableSpec("plants", "id int, name string", key=["id"])
HOURS = TableSpec(
    "hours",
    "id int, year int, state string",
    key=["id"],
    partition_by=["year", "state"],
)


def test_replace_overwrites_table_even_when_reading_from_it(frame, warehouse):
    warehouse.replace(PLANTS, frame(PLANTS.columns, [(1, "a"), (2, "b")]))
    warehouse.replace(PLANTS, warehouse.read("plants").filter("id = 2"))
    assert collect_sorted_rows(warehouse.read("plants")) == [(2, "b")]
    assert len(warehouse.superseded("plants")) == 1 and warehouse.superseded(
        "plants"
    ) != warehouse.locations("plants")


@pytest.mark.parametrize(
    ("columns", "rows"),
    [
        ("id int, name string", [(1, "x"), (1, "y")]),
        ("id int, name string", [(None, "x")]),
        ("id bigint, name string", [(1, "x")]),
        ("id int", [(1,)]),
        ("id int, name string, extra int", [(1, "x", 1)]),
    ],
    ids=["repeated key", "null key", "wrong type", "missing column", "extra column"],
)
def test_failed_validation_preserves_previous_version(frame, warehouse, columns, rows):
    warehouse.replace(PLANTS, frame(PLANTS.columns, [(1, "a")]))
    with pytest.raises(DataCheckError):
        warehouse.replace(PLANTS, frame(columns, rows))
    assert collect_sorted_rows(warehouse.read("plants")) == [(1, "a")]


def test_failed_write_preserves_previous_version(frame, warehouse):
    stored_df = warehouse.replace(PLANTS, frame(PLANTS.columns, [(1, "a")]))
    with pytest.raises(Exception, match="lost"):
        warehouse.replace(
            PLANTS, stored_df.withColumn("name", raise_error("lost").cast("string"))
        )
    assert collect_sorted_rows(warehouse.read("plants")) == [(1, "a")]


def test_overwrites_only_selected_partitions_including_those_without_new_rows(
    frame, warehouse
):
    unchanged_rows = [(1, 2020, "007"), (2, 2021, "A/B =%")]
    warehouse.replace(
        HOURS,
        frame(HOURS.columns, [*unchanged_rows, (3, 2021, "007"), (4, 2021, "XB")]),
    )
    partition_filter = {"year": [2021], "state": ["007", "XB"]}
    warehouse.replace(
        HOURS,
        frame(HOURS.columns, [(5, 2021, "007"), (6, 2020, "007")]),
        partitions=partition_filter,
    )
    assert collect_sorted_rows(warehouse.read("hours")) == [
        *unchanged_rows,
        (5, 2021, "007"),
    ]
    partition_df = warehouse.read("hours", {"state": ["A/B =%"]})
    assert (
        collect_sorted_rows(partition_df) == unchanged_rows[1:]
        and len(partition_df.inputFiles()) == 1
    )
    assert warehouse.read("hours", {"year": []}).count() == 0


def test_csv_exports_round_trip(spark, frame, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "with space")
    rows = [(1, ' say "a, b"\nc'), (2, None)]
    warehouse.export_csv("names", frame(PLANTS.columns, [(9, "old")]))
    warehouse.export_csv("names", frame(PLANTS.columns, rows))
    assert collect_sorted_rows(warehouse.read("names")) == rows


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3), "numbers")
    with scratch_scope():
        file = Path(urlparse(materialize(outer_df, "numbers").inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists() and outer_df.count() == 3


def test_covers_tracks_loaded_partitions_including_empty_ones(frame, warehouse):
    assert not warehouse.covers("hours", {})
    warehouse.replace(
        HOURS,
        frame(HOURS.columns, [(1, 2020, "XA")]),
        partitions={"year": [2020], "state": None},
    )
    warehouse.replace(
        HOURS, frame(HOURS.columns), partitions={"year": [2021], "state": ["XA"]}
    )
    filters = [
        {"year": [2020, 2021], "state": ["XA"]},
        {"year": [2020]},
        {"year": [2021]},
        {"state": ["XA"]},
        {},
    ]
    assert [
        warehouse.covers("hours", partition_filter) for partition_filter in filters
    ] == [True, True, False, False, False]


def test_expire_removes_only_superseded_versions_written_by_current_run(
    spark, frame, warehouse
):
    Warehouse(spark, warehouse.root).replace(
        PLANTS, frame(PLANTS.columns, [(1, "from an earlier run")])
    )
    previous_run_paths = warehouse.locations("plants")
    for name in ("replaced", "current"):
        warehouse.replace(PLANTS, frame(PLANTS.columns, [(1, name)]))
    warehouse.expire("plants")
    assert warehouse.superseded("plants") == previous_run_paths and collect_sorted_rows(
        warehouse.read("plants")
    ) == [(1, "current")]


def test_rewriting_nested_file_with_same_size_changes_fingerprint(spark, tmp_path):
    (file := tmp_path / "year=2020" / "part").parent.mkdir()
    file.write_text("old")
    os.utime(file, (0, 0))
    original_fingerprint = Folder(spark, str(tmp_path)).fingerprint()
    assert Folder(spark, str(tmp_path)).fingerprint() == original_fingerprint
    file.write_text("new")
    assert Folder(spark, str(tmp_path)).fingerprint() != original_fingerprint
