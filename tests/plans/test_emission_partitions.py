"""Tests for the emissions partition catalog and backfill, using synthetic readings and archives."""

import re
from datetime import datetime

import pytest

from tests.comparing import collect_sorted_rows
from tests.plans.test_emissions import make_reading
from tests.zipping import build_zip_archive
from wattledger import Source, Warehouse
from wattledger.plans.emissions import partitions
from wattledger.plans.emissions.analysis import emissions_rollup
from wattledger.plans.emissions.backfill import backfill_hourly_emissions
from wattledger.plans.emissions.hourly import (
    catalog_emission_partitions,
    chosen_readings,
    load_hourly_emissions,
    read_emission_archives,
)

HOURLY_TABLE = load_hourly_emissions.table.name
REGISTRY = {
    "assign_plant_timezones": [
        {"plant_id": plant_id, "utc_offset": -6} for plant_id in (1, 2)
    ],
    "generator_links": [
        {"sheet": "crosswalk", "monitor_plant_id": 8, "stack_id": "1", "plant_id": 1}
    ],
}
READINGS = [
    make_reading("XA", "12-31-2020", 1, op_hour=23),
    make_reading("XA", "01-01-2020", 2, monitor_plant_id=8),
    make_reading(None, "01-01-2021", None),
    make_reading("XA", "01-01-2021", 4, monitor_plant_id=2),
    make_reading(None, "01-01-2020", 5, monitor_plant_id=2),
]


def get_input_partitions(df) -> set[str]:
    return {
        "/".join(match)
        for file in df.inputFiles()
        for match in re.findall(r"report_year=(\d+)/state=(\w+)", file)
    }


def sheet(*lines: str) -> bytes:
    return "\n".join(
        ["STATE,PLANT_CODE,UNITID,OP_DATE,OP_HOUR,GLOAD (MW)", *lines]
    ).encode()


def archives(*payloads: bytes) -> list[dict]:
    return [
        {"file_id": file_id, "kind": "archive", "payload": payload}
        for file_id, payload in enumerate(payloads, 1)
    ]


def test_plant_filter_prunes_partitions(spark, made_up, warehouse):
    source = made_up(stack_hours=READINGS, **REGISTRY)
    assert collect_sorted_rows(
        catalog_emission_partitions(spark, source, warehouse=warehouse).filter(
            "plant_id = 1"
        )
    ) == [
        (1, 2020, "XA", 2, 2, datetime(2020, 1, 1, 6), datetime(2021, 1, 1, 5)),
        (1, 2021, "UNK", 1, 1, datetime(2021, 1, 1, 6), datetime(2021, 1, 1, 6)),
    ]
    readings = chosen_readings(
        spark, source, warehouse, plants=[1], columns=["gross_load_mw"]
    )
    assert collect_sorted_rows(readings) == [(None,), (1,), (2,)]
    assert get_input_partitions(readings) == {"2020/XA", "2021/UNK"}
    assert get_input_partitions(
        emissions_rollup.compute(spark, source, warehouse=warehouse, plants=[2])
    ) == {"2020/UNK", "2021/XA"}
    assert get_input_partitions(
        chosen_readings(spark, source, warehouse, years=[2021], plants=[1, 77])
    ) == {"2021/UNK"}
    assert chosen_readings(spark, source, warehouse, plants=[77]).inputFiles() == []


def test_catalog_updates_incrementally_after_reload(
    spark, made_up, warehouse, monkeypatch
):
    def reload_with_state(state: str) -> None:
        updated_source = made_up(
            stack_hours=[make_reading(state, "01-01-2021", 4, monitor_plant_id=2)],
            **REGISTRY,
        )
        load_hourly_emissions(
            spark,
            updated_source,
            warehouse=warehouse,
            years=[2021],
            states=["XA", "XB"],
            consolidate=False,
        )

    def collect_catalog_keys(catalog) -> list[str]:
        return [" ".join(map(str, row[:3])) for row in collect_sorted_rows(catalog)]

    source = made_up(stack_hours=READINGS, **REGISTRY)
    scanned_partitions = []
    original_read = partitions.read_partitions
    initial_keys = collect_catalog_keys(
        catalog_emission_partitions(spark, source, warehouse=warehouse)
    )
    monkeypatch.setattr(
        partitions,
        "read_partitions",
        lambda store, keys: scanned_partitions.extend(keys)
        or original_read(store, keys),
    )
    reload_with_state("XB")
    assert collect_catalog_keys(warehouse.read("catalog_emission_partitions")) == [
        *initial_keys[:3],
        "2 2021 XB",
    ]
    assert scanned_partitions == [(2021, "XB")]

    # Simulate a load that is interrupted before it updates the catalog.
    monkeypatch.setattr(
        "wattledger.plans.emissions.hourly.update_catalog", lambda _: None
    )
    reload_with_state("XA")
    assert (
        collect_catalog_keys(
            catalog_emission_partitions(spark, source, warehouse=warehouse)
        )
        == initial_keys
    )


@pytest.mark.parametrize(
    "choice", [{"years": [1821]}, {"states": ["XA", "QQ"]}, {"columns": ["colour"]}]
)
def test_unknown_year_state_or_column_raises_before_loading(
    spark, small, warehouse, choice
):
    with pytest.raises(
        ValueError, match=r"no (years \[1821|states \['QQ'|columns \['colour')\]"
    ):
        chosen_readings(spark, small, warehouse, **choice)
    if "columns" not in choice:
        with pytest.raises(ValueError, match="1821|QQ"):
            backfill_hourly_emissions(spark, small, warehouse=warehouse, **choice)
    assert not warehouse.has(HOURLY_TABLE)


@pytest.fixture(scope="module")
def archived(made_up):
    first_entries = {
        "a.csv": sheet(
            "XA,1,1,06-01-2019,0,10", "XA,1,1,06-01-2019,1,11", "XA,1,1,06-01-2019,24,0"
        )
    }
    second_entries = {
        "z.zip": build_zip_archive(
            {"z.csv": sheet("XA,1,1,06-01-2019,2,20", "XA,1,1,06-01-2019,2,21")}
        ),
        "a.csv": sheet(
            *(
                "XA,1,01,06-01-2019,2,22",
                "xb,1,1,06-01-2019,1,23000",
                "XA,9,1,06-01-2019,0,0",
            ),
            *(
                "XB,1,1,12-31-2020,23,99",
                "XA,8,1,06-01-2020,0,24",
                "XA,8,1,06-01-2020,0,25",
            ),
        ),
    }
    return made_up(
        stack_hours=READINGS,
        source_files=archives(
            build_zip_archive(first_entries), build_zip_archive(second_entries), b"junk"
        ),
        **REGISTRY,
    )


def test_backfill_inserts_latest_records_and_preserves_existing_readings(
    spark, archived, warehouse
):
    initial_rows = collect_sorted_rows(
        load_hourly_emissions(spark, archived, warehouse=warehouse)
    )
    partition_paths = set(warehouse.locations(HOURLY_TABLE))
    backfilled = backfill_hourly_emissions(spark, archived, warehouse=warehouse)
    assert collect_sorted_rows(
        backfilled.filter("gross_load_mw > 5").select(
            "gross_load_mw", "plant_id", "state", "utc_time"
        )
    ) == [
        (10, 1, "XA", datetime(2019, 6, 1, 6)),
        (22, 1, "XA", datetime(2019, 6, 1, 8)),
        (23, 1, "XB", datetime(2019, 6, 1, 7)),
        (25, 1, "XA", datetime(2020, 6, 1, 6)),
    ]
    assert (
        collect_sorted_rows(
            warehouse.read(HOURLY_TABLE).filter(
                "NOT gross_load_mw > 5 OR gross_load_mw IS NULL"
            )
        )
        == initial_rows
    )
    assert [
        path[-13:] for path in partition_paths - set(warehouse.locations(HOURLY_TABLE))
    ] == ["2020/state=XA"]
    assert collect_sorted_rows(
        warehouse.read("quarantined_archive_readings").select("reason")
    ) == [("bad_hour",), ("no_offset",)]
    assert collect_sorted_rows(
        warehouse.read("quarantined_archives").select("file_id")
    ) == [(3,)]
    assert collect_sorted_rows(
        warehouse.read("consolidated_hourly_emissions")
    ) == collect_sorted_rows(warehouse.read(HOURLY_TABLE))

    partition_paths = warehouse.locations(HOURLY_TABLE)
    assert collect_sorted_rows(
        backfill_hourly_emissions(spark, archived, warehouse=warehouse)
    ) == collect_sorted_rows(backfilled)
    assert warehouse.locations(HOURLY_TABLE) == partition_paths


def test_backfill_runs_per_state_and_resumes_after_interruption(
    spark, archived, warehouse, monkeypatch
):
    def backfill_and_collect_loads(**filters) -> list[float]:
        backfilled = backfill_hourly_emissions(
            spark, archived, warehouse=warehouse, **filters
        )
        return [
            load_mw
            for (load_mw,) in collect_sorted_rows(
                backfilled.filter("gross_load_mw > 5").select("gross_load_mw")
            )
        ]

    def replace_or_interrupt(store: Warehouse, table, rows, **options):
        if options.get("partitions") == {"report_year": [2020], "state": ["XA"]}:
            raise InterruptedError
        return original_replace(store, table, rows, **options)

    assert backfill_and_collect_loads(years=[2019], states=["XB"]) == [23]
    original_replace = Warehouse.replace
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "replace", replace_or_interrupt)
        backfill_and_collect_loads()
    assert backfill_and_collect_loads() == [10, 22, 23, 25]


def test_backfill_matches_full_load_of_same_records(spark, medium):
    archived_readings = read_emission_archives(spark, medium).selectExpr(
        "file_id * 1000000 + line_no - 1000000000000 AS row_id",
        "date_format(op_date, 'MM-dd-yyyy') AS op_date",
        *(
            "state",
            "monitor_plant_id",
            "stack_id",
            "op_hour",
            "gross_load_mw",
            "heat_mmbtu",
            "co2_tons",
        ),
    )
    all_readings = medium.read(spark, "stack_hours").unionByName(
        archived_readings, allowMissingColumns=True
    )
    backfilled = backfill_hourly_emissions(spark, medium)
    expected = chosen_readings(
        spark, Source(medium.folder, tables={"stack_hours": all_readings}), None
    )
    assert (
        collect_sorted_rows(backfilled)
        == collect_sorted_rows(expected.select(*backfilled.columns))
        and backfilled.filter("report_year = 2019").count() > 0
    )
