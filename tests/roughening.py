"""Write deliberately corrupted copies of the sample tables. All corruption is synthetic and only used in tests.

The copies preserve only the source data guarantees: some columns are never null, and a row ID
identifies a row's content. Anything else may be missing, padded, duplicated or skewed towards one key.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wattledger.sources.raw import RAW_SCHEMAS

NON_NULLABLE_COLUMNS = {
    "stack_hours": {"received_at"},
    "demand_days": {"report_year"},
    "plant_filings": {"report_year"},
    "generator_filings": {"published_at", "report_year", "sheet", "source_file"},
    "generator_links": {"sheet"},
    "monthly_sheets": {"report_year", "sheet"},
    "fuel_receipts": {"report_year"},
    "utility_surveys": {"report_year", "sheet"},
    "schedule_rows": {"report_year", "schedule"},
    "source_files": {"kind", "path", "published_at"},
    "program_sheets": {"report_year", "sheet"},
    "detail_rows": {"report_year", "schedule"},
    "detail_filings": {"path", "published_at"},
    "county_shapes": {"county_name", "state"},
}
REDELIVERED_TABLES = {
    "stack_hours",
    "demand_days",
    "generator_filings",
    "generator_links",
    "monthly_sheets",
}
RARELY_CORRUPTED_COLUMNS = {
    ("demand_days", column) for column in ("respondent_id", "report_year", "plan_date")
}
SKEWED_COLUMNS = ("plant_id", "monitor_plant_id", "utility_id", "filer_id")


def _corrupt_value(value, rng: random.Random):
    if isinstance(value, float):
        return rng.choice([None, float("nan"), float("inf"), 0.0, -value])
    if isinstance(value, str) and len(value) < 200:
        return rng.choice(
            [None, "", ".", " nan", f"\t{value} \n", value.lower(), f"0{value}"]
        )
    return None


def _corrupt_table(
    table_name: str, table: pa.Table, rng: random.Random, rate: float
) -> pa.Table:
    rows, id_column = table.to_pylist(), table.column_names[0]
    if id_column in ("row_id", "file_id"):
        rows = list({row[id_column]: row for row in rows}.values())
        max_id = max(row[id_column] for row in rows)
        duplicates = rng.sample(rows, len(rows) // 8)
        rows += [
            {**row, id_column: max_id + offset}
            for offset, row in enumerate(duplicates, start=1)
        ]
    for column in table.column_names[2 if table_name.endswith("_rules") else 1 :]:
        values = [row[column] for row in rows]
        hot_key = (
            min((value for value in values if value), default=None)
            if column in SKEWED_COLUMNS
            else None
        )
        for row in rows:
            # Corrupt these columns less often: one day in the wrong year makes a whole year of demand unusable.
            draw = rng.random() * (
                20 if (table_name, column) in RARELY_CORRUPTED_COLUMNS else 1
            )
            if draw < rate:
                row[column] = rng.choice(values)
            elif draw < 2 * rate and column not in NON_NULLABLE_COLUMNS.get(
                table_name, ()
            ):
                row[column] = _corrupt_value(row[column], rng)
            elif hot_key and row[column] and row[column] % 3 == 0:
                row[column] = hot_key
    if table_name in REDELIVERED_TABLES:
        rows += rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 3)
    rng.shuffle(rows)
    return pa.Table.from_pylist(rows, table.schema)


def write_dirty_copy(
    source_dir: Path, target_dir: Path, seed: int = 1, rate: float = 0.01
) -> None:
    for name in RAW_SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        pq.write_table(
            _corrupt_table(name, table, random.Random(f"{seed} {name}"), rate),
            target_dir / f"{name}.parquet",
        )


def write_empty_copy(source_dir: Path, target_dir: Path) -> None:
    for name in RAW_SCHEMAS:
        pq.write_table(
            pq.read_schema(source_dir / f"{name}.parquet").empty_table(),
            target_dir / f"{name}.parquet",
        )
