"""Fuel deliveries and the coal mines that they come from."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, regexp_replace, struct, to_json, when, xxhash64

from wattledger.functions import evaluate_once
from wattledger.functions.dates import contract_month, month_start
from wattledger.functions.numbers import finite, number
from wattledger.functions.text import (
    code,
    pad_code,
    snake_case,
    tidy,
    strip_float_suffix,
)
from wattledger.functions.units import FRACTION, PERCENT
from wattledger.jobs import Source, job
from wattledger.operators.cleaning import (
    Bounds,
    ConvertUnits,
    DropInvalidRows,
    MapColumns,
    Step,
    NormalizeColumns,
    apply_transforms,
    null_missing,
)
from wattledger.operators.rules import decode, count_unmapped_values
from wattledger.schema import TableSpec

MINE_COLUMNS = ["mine_name", "mine_state", "mine_type", "mine_county", "mine_number"]
COAL_MINES = TableSpec(
    "coal_mines",
    "mine_id bigint, mine_name string, mine_state string, mine_type string, mine_county string, mine_number bigint",
    key=["mine_id"],
)
# Mercury content this high is implausible for coal and indicates a different unit.
MERCURY_OUTLIER_THRESHOLD_PPM = 7

RECEIPT_CLEANING_STEPS = (
    null_missing,
    MapColumns(["supplier_name", "mine_name", "vendor_name"], snake_case),
    MapColumns(["sulfur_pct", "ash_pct"], Bounds(0, 100)),
    ConvertUnits(["sulfur_pct", "ash_pct"], PERCENT, FRACTION),
    MapColumns(["cost_cents"], lambda cost: number(cost).isNull()),
    NormalizeColumns(rename={"cost_cents": "is_withheld"}),
    DropInvalidRows([None, 0], columns=["fuel_units", "mmbtu_per_unit"]),
)


def _build_receipt_tables(
    spark: SparkSession, source: Source, receipts: DataFrame
) -> dict:
    codes = {"energy_source": [code("energy_source")]}
    return {
        COAL_MINES: receipts.filter("mine_id IS NOT NULL")
        .select("mine_id", *MINE_COLUMNS)
        .distinct(),
        "unknown_receipt_codes": count_unmapped_values(
            source.read(spark, "fuel_receipts"), source.rules(spark), codes
        ),
    }


@job(
    """row_id bigint, plant_id bigint, report_date date, energy_source string, fuel_type string,
    contract_type string, contract_end date, supplier_name string, fuel_units double, mmbtu_per_unit double,
    sulfur_pct double, ash_pct double, mercury_ppm double, cost_per_mmbtu double, mine_id bigint,
    mine_name string, mine_state string, mine_type string, mine_county string, mine_number bigint""",
    key=["row_id"],
    also_stores=_build_receipt_tables,
)
def load_fuel_receipts(spark: SparkSession, source: Source) -> DataFrame:
    """Clean fuel deliveries and add the `mine_id` surrogate key.

    The key is a hash of the mine's attributes, so it requires no shuffle and is stable across reloads.
    """
    mercury = finite("mercury_ppm")
    receipts = (
        source.read(spark, "fuel_receipts")
        .filter("plant_id IS NOT NULL AND report_month BETWEEN 1 AND 12")
        .withColumns(
            {
                "report_date": month_start("report_year", "report_month"),
                "contract_end": contract_month("contract_expiry"),
                "supplier_name": tidy("supplier_name"),
                "cost_per_mmbtu": number("cost_cents") / 100,
                "mercury_ppm": when(mercury < MERCURY_OUTLIER_THRESHOLD_PPM, mercury),
                "mine_name": evaluate_once(
                    regexp_replace("mine_name", "[^A-Za-z0-9 -]", ""), tidy
                ),
                "mine_county": evaluate_once(
                    strip_float_suffix("mine_county"),
                    lambda county: pad_code(county, 3),
                ),
                **{
                    name: code(name)
                    for name in (
                        "contract_type",
                        "mine_state",
                        "mine_type",
                        "energy_source",
                    )
                },
                **{
                    name: finite(name)
                    for name in (
                        "fuel_units",
                        "mmbtu_per_unit",
                        "sulfur_pct",
                        "ash_pct",
                    )
                },
            }
        )
    )
    has_mine = expr("mine_name IS NOT NULL AND mine_state IS NOT NULL")
    keyed_df = receipts.withColumn(
        "mine_id", when(has_mine, xxhash64(to_json(struct(*MINE_COLUMNS))))
    )
    return decode(
        keyed_df,
        source.rules(spark),
        "energy_source",
        "energy_source",
        energy_source="clean_value",
        fuel_type="label",
    )


@job(
    """row_id bigint, supplier_name string, mine_name string, sulfur_fraction double, ash_fraction double,
    is_withheld boolean""",
    key=["row_id"],
)
def apply_column_transforms(
    spark: SparkSession, source: Source, *, extra_steps: Sequence[Step] = ()
) -> DataFrame:
    """Clean delivery names and fuel contents by applying `RECEIPT_CLEANING_STEPS`, then any `extra_steps`."""
    return apply_transforms(
        source.read(spark, "fuel_receipts"), [*RECEIPT_CLEANING_STEPS, *extra_steps]
    )
