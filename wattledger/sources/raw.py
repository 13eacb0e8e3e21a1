"""Schemas and readers for the raw source tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wattledger.functions.dates import MONTH_NAMES, dashed_date

MONTHLY_MEASURES = (
    "fuel_units",
    "mmbtu_per_unit",
    "fuel_mmbtu",
    "elec_mmbtu",
    "net_mwh",
)
CUSTOMER_CLASSES = ("residential", "commercial", "industrial")
SALES_MEASURES = ("revenue_k", "mwh", "customers")
PLANT_COSTS = (
    "capex_land",
    "capex_structures",
    "capex_equipment",
    "opex_fuel",
    "opex_total",
)
FUEL_MEASURES = ("fuel_quantity", "fuel_heat_btu", "cost_per_unit", "cost_per_mmbtu")
ACCOUNT_MEASURES = (
    "start_balance",
    "additions",
    "retirements",
    "end_balance",
    "amount",
)
SCHEDULE_MEASURES = (
    "year_built",
    "capacity_mw",
    "net_kwh",
    *PLANT_COSTS,
    *FUEL_MEASURES,
    *ACCOUNT_MEASURES,
)
DETAIL_TEXT_COLUMNS = (
    "row_text",
    "plant_kind",
    "construction_kind",
    "purchase_type",
    "tariff",
    "end_point",
    "structure",
)
DETAIL_MEASURES = tuple(
    """project_no year_built capacity_mw net_kwh pumping_kwh capex_total capex_per_kw opex_total opex_per_kwh
    billing_mw purchased_mwh received_mwh delivered_mwh demand_charges energy_charges other_charges settlement
    voltage_kv length_miles circuits in_service_usd future_usd leased_usd total_usd start_balance amount""".split()
)


def build_columns_ddl(data_type: str, column_names) -> str:
    """Build a DDL fragment declaring each column with the same data type."""
    return ", ".join(f"{name} {data_type}" for name in column_names)


_HOUR_COLUMNS_DDL = build_columns_ddl(
    "double", (f"hour{hour:02d}" for hour in range(1, 26))
)
_MONTH_COLUMNS_DDL = build_columns_ddl(
    "string",
    (f"{measure}_{month}" for measure in MONTHLY_MEASURES for month in MONTH_NAMES),
)
_SALES_COLUMNS_DDL = build_columns_ddl(
    "string",
    (
        f"{group}_{measure}"
        for group in (*CUSTOMER_CLASSES, "total")
        for measure in SALES_MEASURES
    ),
)
_PROGRAM_FIELDS = """utility_name state authority_code region_codes short_form water_heaters auto_recorded observed
    summer_peak_mw generated_mwh purchased_mwh lost_mwh circuits optimized_circuits merge_date merge_company new_parent
    industry_customers industry_outage_minutes industry_outages own_customers own_outage_minutes own_outages
    retail_revenue_k resale_revenue_k wheeling_revenue_k""".split()
_PROGRAM_MEASURES = """smart_meters remote_meters standard_meters mwh customers peak_mw incentives_k other_cost_k
    time_of_use real_time critical_peak revenue_k
    pv_capacity_mw pv_customers wind_capacity_mw wind_customers other_capacity_mw other_customers""".split()
_PROGRAM_MEASURE_COLUMNS = [
    f"{group}_{measure}"
    for group in (*CUSTOMER_CLASSES, "total")
    for measure in _PROGRAM_MEASURES
]

RAW_SCHEMAS = {
    "stack_hours": """
        row_id bigint, state string, facility_name string, monitor_plant_id bigint, stack_id string,
        op_date string, op_hour int, op_time double, gross_load_mw double, steam_load_klbs double,
        heat_mmbtu double, so2_lbs double, so2_flag string, nox_lbs double, nox_flag string,
        co2_tons double, co2_flag string, received_at timestamp_ntz""",
    "demand_days": f"""
        row_id bigint, respondent_id bigint, entity_code bigint, report_year int, plan_date string,
        zone_code string, {_HOUR_COLUMNS_DDL}""",
    "plant_filings": """
        row_id bigint, report_year int, plant_id bigint, plant_name string, utility_id bigint,
        utility_name string, city string, state string, zip_code string, latitude double, longitude double,
        region_codes string, authority_code string, authority_name string, phone_area string,
        phone_mid string, phone_last string, has_storage string""",
    "generator_filings": """
        row_id bigint, source_file string, published_at timestamp_ntz, sheet string, report_year int,
        plant_id bigint, plant_name string, state string, utility_id bigint, utility_name string,
        generator_id string, unit_code string, prime_mover string, technology string, status_code string,
        capacity_mw string, energy_source_1 string, energy_source_2 string, energy_source_3 string,
        duct_burners string, operating_month int, operating_year int, retirement_month int,
        retirement_year int""",
    "generator_links": """
        row_id bigint, sheet string, report_year int, plant_id bigint, generator_id string, utility_id bigint,
        owner_id bigint, owner_name string, owned_share double, boiler_id string, control_1 string,
        control_2 string, has_baghouse string, has_scrubber string, has_sorbent string,
        monitor_plant_id bigint, stack_id string""",
    "monthly_sheets": f"""
        row_id bigint, sheet string, report_year int, plant_id bigint, plant_name string, state string,
        prime_mover string, energy_source string, generator_id string, boiler_id string,
        nuclear_unit_id string, {_MONTH_COLUMNS_DDL}""",
    "fuel_receipts": """
        row_id bigint, report_year int, report_month int, plant_id bigint, plant_name string, state string,
        contract_type string, contract_expiry string, energy_source string, supplier_name string,
        mine_name string, mine_type string, mine_state string, mine_county string, mine_number bigint,
        fuel_units double, mmbtu_per_unit double, sulfur_pct double, ash_pct double, mercury_ppm double,
        cost_cents string""",
    "utility_surveys": f"""
        row_id bigint, sheet string, report_year int, utility_id bigint, utility_name string, state string,
        authority_id bigint, authority_code string, counties string, observed string, home_region string,
        operating_regions string, {_SALES_COLUMNS_DDL}""",
    "schedule_rows": f"""
        row_id bigint, schedule string, filer_id bigint, report_year int, report_period int, supplement int,
        row_no int, row_text string, plant_kind string, construction_kind string, fuel_kind string,
        fuel_unit string, {build_columns_ddl("string", SCHEDULE_MEASURES)}, mapped_utility_id bigint,
        mapped_plant_id bigint, label_level string, label_generator string""",
    "source_files": """
        file_id bigint, kind string, path string, filer_id bigint, report_year int,
        published_at timestamp_ntz, content string, payload binary""",
    "county_shapes": """
        county_fips string, state string, county_name string, population bigint, area_km2 double,
        timezone string, state_timezone string, geometry array<array<array<struct<x: double, y: double>>>>""",
    "code_rules": "rule_set string, raw_value string, clean_value string, label string, factor double",
    "program_sheets": f"""
        row_id bigint, sheet string, report_year int, utility_id bigint,
        {build_columns_ddl("string", _PROGRAM_FIELDS + _PROGRAM_MEASURE_COLUMNS)}""",
    "detail_rows": f"""
        row_id bigint, schedule string, filer_id bigint, report_year int, report_period int, supplement int,
        row_no int, {build_columns_ddl("string", DETAIL_TEXT_COLUMNS + DETAIL_MEASURES)}""",
    "detail_filings": """
        file_id bigint, path string, filer_id bigint, report_year int, published_at timestamp_ntz, content string""",
    "detail_rules": "rule_set string, raw_value string, clean_value string, label string, factor double",
}


def get_raw_path(folder: str | None, table_name: str) -> str:
    if folder is None:
        raise ValueError(
            f"{table_name} was not supplied, and there is no folder to read it from"
        )
    return f"{folder.rstrip('/')}/{table_name}.parquet"


def read_raw(spark: SparkSession, folder: str | None, table_name: str) -> DataFrame:
    """Read a raw table with its declared schema, which also avoids schema inference from Parquet footers."""
    return spark.read.schema(RAW_SCHEMAS[table_name]).parquet(
        get_raw_path(folder, table_name)
    )


def filter_by_years(df: DataFrame, years: Collection[int]) -> DataFrame:
    """Filter a raw table to the given years, also keeping rows that have no year."""
    if "report_year" in df.columns:
        year = col("report_year")
    elif "op_date" in df.columns:
        year = F.year(dashed_date("op_date"))
    else:
        return df
    return df.filter(year.isNull() | year.isin(list(years)))
