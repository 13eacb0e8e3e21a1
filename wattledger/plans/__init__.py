"""Job definitions, grouped by domain. Each is a function of `(spark, source)`; see `wattledger.jobs`."""

PLANT_YEAR = ["plant_id", "report_year"]
PLANT_MONTH = ["plant_id", "report_date"]
GENERATOR = ["plant_id", "generator_id"]
GENERATOR_YEAR = [*GENERATOR, "report_year"]
GENERATOR_MONTH = [*GENERATOR, "report_date"]
BOILER = ["plant_id", "boiler_id"]
STACK = ["monitor_plant_id", "stack_id"]
FILED_PLANT = ["filer_id", "plant_name"]

# Placeholder IDs that agencies use to report remainders and adjustments; these are not real plants or utilities.
STATE_REMAINDER_PLANT_ID = 99999
PLACEHOLDER_UTILITY_IDS = (88888, 99999)
# The years for which monthly operating reports are collected.
OPERATIONS_YEARS = range(2018, 2022)
# The years for which hourly readings are collected, including archived years.
EMISSION_YEARS = range(2019, 2022)
