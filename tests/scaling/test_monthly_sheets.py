import pytest

from wattledger.plans.operations.monthly import (
    load_boiler_fuel,
    load_fuel_totals,
    load_generator_output,
)


@pytest.mark.parametrize(
    "load", [load_fuel_totals, load_generator_output, load_boiler_fuel]
)
def test_sheets_are_shuffled_once_before_unpivoting_to_months(
    spark, small, shuffles, load
):
    monthly_df = load(spark, small.folder)
    assert (
        shuffles(monthly_df, "plant_id") == 1
        and shuffles(monthly_df, "report_date") == 0
    )
