from wattledger.plans.emissions.analysis import subplant_emission_rates


def test_stored_readings_are_aggregated_map_side(spark, small, shuffles):
    # The only shuffle of the readings happens when they are loaded.
    assert (
        shuffles(subplant_emission_rates(spark, small.folder), "utc_time", "so2_lbs")
        == 1
    )
