from wattledger.plans.reporting.build import BuildSettings, build_warehouse


def test_build_shuffles_readings_once(spark, small, shuffles):
    assert (
        shuffles(
            build_warehouse(spark, small, settings=BuildSettings(["emissions"])),
            "so2_lbs",
        )
        == 1
    )
