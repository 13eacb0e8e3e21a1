"""Assign time zones to plants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.dates import valid_timezone_or_null, standard_utc_offset
from wattledger.jobs import Source, job, saved
from wattledger.operators.filling import coalesce_with_source
from wattledger.operators.joins import attach
from wattledger.operators.spatial import locate_points
from wattledger.plans.registry.entities import harvest_plants


@job(
    "plant_id bigint, county_fips string, timezone string, zone_source string, utc_offset int",
    key=["plant_id"],
)
def assign_plant_timezones(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each plant its county's time zone, falling back to its state's primary time zone."""
    counties = source.lookup(spark, "county_shapes")
    plants = locate_points(
        saved(spark, source, harvest_plants),
        "longitude",
        "latitude",
        counties,
        "county_fips",
    )
    plants = attach(plants, counties.select("county_fips", "timezone"), ["county_fips"])
    plants = attach(
        plants,
        counties.groupBy("state").agg(F.min("state_timezone").alias("state_timezone")),
        ["state"],
    )
    with_timezone = coalesce_with_source(
        plants,
        "timezone",
        "zone_source",
        {"coordinates": "timezone", "state": "state_timezone"},
    )
    timezones = counties.selectExpr(
        "explode(array(timezone, state_timezone)) AS timezone"
    ).distinct()
    return attach(
        with_timezone,
        timezones.withColumn(
            "utc_offset", standard_utc_offset(valid_timezone_or_null("timezone"))
        ),
        ["timezone"],
    )
