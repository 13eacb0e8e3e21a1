"""Matching filed plant records to the registry plant parts that they describe."""

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr, lit, struct, try_divide

from wattledger.errors import require_max_failure_rate
from wattledger.functions import named
from wattledger.functions.likeness import (
    exponential_similarity,
    jaro_winkler,
    ratio_similarity,
)
from wattledger.functions.text import clean_id, folded
from wattledger.jobs import Source, job, saved, saved_together, step
from wattledger.operators.bloom import probably_among
from wattledger.operators.dedupe import top_per_key
from wattledger.operators.joins import attach, tiled_join, with_group_values
from wattledger.operators.matching import (
    MATCH_THRESHOLD,
    PARAM_GRID,
    Hyperparameters,
    match_metrics,
    train_matcher,
)
from wattledger.plans import FILED_PLANT, GENERATOR_YEAR, PLANT_YEAR
from wattledger.plans.filings.eras import read_annual_legacy_rows
from wattledger.plans.filings.filers import HOURS_PER_YEAR, plant_name_map
from wattledger.plans.filings.steam import fueled_steam_plants, load_steam_plants
from wattledger.plans.parts.hierarchy import (
    classified_generators,
    described_parts,
    match_granularity,
    plant_part_members,
)
from wattledger.plans.parts.ownership import part_capacity_factor, part_totals
from wattledger.plans.registry.entities import harvest_plants
from wattledger.scratch import materialize
from wattledger.sources.raw import build_columns_ddl

MAIN_SCORES = (
    "name_score",
    "output_score",
    "capacity_score",
    "year_score",
    "heat_score",
    "cost_score",
    "fuel_score",
)
RATE_SCORES = ("capacity_factor_score", "price_score", "heat_rate_score")
SIZE_SCORES = ("capacity_proportion", "output_proportion")
# Low-quality records score poorly against every part, so also use each pair's gap to the record's best score.
SHORTFALL_FEATURES = {
    f"{score}_shortfall": score for score in ("name_score", *SIZE_SCORES)
}
MATCH_FEATURES = (*MAIN_SCORES, *RATE_SCORES, *SIZE_SCORES, *SHORTFALL_FEATURES)
# Fuel values are often missing on one side, which is not evidence for or against a match.
NEUTRAL_SCORE = 0.5
MODEL_SCHEMA = "struct<penalty: double, match_weight: double, l1_share: double, held_out_f1: double, converged: boolean>"
RECORDS_PER_TILE = 200
MIN_CONSISTENT_FRACTION = 0.75
MIN_ADJUSTED_CONSISTENT_FRACTION = 0.85


@step
def linkable_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return filed records that map to a registry plant, with their matching attributes in the `filed` struct."""
    records = attach(
        fueled_steam_plants(spark, source),
        plant_name_map(spark, source),
        FILED_PLANT,
        "inner",
    )
    attributes = named(
        name="plant_name",
        year_built="year_built",
        fuel_type="primary_by_heat",
        capacity_factor=f"try_divide(net_mwh, {HOURS_PER_YEAR} * capacity_mw)",
        heat_rate="try_divide(fuel_mmbtu, net_mwh)",
    )
    filed_struct = struct(
        *attributes, "net_mwh", "capacity_mw", "fuel_mmbtu", "fuel_cost"
    )
    return records.select("record_id", *PLANT_YEAR, filed_struct.alias("filed"))


@step
def part_catalogue(spark: SparkSession, source: Source) -> DataFrame:
    """Return all parts with their attributes, materializing the classified generators for reuse by other steps."""
    saved(spark, source, classified_generators)
    return described_parts(spark, source)


@step
def candidate_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Compute similarity scores between records and canonical operating parts, blocking on plant and year."""
    records, parts, totals, plants = saved_together(
        spark, source, linkable_records, part_catalogue, part_totals, harvest_plants
    )
    # Most parts are not candidates for any record, so drop them with a Bloom filter before any shuffle.
    parts = probably_among(
        parts.filter("is_canonical AND operating_status = 'operating'"),
        records,
        *PLANT_YEAR,
    )
    parts = materialize(parts, "candidate_parts")
    parts = parts.join(
        probably_among(totals.drop("plant_id"), parts, "part_id"), "part_id"
    )
    parts = attach(parts, plants.select("plant_id", "plant_name"), ["plant_id"])
    attributes = named(
        name=folded(
            expr("concat_ws(' ', plant_name, IF(part_level = 'plant', NULL, part_key))")
        ),
        year_built="construction_year",
        capacity_factor=part_capacity_factor(),
    )
    part_struct = struct(
        *attributes,
        "fuel_type",
        "heat_rate",
        "net_mwh",
        "capacity_mw",
        "fuel_mmbtu",
        "fuel_cost",
    )
    parts = materialize(
        parts.select("part_id", *PLANT_YEAR, part_struct.alias("part")),
        "described_candidates",
    )
    pairs = tiled_join(records, parts, PLANT_YEAR, RECORDS_PER_TILE)

    def column_pair(field: str) -> tuple[str, str]:
        return f"filed.{field}", f"part.{field}"

    # Name pairs repeat across years, so deduplicate them before scoring.
    pairs = materialize(
        pairs.withColumn("names", array(*column_pair("name"))), "candidate_pairs"
    )
    name_scores = (
        pairs.select("names")
        .distinct()
        .withColumn("name_score", jaro_winkler(col("names")[0], col("names")[1]))
    )
    pairs = attach(pairs, name_scores, ["names"])
    prices = map(try_divide, column_pair("fuel_cost"), column_pair("fuel_mmbtu"))
    # Scales and offsets are in the unit of each field: MWh, MW, years, MMBtu and dollars.
    scores = named(
        output_score=exponential_similarity(*column_pair("net_mwh"), scale=1000),
        capacity_score=exponential_similarity(*column_pair("capacity_mw"), scale=10),
        year_score=exponential_similarity(*column_pair("year_built"), scale=1),
        heat_score=exponential_similarity(
            *column_pair("fuel_mmbtu"), scale=100, offset=1, unknown=NEUTRAL_SCORE
        ),
        cost_score=exponential_similarity(
            *column_pair("fuel_cost"), scale=10_000, offset=2500, unknown=NEUTRAL_SCORE
        ),
        fuel_score="IF(filed.fuel_type = part.fuel_type, 1D, 0D)",
        capacity_factor_score=exponential_similarity(
            *column_pair("capacity_factor"), scale=0.1
        ),
        price_score=exponential_similarity(*prices, scale=1),
        heat_rate_score=exponential_similarity(*column_pair("heat_rate"), scale=1),
        capacity_proportion=ratio_similarity(
            *column_pair("capacity_mw"), unknown=NEUTRAL_SCORE
        ),
        output_proportion=ratio_similarity(
            *column_pair("net_mwh"), unknown=NEUTRAL_SCORE
        ),
    )
    return pairs.select("record_id", "part_id", "name_score", *scores)


@step
def match_features(spark: SparkSession, source: Source) -> DataFrame:
    """Compute all `MATCH_FEATURES` for each candidate pair."""
    max_scores = {
        shortfall: F.max(score) for shortfall, score in SHORTFALL_FEATURES.items()
    }
    pairs = with_group_values(
        saved(spark, source, candidate_scores), ["record_id"], **max_scores
    )
    return pairs.withColumns(
        {
            shortfall: col(shortfall) - col(score)
            for shortfall, score in SHORTFALL_FEATURES.items()
        }
    )


@job(
    f"record_id string, part_id string, {build_columns_ddl('double', MAIN_SCORES)}",
    key=["record_id", "part_id"],
)
def compare_link_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Pair each filed record with its candidate parts and compute per-feature similarity scores."""
    return candidate_scores(spark, source)


@step
def hand_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return the `label_part_id` and `is_non_match` flag for each manually labelled record.

    A label identifies a part by its level and one generator in the record's mapped plant. That part
    is then resolved to its canonical part ID.
    """
    plants, parts = saved_together(spark, source, load_steam_plants, part_catalogue)
    labels = read_annual_legacy_rows(spark, source, "steam").filter(
        "label_level IS NOT NULL"
    )
    labels = labels.select(
        "record_id",
        *named(part_level="label_level", generator_id=clean_id("label_generator")),
    )
    labels = plants.selectExpr(
        "record_id", "report_year", "mapped_plant_id AS plant_id"
    ).join(labels, "record_id")
    labels = materialize(labels, "labels")
    join_keys = [*GENERATOR_YEAR, "part_level"]
    members = probably_among(plant_part_members(spark, source), labels, *join_keys)
    labels = labels.join(members, join_keys, "left").select(
        "record_id", "part_level", "part_id"
    )
    labels = materialize(labels, "labelled_parts")
    canonical_ids = probably_among(
        parts.select("part_id", "canonical_part_id"), labels, "part_id"
    )
    return labels.join(canonical_ids, "part_id", "left").selectExpr(
        "record_id",
        "canonical_part_id AS label_part_id",
        "part_level = 'none' AS is_non_match",
    )


def _build_training_pairs(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    labelled_pairs = pairs.join(labels.filter("label_part_id IS NOT NULL"), "record_id")
    return labelled_pairs.withColumn("is_match", expr("part_id = label_part_id"))


@step
def match_probabilities(
    spark: SparkSession, source: Source, *, grid: Sequence[Hyperparameters] = PARAM_GRID
) -> DataFrame:
    """Return each candidate pair's `probability` and `model` metadata; both are null without enough training data."""
    pairs, labels = saved_together(spark, source, match_features, hand_labels)
    matcher = train_matcher(
        _build_training_pairs(pairs, labels),
        MATCH_FEATURES,
        "is_match",
        "record_id",
        grid,
    )
    probability = model = lit(None)
    if matcher:
        probability = matcher.probability()
        model = struct(
            *map(
                lit,
                (*astuple(matcher.settings), matcher.held_out_f1, matcher.converged),
            )
        )
    return pairs.select(
        "record_id",
        "part_id",
        *named(probability=probability.cast("double"), model=model.cast(MODEL_SCHEMA)),
    )


def _build_link_reports(
    spark: SparkSession,
    source: Source,
    links: DataFrame,
    grid: Sequence[Hyperparameters] = PARAM_GRID,
) -> dict[str, DataFrame]:
    scored_pairs = match_probabilities(spark, source, grid=grid)
    training_pairs = _build_training_pairs(scored_pairs, hand_labels(spark, source))
    metrics = match_metrics(col("probability") > MATCH_THRESHOLD, col("is_match"))
    return {
        "link_model": scored_pairs.select("model.*").limit(1),
        "link_training_quality": training_pairs.agg(
            *named(pairs="count(*)", **metrics)
        ),
        "link_coverage": links.agg(
            *named(
                records="count(*)", matched_share="try_divide(count(part_id), count(*))"
            )
        ),
    }


@job(
    """record_id string, filer_id bigint, report_year int, label_part_id string, predicted_part_id string,
    probability double, part_id string, match_type string""",
    key=["record_id"],
    also_stores=_build_link_reports,
)
def link_filings_to_plant_parts(
    spark: SparkSession, source: Source, *, grid: Sequence[Hyperparameters] = PARAM_GRID
) -> DataFrame:
    """Link filed records to plant parts using a model trained on manual labels.

    Labels always override predictions; `match_type` records how the two compare.
    """
    matches = saved(spark, source, match_probabilities, grid=grid).filter(
        col("probability") > MATCH_THRESHOLD
    )
    best_matches = top_per_key(matches, ["record_id"], desc("probability"), "part_id")
    match_type = """CASE WHEN is_non_match THEN 'non_match'
        WHEN label_part_id = predicted_part_id THEN 'correct'
        WHEN label_part_id != predicted_part_id THEN 'overwritten'
        WHEN label_part_id IS NOT NULL THEN 'missed'
        WHEN predicted_part_id IS NOT NULL THEN 'predicted'
        ELSE 'unmatched' END"""
    return (
        load_steam_plants(spark, source)
        .join(hand_labels(spark, source), "record_id", "left")
        .join(
            best_matches.withColumnRenamed("part_id", "predicted_part_id"),
            "record_id",
            "left",
        )
        .select(
            "*",
            *named(
                part_id="IF(is_non_match, NULL, coalesce(label_part_id, predicted_part_id))",
                match_type=match_type,
            ),
        )
    )


@job(
    "record_id string, part_id string, component_id string",
    key=["record_id", "component_id"],
)
def labelled_record_components(
    spark: SparkSession, source: Source, *, level: str = "generator"
) -> DataFrame:
    """Expand each manually labelled record's part into its components at the given `level`."""
    labelled_records = hand_labels(spark, source).selectExpr(
        "record_id", "label_part_id AS part_id"
    )
    return match_granularity(labelled_records, plant_part_members(spark, source), level)


@job(
    """filer_id bigint, plant_name string, linked_records bigint, parts bigint, capacities bigint,
    is_consistent boolean, is_excused boolean""",
    key=FILED_PLANT,
)
def score_link_consistency(
    spark: SparkSession,
    source: Source,
    *,
    links: DataFrame | None = None,
    strict: bool = False,
) -> DataFrame:
    """Check whether each filed plant links to the same part in all years and, if not, whether its capacity changed.

    `links` can be any table of `record_id` and `part_id` and defaults to the manual labels. With `strict`,
    fail if under 75% of plants are consistent, or under 85% after allowing for capacity changes (`is_excused`).
    """
    if links is None:
        links = hand_labels(spark, source).withColumnRenamed("label_part_id", "part_id")
    parts = part_catalogue(spark, source).selectExpr(
        "part_id", "struct(plant_id, part_level, part_key) AS part"
    )
    plants = (
        load_steam_plants(spark, source)
        .join(links.select("record_id", "part_id"), "record_id")
        .join(parts, "part_id")
        .groupBy(*FILED_PLANT)
        .agg(
            *named(
                linked_records="count(*)",
                parts="count(DISTINCT part)",
                capacities="count(DISTINCT capacity_mw)",
            )
        )
        .select(
            "*",
            *named(
                is_consistent="parts = 1", is_excused="parts = 1 OR capacities != 1"
            ),
        )
    )
    if strict:
        for column, min_fraction in (
            ("is_consistent", MIN_CONSISTENT_FRACTION),
            ("is_excused", MIN_ADJUSTED_CONSISTENT_FRACTION),
        ):
            require_max_failure_rate(
                plants, ~col(column), 1 - min_fraction, f"Too many plants fail {column}"
            )
    return plants
