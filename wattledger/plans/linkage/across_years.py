"""Link filed plant records across years by similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    sqrt,
    try_divide,
    zeroifnull,
)

from wattledger.functions import named
from wattledger.jobs import Source, job, saved
from wattledger.operators.graph import connected_components
from wattledger.operators.joins import with_group_values
from wattledger.operators.similarity import RecordLayout, most_similar_by_period
from wattledger.plans.filings.steam import FUELS, fueled_steam_plants, load_steam_plants

MIN_SIMILARITY = 0.75
FUEL_SHARES = [f"{fuel}_share" for fuel in FUELS]
# The numeric features are capacity scaled to [0, 1] and an L2-normalized fuel mix.
STEAM_LAYOUT = RecordLayout(
    name="plant_name",
    name_weight=2.0,
    categories={
        "plant_kind": 2.0,
        "construction_kind": 1.0,
        "year_built": 1.0,
        "filer_id": 1.0,
    },
    amounts=["capacity_mw", *FUEL_SHARES],
)


def _scale_features(records: DataFrame) -> DataFrame:
    """Min-max scale capacity and fuel shares across all records, then L2-normalize the fuel mix."""
    columns = list(STEAM_LAYOUT.amounts)
    records = records.fillna(0.0, columns)
    ranges = records.agg(
        *(array(F.min(column), F.max(column)) for column in columns)
    ).first()
    scaled = {
        column: (col(column) - low) / (high - low) if low != high else lit(0.0)
        for column, (low, high) in zip(columns, ranges)
    }
    l2_norm = sqrt(sum(F.pow(share, 2) for share in FUEL_SHARES))
    normalized_shares = {
        share: zeroifnull(try_divide(share, l2_norm)) for share in FUEL_SHARES
    }
    return records.withColumns(scaled).withColumns(normalized_shares)


@job(
    "record_id string, match_year int, match_record_id string, similarity double",
    key=["record_id", "match_year"],
)
def similar_steam_records(
    spark: SparkSession, source: Source, *, threshold: float = MIN_SIMILARITY
) -> DataFrame:
    """For each filed plant record, find the best match by name and attributes in each of the other years."""
    records = _scale_features(fueled_steam_plants(spark, source))
    matches = most_similar_by_period(
        records, "record_id", "report_year", STEAM_LAYOUT, threshold
    )
    return matches.withColumnsRenamed(
        {"match_period": "match_year", "match": "match_record_id"}
    )


def _filter_mutual_matches(matches: DataFrame) -> DataFrame:
    """Keep a record's matches only if all of its incoming and outgoing matches are mutual."""
    pair_key = named(
        low="least(record_id, match_record_id)",
        high="greatest(record_id, match_record_id)",
    )
    one_way_pairs = matches.groupBy(*pair_key).count().filter("count = 1")
    excluded_ids = one_way_pairs.selectExpr(
        "explode(array(low, high)) AS record_id"
    ).distinct()
    return matches.join(excluded_ids, "record_id", "left_anti")


def _build_spanning_edges(matches: DataFrame) -> DataFrame:
    """Link each record and its matches to the smallest ID among them, preserving the connected components.

    A plant's records mostly match one another, so this yields one edge per record instead of one per pair.
    """
    members = expr(
        "sort_array(array_append(collect_list(match_record_id), record_id)) AS members"
    )
    match_groups = (
        matches.dropna(subset=["record_id"])
        .groupBy("record_id")
        .agg(members)
        .select("members")
        .distinct()
    )
    return match_groups.selectExpr(
        "members[0] AS smallest", "explode(members) AS member"
    )


def _build_grouping_reports(
    _spark: SparkSession, _source: Source, records: DataFrame
) -> dict[str, DataFrame]:
    cluster_sizes = records.groupBy("plant_key").count()
    metrics = named(
        records="sum(count)",
        plants="count(*)",
        alone_share="try_divide(count_if(count = 1), sum(count))",
    )
    return {
        "plants_with_repeated_years": records.filter("repeated_year")
        .groupBy("plant_key", "report_year")
        .count(),
        "plant_grouping_summary": cluster_sizes.agg(*metrics),
    }


@job(
    "record_id string, filer_id bigint, report_year int, plant_name string, plant_key string, repeated_year boolean",
    key=["record_id"],
    also_stores=_build_grouping_reports,
)
def link_plants_across_years(
    spark: SparkSession, source: Source, *, threshold: float = MIN_SIMILARITY
) -> DataFrame:
    """Assign a shared `plant_key` to records of the same filed plant, using only mutual matches."""
    matches = saved(spark, source, similar_steam_records, threshold=threshold)
    components = connected_components(
        _build_spanning_edges(_filter_mutual_matches(matches)), "member", "smallest"
    )
    records = load_steam_plants(spark, source).join(
        components.withColumnRenamed("node", "record_id"), "record_id", "left"
    )
    keyed = records.withColumn("plant_key", coalesce("component", "record_id"))
    return with_group_values(
        keyed, ["plant_key", "report_year"], repeated_year="count(*) > 1"
    )


def compute_pairwise_agreement(
    records: DataFrame, predicted: str, known: str
) -> DataFrame:
    """Compute pairwise precision and recall of `predicted` against `known` clusters without enumerating pairs."""
    group_counts = (
        records.dropna(subset=[predicted, known])
        .groupingSets([[predicted], [known], [predicted, known]], predicted, known)
        .count()
    )
    pair_counts = {
        name: f"coalesce(sum(count * (count - 1) DIV 2) FILTER (WHERE {condition}), 0)"
        for name, condition in {
            "found_pairs": f"{known} IS NULL",
            "known_pairs": f"{predicted} IS NULL",
            "shared_pairs": f"{predicted} IS NOT NULL AND {known} IS NOT NULL",
        }.items()
    }
    metrics = named(
        precision="try_divide(shared_pairs, found_pairs)",
        recall="try_divide(shared_pairs, known_pairs)",
    )
    return group_counts.agg(*named(**pair_counts)).select("*", *metrics)


@job(
    "found_pairs bigint, known_pairs bigint, shared_pairs bigint, precision double, recall double"
)
def score_plant_grouping(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate the cross-year plant clusters against the manually mapped plant IDs."""
    predicted_keys = link_plants_across_years(spark, source).select(
        "record_id", "plant_key"
    )
    return compute_pairwise_agreement(
        load_steam_plants(spark, source).join(predicted_keys, "record_id"),
        "plant_key",
        "mapped_plant_id",
    )
