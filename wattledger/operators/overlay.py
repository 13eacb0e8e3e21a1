"""Overlay any number of polygon layers and apportion their values to the resulting fragments by area."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, to_json, xxhash64

from wattledger.functions import named
from wattledger.operators.joins import attach, stack
from wattledger.operators.spatial import split_overlaps, filter_valid_geometries
from wattledger.scratch import materialize, run_concurrently

# Fragment filter for each overlay mode, based on how many layers cover the fragment and whether the first does.
OVERLAY_MODES = {
    "intersection": "_covering = _layers",
    "union": "true",
    "identity": "_in_first",
    "difference": "_in_first AND _covering = 1",
    "symmetric_difference": "_covering % 2 = 1",
}


@dataclass(frozen=True)
class Layer:
    """Features with a `geometry` column. The `shared` columns are apportioned by area; the others are attributes."""

    features: DataFrame
    shared: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        return self.features.drop("geometry").columns


def overlay_layers(
    layers: Sequence[Layer], how: str = "intersection", tile_size: float = 1.0
) -> DataFrame:
    """Return each combination of features, one per layer, with all their columns and their overlapping `area`.

    Values in `shared` columns are scaled by the fragment's fraction of its feature's area. A layer's
    columns are null for fragments outside it, and features with invalid geometries are dropped.

    The result is equivalent to overlaying the layers sequentially in one of the `OVERLAY_MODES`, but all
    are split in a single pass. A symmetric difference therefore assigns a fragment to the last layer that
    covers it. Geometries are deduplicated across rows and layers, so each is split only once.
    """
    if how not in OVERLAY_MODES:
        raise ValueError(f"An overlay is one of {list(OVERLAY_MODES)}, not {how!r}")
    columns = [*(column for layer in layers for column in layer.columns), "area"]
    if duplicates := sorted(
        name for name, count in Counter(map(str.lower, columns)).items() if count > 1
    ):
        raise ValueError(
            f"Each layer needs column names of its own, other than area, but they repeat {duplicates}"
        )
    if not layers or any(set(layer.shared) - set(layer.columns) for layer in layers):
        raise ValueError(
            "An overlay needs at least one layer, and a layer can share only its own columns"
        )

    id_cols = [f"_shape_{i}" for i in range(len(layers))]

    def prepare_layer(layer: Layer, id_col: str) -> DataFrame:
        valid_df = filter_valid_geometries(layer.features)
        return materialize(
            valid_df.withColumn(id_col, xxhash64(to_json("geometry"))), "overlay_layer"
        )

    spark = layers[0].features.sparkSession
    layer_dfs = run_concurrently(
        spark, *(partial(prepare_layer, *pair) for pair in zip(layers, id_cols))
    )
    fragments = materialize(
        _compute_fragments(layer_dfs, id_cols, tile_size), "overlay_fragments"
    )
    result = _kept(fragments, id_cols, how)
    for layer, features, id_col in zip(layers, layer_dfs, id_cols):
        total_areas = fragments.groupBy(id_col).agg(F.sum("area").alias("_whole"))
        apportioned_cols = {
            name: col(name) * expr("area / _whole") for name in layer.shared
        }
        result = attach(
            result, features.drop("geometry").join(total_areas, id_col), [id_col]
        )
        result = result.withColumns(apportioned_cols).drop("_whole")
    return result.select(*columns)


def _compute_fragments(
    layer_dfs: Sequence[DataFrame], id_cols: Sequence[str], tile_size: float
) -> DataFrame:
    """Return the `area` covered by each combination of shapes. A null shape ID means outside that layer."""
    layer_shapes = stack(
        features.selectExpr(f"{id_col} AS shape", f"{i} AS layer", "geometry")
        for i, (features, id_col) in enumerate(zip(layer_dfs, id_cols))
    )
    shapes = layer_shapes.groupBy("shape").agg(
        *named(layers="sort_array(collect_set(layer))", geometry="first(geometry)")
    )
    fragments = split_overlaps(
        shapes.selectExpr("struct(shape, layers) AS member", "geometry"),
        "member",
        tile_size,
    )
    for i, id_col in enumerate(id_cols):
        shape_ids_expr = (
            f"filter(members, member -> array_contains(member.layers, {i})).shape"
        )
        fragments = fragments.selectExpr(
            "*", f"explode_outer({shape_ids_expr}) AS {id_col}"
        )
    return fragments.groupBy(*id_cols).agg(F.sum("area").alias("area"))


def _kept(fragments: DataFrame, id_cols: Sequence[str], how: str) -> DataFrame:
    in_layer = [f"int({id_col} IS NOT NULL)" for id_col in id_cols]
    coverage_cols = named(
        _covering=" + ".join(in_layer),
        _layers=lit(len(in_layer)),
        _in_first=f"{in_layer[0]} = 1",
    )
    filtered_df = fragments.select("*", *coverage_cols).filter(OVERLAY_MODES[how])
    if how != "symmetric_difference":
        return filtered_df
    last_layer_ids = {
        id_col: f"IF({' + '.join(in_layer[i:])} = 1, {id_col}, NULL)"
        for i, id_col in enumerate(id_cols)
    }
    return (
        filtered_df.select(*named(**last_layer_ids), "area")
        .groupBy(*id_cols)
        .agg(F.sum("area").alias("area"))
    )
