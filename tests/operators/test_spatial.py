import math
import random
from collections import Counter
from itertools import product

import pytest

from tests.comparing import collect_sorted_rows
from tests.planar import area, clipped_area, shape, square
from wattledger.functions.geometry import geometry_validation_error
from wattledger.operators import spatial
from wattledger.operators.overlay import OVERLAY_MODES, Layer, overlay_layers

LAYER_SCHEMA = "id int, geometry array<array<array<struct<x: double, y: double>>>>"


def collect_areas(pieces_df) -> dict:
    return {tuple(members): piece_area for members, piece_area in pieces_df.collect()}


def test_reports_validation_errors_for_invalid_geometries(frame):
    geometries = [
        None,
        [],
        shape([[(0, 0), (1, None), (1, 1)]]),
        [[None]],
        shape([square(0, 0, 1)], [[(0, 0), (1, 1), (0, 0)]]),
        [[[]]],
        shape([square(0, 0, 1)]),
    ]
    errors = collect_sorted_rows(
        frame(LAYER_SCHEMA, enumerate(geometries)).select(
            "id", geometry_validation_error("geometry")
        )
    )
    assert [error for _, error in errors] == [
        "no_geometry",
        "empty_geometry",
        *["missing_point"] * 2,
        *["polygon_without_area"] * 2,
        None,
    ]


@pytest.mark.parametrize("tile", [0.7, 1.0, 50.0])
def test_overlapping_squares_split_into_pieces(frame, tile):
    layer_df = frame(
        LAYER_SCHEMA,
        [
            (1, shape([square(0, 0, 2)])),
            (2, shape([square(1, 1, 2)[::-1]])),
            (3, shape([square(1, 1, 1)])),
        ],
    )
    assert collect_areas(spatial.split_overlaps(layer_df, "id", tile)) == pytest.approx(
        {(1,): 3, (1, 2, 3): 1, (2,): 3}
    )


def test_intersection_areas_are_exact_at_any_scale(frame):
    rng, rows, expected = random.Random(0), [], {}
    for pair_id, radius in enumerate([3.0, 1.0, 0.001]):
        x, y = -10.0 * pair_id, -5.0
        star = [
            (
                x + radius * rng.uniform(0.3, 1) * math.cos(step / 3),
                y + radius * math.sin(step / 3),
            )
            for step in range(18)
        ]
        triangle = [
            (x - radius, y - radius / 3),
            (x + radius, y - radius),
            (x + radius / 5, y + radius),
        ]
        rows += [(2 * pair_id, shape([star])), (2 * pair_id + 1, shape([triangle]))]
        expected[2 * pair_id, 2 * pair_id + 1] = clipped_area(star, triangle)
    actual = collect_areas(spatial.split_overlaps(frame(LAYER_SCHEMA, rows), "id"))
    assert {members: actual[members] for members in expected} == pytest.approx(
        expected, rel=1e-6
    )


def test_dissolve_excludes_holes_unless_covered_by_another_member(frame):
    geometries = [
        shape([square(0, 0, 4), square(1, 1, 2)]),
        shape([square(1, 1, 1)]),
        shape([square(3, 3, 2)]),
        None,
    ]
    members_df = frame(
        "region string, id int",
        [("ring", 0), ("all", 0), ("all", 1), ("all", 2), ("all", 3), ("void", 3)],
    )
    regions_df = spatial.dissolve_regions(
        members_df,
        ["region"],
        spatial.split_features_into_pieces(
            frame(LAYER_SCHEMA, enumerate(geometries)), "id"
        ),
        "id",
    )
    assert collect_sorted_rows(regions_df) == [
        ("all", 16, 0, 0, 5, 5),
        ("ring", 12, 0, 0, 4, 4),
    ]


@pytest.mark.parametrize(
    ("how", "pairs"),
    [
        ("intersection", [(1, 7)]),
        ("union", [(None, 7), (1, None), (1, 7)]),
        ("identity", [(1, None), (1, 7)]),
        ("difference", [(1, None)]),
        ("symmetric_difference", [(None, 7), (1, None)]),
    ],
)
def test_overlay_modes_return_expected_pieces(frame, how, pairs):
    left_df = frame(LAYER_SCHEMA, [(1, shape([square(0, 0, 2)]))])
    right_df = frame(LAYER_SCHEMA, [(7, shape([square(1, 1, 4)]))]).withColumnRenamed(
        "id", "zone"
    )
    measures = {
        (1, 7): (1, 1 / 4, 1 / 16),
        (1, None): (3, 3 / 4, None),
        (None, 7): (15, None, 15 / 16),
    }
    layers = [
        Layer(left_df.selectExpr("*", "1D AS a"), ["a"]),
        Layer(right_df.selectExpr("*", "1D AS b"), ["b"]),
    ]
    assert collect_sorted_rows(
        overlay_layers(layers, how).select("id", "zone", "area", "a", "b")
    ) == [(*pair, *measures[pair]) for pair in pairs]


@pytest.mark.parametrize("how", OVERLAY_MODES)
def test_three_layer_overlay_matches_sequential_overlays(frame, how):
    squares = [
        {1: (0, 0, 4), 2: (4, 0, 3)},
        {3: (2, 1, 4), 4: (0, 6, 1)},
        {5: (3, 2, 5), 6: (0, 6, 1)},
    ]
    should_keep = {
        "intersection": lambda in_left, in_right: in_left and in_right,
        "union": lambda in_left, in_right: in_left or in_right,
        "identity": lambda in_left, in_right: in_left,
        "difference": lambda in_left, in_right: in_left and not in_right,
        "symmetric_difference": lambda in_left, in_right: in_left != in_right,
    }[how]

    def get_feature_ids(x: int, y: int) -> tuple:
        first_id, *remaining_ids = (
            next(
                (
                    key
                    for key, (a, b, side) in layer.items()
                    if a <= x < a + side and b <= y < b + side
                ),
                None,
            )
            for layer in squares
        )
        ids = (first_id,)
        for feature_id in remaining_ids:
            ids = (
                (*ids, feature_id)
                if should_keep(any(ids), bool(feature_id))
                else (None,) * (len(ids) + 1)
            )
        return ids

    layers = [
        Layer(
            frame(
                LAYER_SCHEMA.replace("id int", f"id_{i} int, people_{i} int"),
                [
                    (key, key * box[2] ** 2, shape([square(*box)]))
                    for key, box in layer.items()
                ]
                + [(9, 1, None)],
            ),
            [f"people_{i}"],
        )
        for i, layer in enumerate(squares)
    ]
    actual = {
        row[0:6:2]: (*row[1:6:2], row.area)
        for row in overlay_layers(layers, how).collect()
    }
    assert actual == {
        ids: pytest.approx((*(key and key * cell_count for key in ids), cell_count))
        for ids, cell_count in Counter(
            get_feature_ids(*cell) for cell in product(range(8), repeat=2)
        ).items()
        if any(ids)
    }


def test_overlay_rejects_duplicate_column_names(frame):
    with pytest.raises(ValueError, match="repeat..'id'"):
        overlay_layers(
            [
                Layer(frame(LAYER_SCHEMA)),
                Layer(frame(LAYER_SCHEMA).withColumnRenamed("id", "ID")),
            ]
        )


def generate_irregular_rings(count: int) -> list[list]:
    """Return synthetic disjoint rings of 100 edges each, all within a one-degree square."""
    rng = random.Random(count)
    grid_size = math.ceil(math.sqrt(count))

    def make_vertex(row: int, column: int, angle: float) -> tuple[float, float]:
        radius = rng.uniform(0.4, 0.45)
        return (column + 0.5 + radius * math.cos(angle)) / grid_size, (
            row + 0.5 + radius * math.sin(angle)
        ) / grid_size

    return [
        [make_vertex(*divmod(i, grid_size), step * math.pi / 50) for step in range(100)]
        for i in range(count)
    ]


def test_dense_tile_limits_slab_join_fanout_and_preserves_areas(frame, monkeypatch):
    joined_dfs, slab_edges = [], spatial.slab_edges
    monkeypatch.setattr(
        spatial,
        "slab_edges",
        lambda *args: joined_dfs.append(slab_edges(*args)) or joined_dfs[-1],
    )
    rings = generate_irregular_rings(1000)
    layer_df = frame(
        LAYER_SCHEMA, [(key, shape([ring])) for key, ring in enumerate(rings)]
    )
    expected = {(key,): area(ring) for key, ring in enumerate(rings)}
    assert collect_areas(spatial.split_overlaps(layer_df, "id")) == pytest.approx(
        expected
    )
    assert joined_dfs[0].count() < 15 * 100_000


def test_recursive_tile_subdivision_preserves_areas(frame, monkeypatch):
    comb = [(0.9 * (step % 4 in (1, 2)), step // 2 / 20) for step in range(40)] + [
        (-0.5, 0.95),
        (-0.5, 0.0),
    ]
    polygons = [
        *([ring] for ring in generate_irregular_rings(4)),
        [square(-1, -1, 3), square(0.25, 0.25, 0.5)],
        [comb],
    ]
    layer_df = frame(
        LAYER_SCHEMA,
        enumerate(map(shape, [*polygons, [[(-2.0, 0.1), (3.0, 0.4), (0.6, 2.0)]]])),
    )
    monkeypatch.setattr(spatial, "CORNERS_PER_TILE", 10**6)
    baseline = collect_areas(spatial.split_overlaps(layer_df, "id"))
    monkeypatch.setattr(spatial, "CORNERS_PER_TILE", 4)
    assert collect_areas(spatial.split_overlaps(layer_df, "id")) == pytest.approx(
        baseline
    )
    assert sum(
        piece_area for members, piece_area in baseline.items() if 5 in members
    ) == pytest.approx(area(comb))


def test_locates_points_in_holes_islands_and_overlaps(frame):
    multipolygon = shape(
        [square(-3, -3, 6), square(-2, -2, 4)], [square(-0.5, -0.5, 1)]
    )
    layer_df = frame(
        LAYER_SCHEMA,
        [
            (2, multipolygon),
            (1, shape([square(2.2, 2.2, 5)])),
            (0, shape([square(-9, -9, 20), [(0, None)]])),
        ],
    )
    expected = {
        (0.1, 0.1): 2,
        (1.5, 1.5): None,
        (-2.5, 0.0): 2,
        (2.5, 2.5): 1,
        (8.0, 8.0): None,
        (None, 1.0): None,
    }
    located_df = spatial.locate_points(
        frame("x double, y double", expected), "x", "y", layer_df, "id"
    )
    assert {(x, y): feature_id for x, y, feature_id in located_df.collect()} == expected
