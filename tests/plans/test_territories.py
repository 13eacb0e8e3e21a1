import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.comparing import collect_sorted_rows
from tests.planar import area, clipped_area, square
from wattledger.plans.territories.counties import (
    compile_territories,
    respondent_counties,
)
from wattledger.plans.territories.shapes import (
    dissolve_territories,
    overlay_counties_on_grid,
    overlay_demand_layers,
    split_territory_overlaps,
)
from wattledger.plans.utilities.authorities import repair_authority_links


@pytest.fixture(scope="module")
def signed_rings(medium) -> dict[str, list]:
    """Map each county with usable geometry to its signed rings: 1 for exterior rings, -1 for holes."""
    counties = {}
    for county in pq.read_table(f"{medium.folder}/county_shapes.parquet").to_pylist():
        rings = [
            (-1 if ring_index else 1, [(point["x"], point["y"]) for point in ring])
            for polygon in county["geometry"] or []
            for ring_index, ring in enumerate(polygon)
        ]
        if rings and all(area(ring) > 1e-9 for _, ring in rings):
            counties[county["county_fips"]] = rings
    return counties


@pytest.fixture(scope="module")
def clipped_shares(signed_rings) -> dict[tuple, float]:
    """Return the share of each county's area in every grid cell it intersects."""
    expected = {}
    for county, rings in signed_rings.items():
        county_area = sum(sign * area(ring) for sign, ring in rings)
        xs, ys = (
            [math.floor(value) for value in axis]
            for axis in zip(*(point for _, ring in rings for point in ring))
        )
        for x in range(min(xs), max(xs) + 1):
            for y in range(min(ys), max(ys) + 1):
                intersection_area = sum(
                    sign * clipped_area(ring, square(x, y, 1)) for sign, ring in rings
                )
                if intersection_area > 1e-12:
                    expected[county, x, y] = intersection_area / county_area
    return expected


def test_grid_shares_match_polygon_clipping_reference(spark, medium, clipped_shares):
    actual = {
        row[:3]: row.area_share
        for row in overlay_counties_on_grid(spark, medium).collect()
    }
    assert actual == pytest.approx(clipped_shares, abs=1e-9)


def test_allocates_population_and_demand_to_fragments_by_area(
    spark, medium, signed_rings, clipped_shares
):
    areas = {
        county: sum(sign * area(ring) for sign, ring in rings)
        for county, rings in signed_rings.items()
    }
    populations = dict(
        medium.read(spark, "county_shapes")
        .select("county_fips", "population")
        .collect()
    )
    county_respondents = defaultdict(set)
    county_groups = defaultdict(list)
    demand = defaultdict(list)
    for row in respondent_counties(spark, medium).collect():
        county_respondents[row.report_year, row.county_fips].add(row.respondent_id)
    for (year, county), respondents in county_respondents.items():
        county_groups[year, frozenset(respondents)].append(county)
    for row in split_territory_overlaps(spark, medium).collect():
        demand[row.report_year, row.piece_id] += (
            [] if row.demand_mwh is None else [row.demand_mwh]
        )

    def compute_expected_fragment(year: int, county: str, share: float) -> tuple:
        piece_counties = county_groups.get(
            (year, frozenset(county_respondents.get((year, county), ()))), [None]
        )
        fragment_area = share * areas[county]
        amounts = demand.get((year, min(piece_counties)))
        mwh = (
            sum(amounts)
            * fragment_area
            / sum(areas.get(fips, 0) for fips in piece_counties)
            if amounts
            else None
        )
        return (
            min(piece_counties),
            fragment_area,
            populations[county] and populations[county] * share,
            mwh,
        )

    actual = {
        row[:4]: row[4:] for row in overlay_demand_layers(spark, medium).collect()
    }
    assert actual == {
        (year, *cell): pytest.approx(compute_expected_fragment(year, cell[0], share))
        for year in {year for year, _ in demand}
        for cell, share in clipped_shares.items()
    }
    assert any(mwh for *_, mwh in actual.values()) and any(
        piece_id is None for piece_id, *_ in actual.values()
    )


def test_dissolved_areas_match_scanline_reference(spark, medium, signed_rings):
    def estimate_scanline_area(
        rings: list, min_y: float, max_y: float, num_lines: int = 1500
    ) -> float:
        edges = [
            (county, a, b) for county, ring in rings for a, b in zip(ring, ring[1:])
        ]
        width = 0.0
        for y in (
            min_y + (max_y - min_y) * (line + 0.5) / num_lines
            for line in range(num_lines)
        ):
            active, prev_x = set(), 0.0
            crossings = (
                (a[0] + (b[0] - a[0]) * (y - a[1]) / (b[1] - a[1]), county)
                for county, a, b in edges
                if (a[1] > y) != (b[1] > y)
            )
            for x, county in sorted(crossings):
                width = width + (x - prev_x) * bool(active)
                active = active ^ {county}
                prev_x = x
        return width * (max_y - min_y) / num_lines

    counties_by_territory = {}
    for row in compile_territories(spark, medium).collect():
        counties_by_territory.setdefault(row[:3], []).append(row)
    regions = dissolve_territories(spark, medium).collect()
    assert {region[:3] for region in regions} == set(counties_by_territory)
    for region in regions:
        counties = counties_by_territory[region[:3]]
        rings = [
            (row.county_fips, ring)
            for row in counties
            for _, ring in signed_rings.get(row.county_fips, [])
        ]
        assert (region.counties, region.population) == (
            len(counties),
            sum(row.population or 0 for row in counties),
        )
        xs, ys = (
            zip(*(point for _, ring in rings for point in ring))
            if rings
            else ([None], [None])
        )
        assert region[-4:] == (min(xs), min(ys), max(xs), max(ys))
        if rings and region.report_year == 2020:
            assert region.area == pytest.approx(
                estimate_scanline_area(rings, min(ys), max(ys)), rel=0.003
            )


def test_authority_territory_state_filter_is_optional(spark, made_up):
    source = made_up(
        repair_authority_links=[(9, 1, "XA", 2020)],
        load_service_territory=[(1, 2020, "61001", "XA"), (1, 2020, "65031", "XB")],
    )
    for limit_by_state, expected_count in ((True, 1), (False, 2)):
        territories = compile_territories(spark, source, limit_by_state=limit_by_state)
        assert territories.filter("entity_type = 'authority'").count() == expected_count


def test_link_repair_excludes_states_and_reassigns_utilities_of_removed_authorities(
    spark, made_up
):
    links = [
        (1, 10, "XA", 2013),
        (1, 11, "XB", 2013),
        (1, 12, "XA", 2010),
        (2, 3, "XA", 2015),
        (3, 4, "XA", 2015),
        (4, 13, "XB", 2015),
    ]
    source = made_up(
        build_authority_links=links,
        code_rules=[("authority_repair", "1|2010", None, None, 2013.0)],
    )
    repaired = repair_authority_links(
        spark, source, exclude_states=["XB"], remove_authorities=[3, 4]
    )
    assert collect_sorted_rows(repaired.filter("report_year = 2010")) == [
        (1, 10, "XA", 2010, 2013)
    ]
    assert collect_sorted_rows(
        repaired.filter("report_year = 2015").select("authority_id", "utility_id")
    ) == [
        (2, 3),
        (2, 4),
        (2, 13),
    ]
