"""Pure-Python planar geometry helpers used to verify the spatial operators."""

type Ring = list[tuple[float, float]]


def square(x: float, y: float, side: float) -> Ring:
    """Return a square as an open, counterclockwise ring."""
    return [(x, y), (x + side, y), (x + side, y + side), (x, y + side)]


def shape(*polygons: list[Ring]) -> list:
    """Build a `geometry` column value from the given polygons, closing each ring."""
    return [
        [[{"x": x, "y": y} for x, y in [*ring, ring[0]]] for ring in rings]
        for rings in polygons
    ]


def _edges(ring: Ring):
    return zip(ring, ring[1:] + ring[:1])


def area(ring: Ring) -> float:
    return abs(sum((x1 - x0) * (y0 + y1) for (x0, y0), (x1, y1) in _edges(ring))) / 2


def clipped_area(ring: Ring, clip_ring: Ring) -> float:
    """Return the area of `ring` clipped to `clip_ring`, which must be convex and counterclockwise."""
    for (ax, ay), (bx, by) in _edges(clip_ring):
        clipped = []
        for start, end in _edges(ring):
            start_cross, end_cross = (
                (bx - ax) * (y - ay) - (by - ay) * (x - ax) for x, y in (start, end)
            )
            if start_cross >= 0:
                clipped.append(start)
            if start_cross * end_cross < 0:
                clipped.append(
                    tuple(
                        a + (b - a) * start_cross / (start_cross - end_cross)
                        for a, b in zip(start, end)
                    )
                )
        ring = clipped
    return area(ring)
