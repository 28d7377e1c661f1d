"""Cuts polygons to a box.

A polygon is a list of closed rings, ring 0 the shell and the rest holes. It is cut at
one side of the box after the other. Where its rings cross a side, the crossings in order
lead into the polygon and out again, so each two of them are joined along the side. A
cut polygon may fall into several, and a hole that a side meets becomes part of a shell.
"""

from __future__ import annotations

Point = tuple[float, float]
Ring = list[Point]


def signed_area(ring: Ring) -> float:
    """The shoelace formula from the ring's first vertex."""
    (x0, y0) = ring[0]
    return sum((a[0] - x0) * (b[1] - y0) - (b[0] - x0) * (a[1] - y0) for a, b in zip(ring, ring[1:])) / 2


def contains(ring: Ring, point: Point) -> bool:
    """Whether a point lies inside a ring, by the parity of its crossings."""
    x, y = point
    crossed = [a[0] + (y - a[1]) * (b[0] - a[0]) / (b[1] - a[1]) for a, b in zip(ring, ring[1:]) if (a[1] > y) != (b[1] > y)]
    return sum(x < at for at in crossed) % 2 == 1


def _chains(ring: Ring, axis: int, limit: float, sign: int) -> list[Ring] | None:
    """The stretches of a ring beyond ``limit``, each from side to side; None if all of it is."""
    inside = [sign * (p[axis] - limit) > 0 for p in ring[:-1]]
    if all(inside):
        return None
    if not any(inside):
        return []
    start = inside.index(False)
    points = ring[start:-1] + ring[: start + 1]
    held = inside[start:] + inside[: start + 1]
    chains: list[Ring] = []
    for a, b, a_in, b_in in zip(points, points[1:], held, held[1:]):
        if a_in != b_in:
            share = (limit - a[axis]) / (b[axis] - a[axis])
            along = a[1 - axis] + share * (b[1 - axis] - a[1 - axis])
            crossing = (limit, along) if axis == 0 else (along, limit)
            if b_in:
                chains.append([crossing, b])
            else:
                chains[-1].append(crossing)
        elif b_in:
            chains[-1].append(b)
    return chains


def _cut(shells: list[Ring], holes: list[Ring], axis: int, limit: float, sign: int) -> tuple[list[Ring], list[Ring]]:
    """Keep what lies beyond ``limit`` on an axis, above it for a positive ``sign``."""
    kept: tuple[list[Ring], list[Ring]] = ([], [])
    chains: list[Ring] = []
    for rings, whole in zip((shells, holes), kept):
        for ring in rings:
            found = _chains(ring, axis, limit, sign)
            if found is None:
                whole.append(ring)
            else:
                chains += found
    ends = sorted(((chain[end][1 - axis], n, end) for n, chain in enumerate(chains) for end in (0, -1)))
    partner = {}
    for (_, *one), (_, *other) in zip(ends[::2], ends[1::2]):
        partner[tuple(one)], partner[tuple(other)] = tuple(other), tuple(one)
    left = set(range(len(chains)))
    while left:
        n, end, ring = min(left), 0, []
        while n in left:
            left.remove(n)
            ring += chains[n] if end == 0 else chains[n][::-1]
            n, end = partner[n, -1 if end == 0 else 0]
        kept[0].append([*ring, ring[0]])
    return kept


def cut_to_box(polygon: list[Ring], box: tuple[float, float, float, float]) -> list[tuple[float, list[Ring]]]:
    """What is left of a polygon inside (south, north, west, east): polygons with their areas."""
    south, north, west, east = box
    shells, holes = polygon[:1], polygon[1:]
    for axis, limit, sign in ((0, west, 1), (0, east, -1), (1, south, 1), (1, north, -1)):
        # Lying on a side is as good as lying inside, if nothing reaches beyond it.
        if any(sign * (p[axis] - limit) < 0 for ring in shells for p in ring):
            shells, holes = _cut(shells, holes, axis, limit, sign)
    out = []
    for shell in shells:
        own = holes if len(shells) == 1 else [h for h in holes if sum(contains(shell, p) for p in h) * 2 > len(h)]
        area = abs(signed_area(shell)) - sum(abs(signed_area(h)) for h in own)
        if area > 0:
            out.append((area, [shell, *own]))
    return out
