"""Simplified shapes made up for the test: neighbours keep one common border."""

import numpy as np
import pytest

from spendscope.operators.borders import simplify_shared_borders


def wavy(a, b, seed, n=40):
    """A ragged line from a to b."""
    rng = np.random.default_rng(seed)
    line = np.linspace(a, b, n)
    line[1:-1] += rng.normal(0, .004, (n - 2, 2))
    return line.tolist()


def edges(geometry):
    return {frozenset([tuple(a), tuple(b)]) for part in geometry for ring in part for a, b in zip(ring, ring[1:])}


@pytest.fixture(scope="module")
def shapes():
    # Two cells of a grid side by side, one above both, and an island that fills a hole of the last.
    corners = {"a": (0, 0), "b": (1, 0), "c": (2, 0), "d": (0, 1), "e": (1, 1), "f": (2, 1), "g": (0, 2), "h": (2, 2)}
    line = lambda s, t, seed: wavy(corners[s], corners[t], seed)
    ab, bc, be, ad, de, ef, cf, dg, gh, fh = (line(*names, i) for i, names in enumerate(
        ["ab", "bc", "be", "ad", "de", "ef", "cf", "dg", "gh", "fh"]))
    turn = np.linspace(0, 2 * np.pi, 80)[:-1]
    island = np.column_stack([1 + .2 * np.cos(turn), 1.5 + .2 * np.sin(turn)]).tolist()
    island.append(island[0])
    join = lambda *lines: [p for one in lines for p in one[:-1]] + [lines[0][0]]
    moved = np.roll(np.array(island[:-1]), 17, axis=0).tolist()
    return {1: [[join(ab, be, de[::-1], ad[::-1])]], 2: [[join(bc, cf, ef[::-1], be[::-1])]],
            3: [[join(de, ef, fh, gh[::-1], dg[::-1]), [*moved, moved[0]][::-1]]], 4: [[island]]}


def test_neighbours_still_meet(spark, shapes):
    given = spark.createDataFrame([(i, [[[list(map(float, p)) for p in ring] for ring in part] for part in g]) for i, g in shapes.items()],
                                  "area_id long, geometry array<array<array<array<double>>>>")
    found = {r.area_id: r for r in simplify_shared_borders(given, 0.02).collect()}
    assert all(r.n_left < r.n_vertices / 3 for r in found.values())
    borders = {i: edges(r.geometry) for i, r in found.items()}
    assert all(ring[0] == ring[-1] and len(ring) >= 4 for r in found.values() for part in r.geometry for ring in part)
    # Each inner line belongs to two shapes, each outer one to a single shape.
    assert borders[1] & borders[2] and borders[1] & borders[3] and borders[2] & borders[3]
    assert borders[4] <= borders[3]
    outer = [e for i in borders for e in borders[i] if sum(e in b for b in borders.values()) == 1]
    assert all(min(abs(v - w) for v in (0, 2) for w in p) < .05 for edge in outer for p in edge)
    exact = {r.area_id: r for r in simplify_shared_borders(given, 0.0).collect()}
    assert all(edges(exact[i].geometry) == edges(shapes[i]) for i in shapes)
