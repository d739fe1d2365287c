"""Places where posts gather, against a comparison of all points with each other."""

from __future__ import annotations

import math
import random

import pytest

from tagstream.operators import places
from tagstream.operators.places import gathering_places
from tagstream.schemas import GEOTAG


def metres(a, b):
    (p, m), (q, n) = (map(math.radians, x) for x in (a, b))
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - n) / 2) ** 2)))


def brute_force(rows, radius, least):
    valid = [r for r in rows if r[3] is not None and r[4] is not None and abs(r[3]) <= 90 and abs(r[4]) <= 180]
    near = {r[0]: [o for o in valid if metres(r[3:], o[3:]) <= radius] for r in valid}
    dense = {r[0]: r for r in valid if len(near[r[0]]) >= least}
    found, seen = set(), set()
    for start in sorted(dense):
        if start in seen:
            continue
        place, todo = {start}, [start]
        while todo:
            new = {o[0] for o in near[todo.pop()] if o[0] in dense} - place
            place |= new
            todo += new
        seen |= place
        found.add((start, *dense[start][3:], len(place), len({dense[i][1] for i in place})))
    return found


def crowd(chance, centre, n, spread):
    """Made-up points around a centre, as far apart in degrees of longitude as in metres."""
    lat, lon = centre
    wide = min(spread / max(math.cos(math.radians(lat)), 1e-6), 180)
    points = [(min(lat + chance.gauss(0, spread), 90.0), lon + chance.uniform(-wide, wide)) for _ in range(n)]
    return [(a, (o + 180) % 360 - 180) for a, o in points]


@pytest.mark.parametrize(("seed", "least", "crowded_one_in"), [(1, 10, 50), (2, 4, 1), (3, 2, 1000)])
def test_places_match_a_comparison_of_all_points(spark, monkeypatch, seed, least, crowded_one_in):
    monkeypatch.setattr(places, "CROWDED_ONE_IN", crowded_one_in)
    chance = random.Random(seed)
    points = [(0.0, 0.0)] * 12 + [(50.0, 180.0), (50.0, -180.0)] * 3
    points += [p for centre in [(50.0, 179.9995), (89.9995, 10.0), (-33.0, 18.0)] for p in crowd(chance, centre, 120, 0.002)]
    points += [(10.0, 20.0 + i * 0.0017 + chance.uniform(0, 0.0002)) for i in range(60) for _ in range(3)]  # a street with gaps near the radius
    points += [(None, 1.0), (1.0, None), (math.nan, 0.0), (0.0, math.nan), (91.0, 0.0), (0.0, -180.5), (-90.0, 5.0), (-90.0, 77.0)]
    chance.shuffle(points)
    rows = [(i, chance.randrange(40), None, *p) for i, p in enumerate(points)]
    found = gathering_places(spark.createDataFrame(rows, GEOTAG), 200, least).collect()
    assert {tuple(r) for r in found} == brute_force(rows, 200, least) and len(found) > 3
