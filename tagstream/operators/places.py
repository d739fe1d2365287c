"""Places where posts gather: dense groups of the points that posts were sent from.

Points are taken as positions in space, in metres from the centre of the
earth, so neither the date line nor the poles are special.  Space is cut into
cubes whose points are all within the radius of each other.  A cube with
enough points is therefore dense as a whole, and a place is a set of linked
cubes; pairs of points inside a crowd are never looked at.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.operators.components import components
from tagstream.session import ensure_checkpoint_dir

EARTH_METRES = 6_371_000.0
AXES = ("x", "y", "z")

#: Bits of a cube's number for each axis.
AXIS_BITS = 21

#: A cube with more than one in so many points is dealt to several tasks; there are at most so many.
CROWDED_ONE_IN = 1000
SHARES = 32

#: Each round of the search for links cuts boxes into so many parts along each axis.
CUTS = 4


def _positions(geotags: DataFrame, side: float) -> DataFrame:
    """The points with a valid position, their place in space and the number of their cube."""
    valid = geotags.filter(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    lat, lon = F.radians("lat"), F.radians("lon")
    space = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    placed = valid.select("geotag_id", "user_id", "lat", "lon", *((v * EARTH_METRES).alias(a) for a, v in space.items()))
    cube = F.lit(0).cast("bigint")
    for axis in AXES:
        cube = F.shiftleft(cube, AXIS_BITS) + F.floor(F.col(axis) / side) + (1 << AXIS_BITS - 1)
    return placed.withColumn("cube", cube)


def _around(cubes: DataFrame, side: float, reach: float) -> DataFrame:
    """Each cube with the numbers (``other``) of all cubes on the earth's surface that may hold points within reach."""
    far = math.ceil(reach / side)
    steps = [s for s in product(range(-far, far + 1), repeat=3) if sum(max(abs(d) - 1, 0) ** 2 for d in s) * side**2 <= reach**2]
    numbers = [sum(d << AXIS_BITS * (2 - i) for i, d in enumerate(s)) for s in steps]
    pairs = cubes.withColumn("step", F.explode(F.lit(numbers).cast("array<bigint>"))).withColumn("other", F.col("cube") + F.col("step")).drop("step")
    middle = [F.shiftright("other", AXIS_BITS * i).bitwiseAND((1 << AXIS_BITS) - 1) - (1 << AXIS_BITS - 1) + 0.5 for i in range(3)]
    height = F.sqrt(sum((m * m for m in middle), F.lit(0.0))) * side
    return pairs.filter(F.abs(height - EARTH_METRES) <= side)


def _apart(a: str, b: str) -> Column:
    """The squared distance between two points given as structs."""
    return sum(((F.col(f"{a}.{c}") - F.col(f"{b}.{c}")) * (F.col(f"{a}.{c}") - F.col(f"{b}.{c}")) for c in AXES), F.lit(0.0))


def _dense(points: DataFrame, side: float, reach: float, least: int) -> DataFrame:
    """The points with at least ``least`` points in reach, themselves included."""
    cubes = points.groupBy("cube").agg(F.count("*").alias("n")).checkpoint()
    total = cubes.agg(F.sum("n")).first()[0] or 0
    crowded = [r["cube"] for r in cubes.filter((F.col("n") >= least) & (F.col("n") * CROWDED_ONE_IN > total)).collect()]
    is_crowded = F.col("cube").isin(crowded)
    rest = points.filter(~is_crowded).join(cubes, "cube")
    full = points.filter(is_crowded).unionByName(rest.filter(F.col("n") >= least).drop("n"))

    # Fewer than `least` points of a cube ask around, so the askers at any cube are few.
    asking = rest.filter(F.col("n") < least).select("cube", F.col("geotag_id").alias("asker"), F.struct(*AXES).alias("here"))
    asked = _around(asking, side, reach).select(F.col("other").alias("cube"), "asker", "here")
    shares = F.when(is_crowded, F.sequence(F.lit(0), F.lit(SHARES - 1))).otherwise(F.array(F.lit(0)))
    share = F.when(is_crowded, F.pmod(F.xxhash64("geotag_id"), F.lit(SHARES)).cast("int")).otherwise(0)
    there = points.select("cube", share.alias("share"), F.struct(*AXES).alias("there"))
    met = there.join(asked.withColumn("share", F.explode(shares)), ["cube", "share"]).filter(_apart("here", "there") <= reach**2)
    enough = met.groupBy("asker").agg(F.count("*").alias("n")).filter(F.col("n") >= least)
    return full.unionByName(points.join(enough.select(F.col("asker").alias("geotag_id")), "geotag_id", "left_semi"))


def _boxes(points: DataFrame, end: str) -> DataFrame:
    """The box around the points of each part of a cube, and one of its points."""
    sides = [f(a).alias(f"{n}_{a}") for a in AXES for n, f in (("low", F.min), ("high", F.max))]
    found = points.groupBy("cube", "whole", "part").agg(*sides, F.min(F.struct(*AXES)).alias("point"))
    box = F.struct(*(f"{n}_{a}" for a in AXES for n in ("low", "high")))
    return found.select(*(F.col(c).alias(f"{c}_{end}") for c in ("cube", "whole", "part", "point")), box.alias(f"box_{end}"))


def _links(dense: DataFrame, side: float, reach: float) -> DataFrame:
    """Pairs of cubes (``a``, ``b``) of which some dense points are in reach of each other.

    Boxes around points decide most pairs: one point of each in reach makes a
    link, and boxes too far apart make none.  Those left are cut into smaller
    boxes, down to single positions if need be.
    """
    cubes = dense.select("cube").distinct()
    pairs = _around(cubes, side, reach).filter("cube < other").join(cubes.select(F.col("cube").alias("other")), "other")
    open_pairs = pairs.select(F.col("cube").alias("cube_a"), F.col("other").alias("cube_b"), F.col("cube").alias("whole_a"), F.col("other").alias("whole_b"))
    gap = F.lit(0.0)
    for a in AXES:
        between = F.greatest(F.lit(0.0), F.col(f"box_a.low_{a}") - F.col(f"box_b.high_{a}"), F.col(f"box_b.low_{a}") - F.col(f"box_a.high_{a}"))
        gap = gap + between * between
    whole, part, size, links = F.col("cube"), F.col("cube"), side, None
    while True:
        parts = dense.withColumns({"whole": whole, "part": part})
        tried = open_pairs.join(_boxes(parts, "a"), ["cube_a", "whole_a"]).join(_boxes(parts, "b"), ["cube_b", "whole_b"]).filter(gap <= reach**2)
        tried = tried.select("cube_a", "cube_b", "part_a", "part_b", (_apart("point_a", "point_b") <= reach**2).alias("linked")).checkpoint()
        found = tried.filter("linked").select("cube_a", "cube_b").distinct()
        links = found if links is None else links.unionByName(found)
        open_pairs = tried.join(found, ["cube_a", "cube_b"], "left_anti").select("cube_a", "cube_b", F.col("part_a").alias("whole_a"), F.col("part_b").alias("whole_b"))
        if open_pairs.isEmpty():
            return links.select(F.col("cube_a").alias("a"), F.col("cube_b").alias("b"))
        size /= CUTS
        # Parts that share a number by chance only make a larger box.
        whole, part = part, F.xxhash64(*(F.floor(F.col(a) / size) for a in AXES))


def gathering_places(geotags: DataFrame, radius: float = 200.0, least: int = 10) -> DataFrame:
    """Places where points lie close together: place_id, lat, lon, points, authors.

    A point is dense with ``least`` points, itself included, at most ``radius``
    metres away; chains of dense points so close to each other make one place.
    It is named after its smallest geotag_id, whose position it takes.  Points
    without a valid position are left out.  ``radius`` is at least 20 metres.
    """
    if radius < 20:
        raise ValueError("radius must be at least 20 metres")
    ensure_checkpoint_dir(geotags.sparkSession)
    # Straight through the earth, two points at the radius are this far apart.
    reach = 2 * EARTH_METRES * math.sin(radius / (2 * EARTH_METRES))
    side = reach / math.sqrt(3) * (1 - 1e-6)
    dense = _dense(_positions(geotags, side), side, reach, least).checkpoint()
    roots = components(_links(dense, side, reach)).select(F.col("node").alias("cube"), "root")
    place = F.coalesce("root", "cube").alias("place")

    named = F.min(F.struct("geotag_id", "lat", "lon")).alias("first")
    crowds = dense.groupBy("cube").agg(named, F.count("*").alias("points")).join(roots, "cube", "left")
    places = crowds.groupBy(place).agg(F.min("first").alias("first"), F.sum("points").alias("points"))
    people = dense.select("cube", "user_id").distinct().join(roots, "cube", "left").groupBy(place).agg(F.count_distinct("user_id").alias("authors"))
    return places.join(people, "place").select(F.col("first.geotag_id").alias("place_id"), "first.lat", "first.lon", "points", "authors")
