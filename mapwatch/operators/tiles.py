"""Which tiles of the Web Mercator pyramid real map requests ask for."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapwatch.functions.text import evaluated_once
from mapwatch.operators.common import spread_by
from mapwatch.operators.loadtest import EARTH_RADIUS_M

HALF_WORLD_M = math.pi * EARTH_RADIUS_M
TILE_PIXELS = 256
MAX_ZOOM = 19
LARGEST_IMAGE = 4096
MERCATOR = ("102100", "3857")


def tile_seed_plan(replay: DataFrame) -> DataFrame:
    """``service, zoom, x, y, requests``: the tiles that export requests cover, with their demand.

    ``replay`` is the output of :func:`mapwatch.operators.loadtest.export_replay_requests`.
    A request asks for the zoom whose resolution is nearest to its own, and there for every
    tile that its box overlaps by more than half a pixel both ways. x counts from the west
    and y from the north. Parts of a box outside the world ask for nothing.

    Requests for the same rectangle of tiles are counted before it is unfolded into tiles.
    """
    box = F.transform(F.split("bbox", ","), lambda v: v.cast("double"))
    rows = evaluated_once(replay.filter(F.col("bboxsr").isin(*MERCATOR)), "_box", box).select(
        "service", "width", "height", *[F.get("_box", n).alias(side) for n, side in enumerate(("west", "south", "east", "north"))]
    )
    rows = rows.filter(
        F.col("width").between(1, LARGEST_IMAGE) & F.col("height").between(1, LARGEST_IMAGE)
        & (F.col("west") < F.col("east")) & (F.col("south") < F.col("north"))
    )
    resolution = F.greatest(
        F.try_divide(F.col("east") - F.col("west"), "width"), F.try_divide(F.col("north") - F.col("south"), "height")
    )
    nearest = F.floor(F.log2(F.try_divide(F.lit(2 * HALF_WORLD_M / TILE_PIXELS), resolution)) + 0.5)
    rows = evaluated_once(rows, "zoom", F.least(F.greatest(nearest, F.lit(0)), F.lit(MAX_ZOOM)).cast("int"))
    count = F.pow(F.lit(2.0), "zoom")
    # Edges of the box in tiles from the north-west corner of the world, within the world.
    at = lambda metres: F.least(F.greatest(metres / (2 * HALF_WORLD_M) * count, F.lit(0.0)), count)
    edges = {
        "x": (at(F.col("west") + HALF_WORLD_M), at(F.col("east") + HALF_WORLD_M)),
        "y": (at(HALF_WORLD_M - F.col("north")), at(HALF_WORLD_M - F.col("south"))),
    }
    least = 0.5 / TILE_PIXELS
    covered = rows.select(
        "service", "zoom", *[F.when(b - a > least, F.floor(a + least)).cast("int").alias(f"{axis}1") for axis, (a, b) in edges.items()],
        *[(F.ceil(b - least) - 1).cast("int").alias(f"{axis}2") for axis, (_, b) in edges.items()],
    ).filter((F.col("x1") <= F.col("x2")) & (F.col("y1") <= F.col("y2")))
    kind = F.element_at(F.split("service", "/"), -1)
    named = F.when(F.lower(kind) == "mapserver", "MapServer").otherwise("ImageServer")
    service = F.concat_ws("/", F.slice(F.split("service", "/"), 1, 2), named)
    wanted = covered.groupBy(service.alias("service"), "zoom", "x1", "x2", "y1", "y2").agg(F.count(F.lit(1)).alias("requests"))
    tiles = wanted.select("service", "zoom", F.explode(F.sequence("x1", "x2")).alias("x"), "y1", "y2", "requests").select(
        "service", "zoom", "x", F.explode(F.sequence("y1", "y2")).alias("y"), "requests"
    )
    return tiles.groupBy("service", "zoom", "x", "y").agg(F.sum("requests").alias("requests"))


def write_seed_lists(tiles: DataFrame, path: str) -> None:
    """One folder of comma-separated ``zoom,x,y,requests`` lines for each service, in a new folder ``path``."""
    spread_by(tiles, "service").write.mode("errorifexists").partitionBy("service").csv(path)
