"""The nearest points to each of many others, without a limit on the distance."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ashfall.functions import present
from ashfall.functions.geo import EARTH_RADIUS_MILES
from ashfall.operators.materialize import materialized
from ashfall.operators.proximity import near_points

FIRST_RADIUS, WIDENING = 1.0, 4.0


def nearest_points(events: DataFrame, points: DataFrame, count: int, *, event_point: tuple[str, str],
                   point: tuple[str, str], rank: str = "site_rank", distance: str = "distance_miles",
                   earth_radius: float = EARTH_RADIUS_MILES) -> DataFrame:
    """Each event with its ``count`` nearest distinct ``points``, numbered by distance.

    All events are first matched with the points within a mile.  Those that find enough
    are done, since no other point can be nearer; the rest search four times as far,
    until the whole globe is covered.  A search thus meets only about as many points
    as it needs, wherever they are dense or sparse.  Column names of the two sides
    must not overlap.  Events without coordinates have no rows.
    """
    points = materialized(points.where(present(point[0]) & present(point[1])).select(*point).distinct(), "points")
    wanted = min(count, points.count())
    waiting = materialized(events.where(present(event_point[0]) & present(event_point[1]))
                           .withColumn("_event", F.monotonically_increasing_id()), "events")
    columns = [*events.columns, rank, *point, distance]
    found = [waiting.where("false").select(*events.columns, F.lit(0).alias(rank), *[F.lit(0.0).alias(c) for c in point],
                                           F.lit(0.0).alias(distance))]
    order = Window.partitionBy("_event").orderBy(distance, *point)
    # Half the globe's girth, and a little more for rounding.
    farthest, radius = math.pi * earth_radius * 1.001, FIRST_RADIUS
    while wanted and not waiting.isEmpty():
        near = near_points(waiting, points, left_point=event_point, right_point=point, radius=min(radius, farthest),
                           earth_radius=earth_radius, distance=distance)
        ranked = materialized(near.withColumn(rank, F.row_number().over(order)).where(F.col(rank) <= wanted), "nearest")
        done = ranked.where(F.col(rank) == wanted).select("_event")
        found.append(ranked.join(done, "_event", "left_semi").select(*columns))
        if radius >= farthest:
            break
        waiting = materialized(waiting.join(done, "_event", "left_anti"), "events")
        radius *= WIDENING
    return reduce(DataFrame.unionByName, found)
