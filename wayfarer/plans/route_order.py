"""Shorter visiting orders for planned routes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.geo import EARTH_RADIUS_KM, is_valid_point

SMALLEST_GAIN_KM = 0.0005  # shorter by less than this is not worth another change
STOPS_AT_ONCE = 20_000  # of routes that are worked on together


def _length_km(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    """Haversine length of the path through the points of each row, given in degrees."""
    la, lo = np.radians(latitude), np.radians(longitude)
    a = np.sin(np.diff(la) / 2) ** 2 + np.cos(la[..., :-1]) * np.cos(la[..., 1:]) * np.sin(np.diff(lo) / 2) ** 2
    return (2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1.0, np.sqrt(a)))).sum(axis=-1)


def _away_km(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Great-circle distance between unit vectors, whose three parts lie along the first axis."""
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1.0, np.sqrt(((points - others) ** 2).sum(axis=0)) / 2))


def _along_tree(points: np.ndarray) -> np.ndarray:
    """The stops of each route in the order in which a walk from the first one meets
    them along the shortest tree that joins all: at most twice the shortest path."""
    _, routes, n = points.shape
    row = np.arange(routes)
    near, parent = np.full((routes, n), np.inf), np.zeros((routes, n), dtype=int)
    left = np.ones((routes, n), dtype=bool)
    at, joined = np.zeros(routes, dtype=int), []
    for _ in range(n - 1):
        left[row, at] = False
        away = _away_km(points, points[:, row, at][:, :, None])
        closer = left & (away < near)
        near, parent = np.where(closer, away, near), np.where(closer, at[:, None], parent)
        at = np.argmin(np.where(left, near, np.inf), axis=1)
        joined.append((at, parent[row, at]))
    # A stop's branch takes as many places as it has stops, after those that joined its parent before.
    size, place, free = np.ones((routes, n), dtype=int), np.zeros((routes, n), dtype=int), np.ones((routes, n), dtype=int)
    for stop, above in reversed(joined):
        size[row, above] += size[row, stop]
    for stop, above in joined:
        place[row, stop] = free[row, above]
        free[row, above] += size[row, stop]
        free[row, stop] = place[row, stop] + 1
    return np.argsort(place, axis=1)


def shorter_orders(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    """For each row, a route, the positions of its stops in a short order that
    starts with the first one.

    Starts from the given order or from the walk along the shortest tree,
    whichever is shorter, and reverses runs of stops until no reversal saves
    anything worth it.  Memory grows with the stops, time with the square of a
    route's stops.  Routes of equal length take each step together.
    """
    la, lo = np.radians(latitude), np.radians(longitude)
    points = np.stack([np.cos(la) * np.cos(lo), np.cos(la) * np.sin(lo), np.sin(la)])
    tree, n = _along_tree(points), latitude.shape[1]
    shorter = _length_km(np.take_along_axis(latitude, tree, 1), np.take_along_axis(longitude, tree, 1)) < (
        _length_km(latitude, longitude) - SMALLEST_GAIN_KM)
    orders = np.where(shorter[:, None], tree, np.arange(n))
    place, open_routes = np.arange(n), np.arange(len(orders))
    while len(open_routes):
        order = orders[open_routes]
        path = np.take_along_axis(points[:, open_routes], order[None], 2)
        improved = np.zeros(len(order), dtype=bool)
        for i in range(1, n - 1):
            # Reversing i..j replaces the leg into i and, unless j is last, the one out of j.
            gain = -_away_km(path[:, :, i:], path[:, :, i - 1:i])
            gain -= gain[:, :1].copy()
            gain[:, :-1] += _away_km(path[:, :, i + 1:], path[:, :, i:-1]) - _away_km(path[:, :, i + 1:], path[:, :, i:i + 1])
            j = np.argmax(gain, axis=1)
            change = np.flatnonzero(gain[np.arange(len(j)), j] > SMALLEST_GAIN_KM)
            if len(change):
                last = i + j[change, None]
                turned = np.where((place >= i) & (place <= last), i + last - place, place)
                order[change] = np.take_along_axis(order[change], turned, 1)
                path[:, change] = np.take_along_axis(path[:, change], turned[None], 2)
                improved[change] = True
        orders[open_routes] = order
        open_routes = open_routes[improved]
    return orders


def shorter_order(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    """``shorter_orders`` of a single route."""
    return shorter_orders(latitude[None], longitude[None])[0]


def _suggest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for routes in batches:
        for n, alike in routes.groupby(routes["ids"].map(len)):
            at_once = max(1, STOPS_AT_ONCE // n)
            for start in range(0, len(alike), at_once):
                some = alike.iloc[start:start + at_once]
                ids, latitude, longitude = (np.stack(some[c].tolist()) for c in ("ids", "latitudes", "longitudes"))
                order = shorter_orders(latitude, longitude)
                suggested = _length_km(np.take_along_axis(latitude, order, 1), np.take_along_axis(longitude, order, 1))
                yield pd.DataFrame({"route_id": some["route_id"].to_numpy(), "planned_km": _length_km(latitude, longitude),
                                    "suggested_km": suggested, "stop_ids": list(np.take_along_axis(ids, order, 1))})


def suggest_shorter_routes(route_details: DataFrame) -> DataFrame:
    """A visiting order for the stops of each route that keeps the first one first.

    ``suggested_km`` is never above ``planned_km`` and at most twice the
    shortest possible.  Replayed rows count once.  Stops without a point are left
    out, and so are routes with fewer than two stops that have one.  A
    route is one traveller's plan: its stops meet in one task, as three numbers
    each.
    """
    stop = F.struct("order", "id", "latitude", "longitude")
    # The work on a route is long beside its few bytes: a number given here keeps
    # adaptive execution from joining small partitions into a few slow tasks.
    tasks = int(route_details.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stops = (route_details.where(is_valid_point("latitude", "longitude"))
             .select("route_id", "order", "id", "latitude", "longitude").repartition(tasks, "route_id")
             .groupBy("route_id").agg(F.array_sort(F.collect_set(stop)).alias("stops"))
             .where(F.size("stops") >= 2)
             .select("route_id", F.col("stops.id").alias("ids"), F.col("stops.latitude").alias("latitudes"),
                     F.col("stops.longitude").alias("longitudes")))
    return stops.mapInPandas(_suggest, "route_id bigint, planned_km double, suggested_km double, stop_ids array<bigint>")
