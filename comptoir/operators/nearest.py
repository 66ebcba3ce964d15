"""Nearest neighbours on the globe, exact and at any distance.

Points are sorted along a curve that keeps neighbours together and cut into blocks, each with the
box that holds it. A query needs only the blocks whose box is no farther than the farthest corner
of any other; the boxes are few and known to every task, so queries go straight to their blocks.
Positions are points of the unit sphere in space, where neither poles nor the date line need care.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import stored

EARTH_RADIUS_M = 6_371_000.0
#: Points of a block, unless this would make more blocks than every task can know.
BLOCK_POINTS, MAX_BLOCKS = 256, 65_536
NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def degrees(text: Column, limit: float) -> Column:
    """Decimal degrees written as text; null if the text is no number or lies beyond ``limit`` either way."""
    trimmed = F.trim(text.cast("string"))
    value = F.when(trimmed.rlike(NUMBER), trimmed.try_cast("double"))
    return F.when(value.between(-limit, limit), value)


def _on_sphere(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    latitude, longitude = np.radians(latitude), np.radians(longitude)
    return np.stack([np.cos(latitude) * np.cos(longitude), np.cos(latitude) * np.sin(longitude), np.sin(latitude)], axis=-1)


def great_circle_m(latitude_a: np.ndarray, longitude_a: np.ndarray, latitude_b: np.ndarray, longitude_b: np.ndarray) -> np.ndarray:
    """Distance in metres over the surface; accurate for near points too."""
    a, b = np.radians(latitude_a), np.radians(latitude_b)
    half = np.sin((a - b) / 2) ** 2 + np.cos(a) * np.cos(b) * np.sin(np.radians(longitude_a - longitude_b) / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(half, 1)))


def _curve_place(latitude: Column, longitude: Column) -> Column:
    """Place of a position on a Z-shaped curve: the bits of its latitude and longitude in turn."""

    def spread(value: Column) -> Column:
        for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
            value = value.bitwiseOR(F.shiftleft(value, shift)).bitwiseAND(F.lit(mask))
        return value

    rows, columns = (F.floor((x + limit) / (2 * limit) * ((1 << 30) - 1)).cast("long") for x, limit in ((latitude, 90), (longitude, 180)))
    return F.shiftleft(spread(rows), 1).bitwiseOR(spread(columns))


_BLOCK = "block long, ids array<string>, places binary, low array<double>, high array<double>"


def _tiles(spots: np.ndarray, size: int) -> list[np.ndarray]:
    """Indexes of ``spots`` in groups of at most ``size``, halved across the widest side so that their boxes hardly overlap."""
    rest, tiles = [np.arange(len(spots))], []
    while rest:
        part = rest.pop()
        if len(part) <= size:
            tiles.append(part)
            continue
        own, half = spots[part], -(-len(part) // size) // 2 * size
        part = part[np.argpartition(own[:, np.ptp(own, axis=0).argmax()], half)]
        rest += [part[:half], part[half:]]
    return tiles


def _blocks(points: DataFrame, size: int) -> DataFrame:
    """``points`` (id, latitude, longitude) in blocks of at most ``size`` neighbours, with their boxes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            places = np.stack([batch[c].to_numpy() for c in ("latitude", "longitude")], axis=1)
            spots = _on_sphere(places[:, 0], places[:, 1])
            tiles = _tiles(spots, size)
            columns = [
                pa.array(range(number, number + len(tiles)), pa.int64()),
                pa.array([batch["id"].take(pa.array(t)).to_pylist() for t in tiles], pa.list_(pa.string())),
                pa.array([places[t].tobytes() for t in tiles], pa.binary()),
                *(pa.array([f(spots[t], axis=0) for t in tiles], pa.list_(pa.float64())) for f in (np.min, np.max)),
            ]
            number += len(tiles)
            yield pa.record_batch(columns, names=["block", "ids", "places", "low", "high"])

    points = points.withColumn("curve", _curve_place(F.col("latitude"), F.col("longitude")))
    return points.repartitionByRange("curve", "id").sortWithinPartitions("curve", "id").drop("curve").mapInArrow(cut, _BLOCK)


def _bounds(low: np.ndarray, high: np.ndarray, box_low: np.ndarray, box_high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared least and greatest distance between what lies in one box and in others; rounding never makes the range too small."""
    gap = np.maximum(np.maximum(box_low - high, low - box_high), 0)
    reach = np.maximum(box_high - low, high - box_low)
    return (gap**2).sum(axis=-1) * (1 - 1e-9) - 1e-15, (reach**2).sum(axis=-1) * (1 + 1e-9) + 1e-15


_ASKED = "block long, asked array<string>, from binary, others array<long>"
_FOUND = "asked array<string>, from binary, others array<long>, nearest array<string>, distance array<double>"


def nearest_points(queries: DataFrame, points: DataFrame) -> DataFrame:
    """For every query (id, latitude, longitude) the nearest of the ``points``: id, nearest_id, distance_m.

    Positions are degrees as doubles, none null. Of equally near points one is taken. Without
    points the result is empty. Points that share a position count once, so no place is too crowded
    to be cut; of more than ``BLOCK_POINTS * MAX_BLOCKS`` positions, blocks hold more.

    A query goes to one block first. What it finds there is so near that few other blocks can hold
    anything nearer, and only these are searched too.
    """
    points = points.groupBy("latitude", "longitude").agg(F.min("id").alias("id"))
    points = stored(points.select("id", "latitude", "longitude"), "points")
    blocks = stored(_blocks(points, max(BLOCK_POINTS, math.ceil(points.count() / MAX_BLOCKS))), "point-blocks")
    boxes = blocks.select("block", "low", "high").toArrow()
    number, low, high = boxes["block"].to_numpy(), *(np.array(boxes[c].to_pylist(), float).reshape(-1, 3) for c in ("low", "high"))
    sent = queries.sparkSession.sparkContext.broadcast((number, low, high))

    def asking(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.list_(pa.string()), pa.binary(), pa.list_(pa.int64()))
        return pa.record_batch([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], names=["block", "asked", "from", "others"])

    def aim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, low, high = sent.value
        for batch in batches if len(number) else ():
            for ids, places, own_low, own_high in zip(*(batch[c].to_pylist() for c in ("ids", "places", "low", "high")), strict=True):
                places = np.frombuffer(places).reshape(-1, 2)
                spots = _on_sphere(places[:, 0], places[:, 1])[:, None]
                least, greatest = _bounds(np.array(own_low), np.array(own_high), low, high)
                some = np.flatnonzero(least <= greatest.min())
                least, greatest = _bounds(spots, spots, low[some], high[some])
                wanted, first = least <= greatest.min(axis=1, keepdims=True), greatest.argmin(axis=1)
                rows = []
                for i in np.unique(first):
                    asked = np.flatnonzero(first == i)
                    others = np.setdiff1d(np.flatnonzero(wanted[asked].any(axis=0)), [i])
                    rows.append((number[some[i]], [ids[a] for a in asked], places[asked].tobytes(), some[others]))
                yield asking(rows)

    def aim_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, low, high = sent.value
        for batch in batches:
            rows = []
            for ids, places, others, distance in zip(*(batch[c] for c in ("asked", "from", "others", "distance")), strict=True):
                places, others = np.frombuffer(places.as_buffer()).reshape(-1, 2), others.values.to_numpy()
                spots = _on_sphere(places[:, 0], places[:, 1])[:, None]
                reached = (2 * np.sin(distance.values.to_numpy() / (2 * EARTH_RADIUS_M))) ** 2 * (1 + 1e-9) + 1e-15
                wanted = _bounds(spots, spots, low[others], high[others])[0] <= reached[:, None]
                for i in np.flatnonzero(wanted.any(axis=0)):
                    asked = np.flatnonzero(wanted[:, i])
                    rows.append((number[others[i]], ids.values.take(pa.array(asked)).to_pylist(), places[asked].tobytes(), []))
            yield asking(rows)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest, distances = [], []
            for origin, ids, places in zip(*(batch[c] for c in ("from", "ids", "places")), strict=True):
                origin, places = (np.frombuffer(x.as_buffer()).reshape(-1, 2) for x in (origin, places))
                spots, near = _on_sphere(places[:, 0], places[:, 1]), np.zeros(len(origin), np.int64)
                for start in range(0, len(origin), 64):  # bounds the table of distances
                    own = _on_sphere(*origin[start : start + 64].T)
                    near[start : start + 64] = ((own[:, None] - spots[None]) ** 2).sum(axis=2).argmin(axis=1)
                nearest.append(ids.values.take(pa.array(near)).to_pylist())
                distances.append(great_circle_m(*origin.T, *places[near].T))
            found = [pa.array(nearest, pa.list_(pa.string())), pa.array(distances, pa.list_(pa.float64()))]
            yield pa.record_batch([batch["asked"], batch["from"], batch["others"], *found], names=["asked", "from", "others", "nearest", "distance"])

    def search(asked: DataFrame) -> DataFrame:
        pairs = asked.join(blocks.select("block", "ids", "places"), "block")
        return pairs.select("asked", "from", "others", "ids", "places").mapInArrow(measure, _FOUND)

    first = stored(search(_blocks(queries.select("id", "latitude", "longitude"), BLOCK_POINTS).mapInArrow(aim, _ASKED)), "nearest-first")
    found = first.union(search(first.mapInArrow(aim_again, _ASKED))).select(F.inline(F.arrays_zip("asked", "nearest", "distance")))
    return found.groupBy(F.col("asked").alias("id")).agg(F.min_by("nearest", "distance").alias("nearest_id"), F.min("distance").alias("distance_m"))
