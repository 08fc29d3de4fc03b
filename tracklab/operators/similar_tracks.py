"""Nearest neighbours of every point among all points.

The points are cut into cells by a small tree of splits.  Each point is first compared with
its own cell.  The distance of its tenth neighbour there then tells which other cells can
hold nearer ones, and it is sent to those.  Cells that it would only just reach are
left out (REACH), so a few neighbours can be missed; distances are always exact.

Tracks at the same position count as one point with several members, so no crowd of equal tracks
makes a cell large.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklab.config import TOP_N
from tracklab.session import materialize

# Points of a cell until there are MOST_CELLS, and points looked at for each cell when splitting.
CELL_ROWS, MOST_CELLS, SAMPLED = 2_000, 1 << 14, 20
# Share of a point's search distance at which other cells are still looked into.
REACH = 0.5
BLOCK = 512
NEAR = "point long, near array<struct<distance:double,other:long>>"


@dataclass
class Cells:
    """A complete binary tree: node i splits dimension dims[i] at values[i] into the nodes 2i + 1 and 2i + 2."""
    dims: np.ndarray
    values: np.ndarray

    def of(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        node = np.zeros(len(points), np.int64)
        for _ in range(len(self.dims).bit_length()):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.dims[node]] > self.values[node])
        return node - len(self.dims)

    def within(self, points: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(point, cell) for each cell that begins within a point's limit; its own cell always does."""
        found = []
        # Points that reach a node, and their distance from its box in each dimension.
        open_ = [(0, np.arange(len(points)), np.zeros_like(points))]
        while open_:
            node, at, gaps = open_.pop()
            if node >= len(self.dims):
                found.append((at, np.full(len(at), node - len(self.dims))))
                continue
            dim = self.dims[node]
            past = points[at, dim] - self.values[node]
            for child, own in ((2 * node + 1, past <= 0), (2 * node + 2, past > 0)):
                far = gaps.copy()
                far[~own, dim] = np.abs(past[~own])
                keep = own | ((far ** 2).sum(1) <= limits[at] ** 2)
                if keep.any():
                    open_.append((child, at[keep], far[keep]))
        return tuple(map(np.concatenate, zip(*found)))


def split_cells(sample: np.ndarray, levels: int) -> Cells:
    """Cells of about equal numbers of `sample` points, split where they spread most."""
    dims, values, parts = [], [], [sample]
    for _ in range(levels):
        halves = []
        for part in parts:
            middle = np.median(part, 0) if len(part) else np.zeros(sample.shape[1])
            right = (part > middle).mean(0) if len(part) else np.zeros(sample.shape[1])
            spread = part.std(0) if len(part) else right
            # Many equal values can't be split in half.
            dim = int(np.argmax(np.where(right >= min(0.3, right.max()), spread, -1)))
            dims.append(dim)
            values.append(middle[dim])
            halves += [part[part[:, dim] <= middle[dim]], part[part[:, dim] > middle[dim]]]
        parts = halves
    return Cells(np.array(dims, np.int64), np.array(values, float))


def nearest(points: np.ndarray, others: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distances and indexes of the `n` nearest `others` of each point, nearest first."""
    n = min(n, len(others))
    rough = (others ** 2).sum(1) - 2 * points @ others.T
    at = np.argpartition(rough, n - 1, 1)[:, :n]
    exact = np.sqrt(((points[:, None] - others[at]) ** 2).sum(2))
    order = np.argsort(exact, 1, kind="stable")
    return np.take_along_axis(exact, order, 1), np.take_along_axis(at, order, 1)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def near_lists(distances: np.ndarray, ids: np.ndarray, limits: np.ndarray | float = np.inf) -> pa.Array:
    """A list for each row, without what is further away than its limit."""
    kept = distances <= np.reshape(limits, (-1, 1))
    ends = np.append(0, kept.sum(1).cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([pa.array(distances[kept]), pa.array(ids[kept])], ["distance", "other"]))


def by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each cell, of batches sorted by cell."""
    slices = ((c, b.slice(lo, hi - lo)) for b in batches if b.num_rows
              for c, lo, hi in _runs(b["cell"].to_numpy()))
    for _, parts in groupby(slices, key=lambda s: s[0]):
        yield pa.Table.from_batches([p for _, p in parts])


def _runs(keys: np.ndarray) -> Iterator[tuple]:
    cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
    return ((keys[a], a, b) for a, b in zip(cuts, cuts[1:]))


def near_points(points: DataFrame, n: int, cell_rows: int = CELL_ROWS, reach: float = REACH) -> DataFrame:
    """The `n` nearest points found for each of the points (point, position), itself included: (point, near)."""
    rows = points.count()
    levels = int(np.ceil(np.log2(min(max(1, rows / cell_rows), MOST_CELLS))))
    # At most SAMPLED rows for each of MOST_CELLS; they only set where cells begin.
    every = max(1, rows // (SAMPLED << levels))
    sample = points.where(F.pmod(F.xxhash64("point"), F.lit(every)) == 0).select("position").toArrow()
    cells = split_cells(matrix(sample["position"]), levels) if levels else Cells(np.zeros(0, np.int64), np.zeros(0))
    shared = points.sparkSession.sparkContext.broadcast(cells)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("cell", pa.array(shared.value.of(matrix(batch["position"]))))

    def own_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in by_cell(batches):
            position, ids, cell = matrix(table["position"]), table["point"].to_numpy(), table["cell"][0].as_py()
            for i in range(0, len(ids), BLOCK):
                part = position[i:i + BLOCK]
                distances, at = nearest(part, position, n)
                limit = distances[:, -1] if len(ids) >= n else np.full(len(part), np.inf)
                point, other = shared.value.within(part, reach * limit)
                order = np.lexsort((other, point))
                point, other = point[order][other[order] != cell], other[order][other[order] != cell]
                ends = np.searchsorted(point, np.arange(len(part) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[i:i + BLOCK]), table["position"].combine_chunks().slice(i, len(part)), near_lists(distances, ids[at]),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(other))], ["point", "position", "near", "cells"])

    def other_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in by_cell(batches):
            visits = table["visits"].to_numpy()
            position, ids, limits = matrix(table["position"]), table["point"].to_numpy(), table["limit"].to_numpy()
            first = int(np.searchsorted(visits, True))
            for i in range(first, len(ids) if first else 0, BLOCK):
                distances, at = nearest(position[i:i + BLOCK], position[:first], n)
                near = near_lists(distances, ids[at], limits[i:i + BLOCK])
                # Most visits find nothing nearer than the point's own cell did.
                yield pa.RecordBatch.from_arrays([pa.array(ids[i:i + BLOCK]), near], ["point", "near"]).filter(pc.greater(pc.list_value_length(near), 0))

    dealt = points.select("point", "position").mapInArrow(place, "point long, position array<double>, cell long")
    dealt = materialize(dealt, "points")
    parts = max(1, 1 << levels)
    found = materialize(dealt.repartition(parts, "cell").sortWithinPartitions("cell").mapInArrow(
        own_cell, f"{NEAR.replace('point long,', 'point long, position array<double>,')}, cells array<long>"), "near-points")
    furthest, anywhere = F.get("near", n - 1)["distance"], F.lit(float("inf"))
    guests = found.select("point", "position", F.explode("cells").alias("cell"), F.lit(True).alias("visits"), F.coalesce(furthest, anywhere).alias("limit"))
    rows = dealt.withColumns({"visits": F.lit(False), "limit": anywhere}).unionByName(guests)
    more = rows.repartition(parts, "cell").sortWithinPartitions("cell", "visits").mapInArrow(other_cells, NEAR)
    return (found.select("point", "near").unionAll(more).groupBy("point")
            .agg(F.slice(F.sort_array(F.flatten(F.collect_list("near"))), 1, n).alias("near")))


def similar_tracks(tracks: DataFrame, top: int = TOP_N, cell_rows: int = CELL_ROWS, reach: float = REACH) -> DataFrame:
    """The `top` other tracks nearest to each track by Euclidean distance.

    Takes track_id (unique) and position (array of double, all equally long, without gaps).
    Returns track_id, rank (from 1), other_track_id and distance.  Distances are exact, but a nearer track is missed
    now and then.
    """
    place = F.row_number().over(Window.partitionBy("position").orderBy("track_id"))
    tracks = materialize(tracks.select("track_id", "position").withColumn("place", place), "track-positions")
    # One more than can be named: a track is not its own neighbour.
    points = materialize(tracks.where(F.col("place") <= top + 1).groupBy("position").agg(F.collect_list("track_id").alias("members"))
                         .withColumn("point", F.monotonically_increasing_id()), "distinct-positions")
    near = near_points(points, top + 1, cell_rows, reach).select("point", F.explode("near").alias("n"))
    members = points.select(F.col("point").alias("other"), "members")
    listed = near.select("point", "n.distance", "n.other").join(members, "other").select("point", "distance", F.explode("members").alias("other_track_id"))
    lists = (listed.groupBy("point").agg(F.slice(F.sort_array(F.collect_list(F.struct("distance", "other_track_id"))), 1, top + 1).alias("near"))
             .join(points.select("point", "position"), "point").drop("point"))
    others = F.slice(F.filter("near", lambda x: x["other_track_id"] != F.col("track_id")), 1, top)
    return tracks.join(lists, "position").select("track_id", F.posexplode(others).alias("at", "other")).select(
        "track_id", (F.col("at") + 1).cast("int").alias("rank"), "other.other_track_id", "other.distance")
