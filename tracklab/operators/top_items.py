"""The best items of every user by the product of their factors, without scoring every pair.

A product is at most the length of the one vector times that of the other.  Items are
therefore tried from the longest on, and a user is done when no later item can enter its
list.  The longest are sent to every task, which is all that most users need.  The others stay
where they are: they are dealt into parts, and users who are not done go to each part.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklab.operators.similar_tracks import by_cell, matrix
from tracklab.session import materialize

# Items sent to every task and those of a part, those tried at once at first, and users scored together.
CHUNK, FIRST, BLOCK = 250_000, 256, 1024
# Rounding of single-precision sums.
MARGIN = 1 + 1e-5


def try_items(users: np.ndarray, items: np.ndarray, scores: np.ndarray, ids: np.ndarray, later: float = 0.0) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Improve each user's best `scores` (falling) and item `ids` by `items`, sorted by falling length.

    Returns both, which users may still gain from items no longer than `later`, and the number of products.
    """
    lengths = np.append(np.linalg.norm(items, axis=1), later)
    own = np.linalg.norm(users, axis=1) * MARGIN
    at, step, products = 0, FIRST, 0
    open_ = np.arange(len(users))
    while at < len(items) and len(open_):
        part = items[at:at + step]
        products += len(open_) * len(part)
        found = np.concatenate([scores[open_], users[open_] @ part.T], 1)
        named = np.concatenate([ids[open_], np.broadcast_to(np.arange(at, at + len(part)), (len(open_), len(part)))], 1)
        best = _best(found, scores.shape[1])
        scores[open_], ids[open_] = np.take_along_axis(found, best, 1), np.take_along_axis(named, best, 1)
        at += len(part)
        step *= 2
        open_ = open_[own[open_] * lengths[at] > scores[open_, -1]]
    return scores, ids, own * later > scores[:, -1], products


def _best(found: np.ndarray, n: int) -> np.ndarray:
    top = np.argpartition(-found, n - 1, 1)[:, :n]
    return np.take_along_axis(top, np.argsort(-np.take_along_axis(found, top, 1), 1, kind="stable"), 1)


def best_items(users: DataFrame, items: DataFrame, n: int, chunk: int = CHUNK) -> DataFrame:
    """(id, rank, item, score) of the `n` items with the greatest products for each user; fewer if there are fewer items.

    Both tables have id (int, unique) and features (array of float, equally long).
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda s, x: s + x * x))
    sized = items.select("id", "features", length.alias("length"))
    rows = items.count()
    if not rows:
        return users.sparkSession.createDataFrame([], "id int, rank int, item int, score float")
    later = sized.approxQuantile("length", [1 - chunk / rows], 0.1 * chunk / rows)[0] if rows > chunk else -1.0
    # About `chunk` rows.
    longest = sized.where(F.col("length") > later).toArrow().sort_by([("length", "descending")])
    shared = users.sparkSession.sparkContext.broadcast((matrix(longest["features"]), longest["id"].to_numpy()))

    def try_longest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _improved(batch, *shared.value, n, max(later, 0.0))

    best = users.select("id", "features", F.array().cast("array<struct<score:float,item:int>>").alias("best"), F.lit(True).alias("open"))
    best = best.mapInArrow(try_longest, best.schema) if len(longest) else best
    if rows > chunk:
        best = materialize(best, "scored-users")
        best = best.where("NOT open").select("id", "best").unionAll(
            _try_parts(best.where("open"), sized.where(F.col("length") <= later), n, -(-rows // chunk)))
    return best.select("id", F.posexplode("best").alias("at", "b")).select(
        "id", (F.col("at") + 1).cast("int").alias("rank"), "b.item", "b.score")


def _try_parts(users: DataFrame, items: DataFrame, n: int, parts: int) -> DataFrame:
    """(id, best) of users after trying all `items` that can still enter a list."""
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda s, x: s + x * x))
    # The shortest item that any user can gain from; every item, if a list isn't full.
    least = users.agg(F.min(F.coalesce(F.get("best", n - 1)["score"], F.lit(0.0)) / length)).first()[0]
    if least is None:
        return users.select("id", "best")
    rows = items.where(F.col("length") * MARGIN >= least).select(
        F.pmod(F.xxhash64("id"), F.lit(parts)).alias("cell"), (-F.col("length")).alias("order"), "id", "features",
        F.lit(None).cast(users.schema["best"].dataType).alias("best"))
    # Users come after all items of their part.
    guests = users.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("cell"), F.lit(1.0).alias("order"), "id", "features", "best")

    def try_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in by_cell(batches):
            first = int(np.searchsorted(table["order"].to_numpy(), 1.0))
            items, names = matrix(table["features"].slice(0, first)), table["id"].slice(0, first).to_numpy()
            for batch in table.slice(first).to_batches():
                yield from (x.select(["id", "best"]) for x in _improved(batch, items, names, n, 0.0)) if first else [batch.select(["id", "best"])]

    found = rows.unionAll(guests).repartition(parts, "cell").sortWithinPartitions("cell", "order").mapInArrow(
        try_part, users.select("id", "best").schema)
    return found.groupBy("id").agg(F.slice(F.sort_array(F.array_distinct(F.flatten(F.collect_list("best"))), False), 1, n).alias("best"))


def _improved(batch: pa.RecordBatch, items: np.ndarray, names: np.ndarray, n: int, later: float) -> Iterator[pa.RecordBatch]:
    """The users of `batch` with their lists improved by `items`, and whether items no longer than `later` can still enter them."""
    for i in range(0, batch.num_rows, BLOCK):
        part = batch.slice(i, BLOCK)
        own = part["features"].flatten().to_numpy().reshape(part.num_rows, -1)
        scores, ids = np.full((part.num_rows, n), -np.inf, np.float32), np.full((part.num_rows, n), -1)
        held = part["best"]
        counts = np.diff(held.offsets.to_numpy())
        if counts.any():
            # Earlier finds keep their names as numbers below -1.
            row, place = np.repeat(np.arange(len(counts)), counts), np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            scores[row, place] = held.flatten().field("score").to_numpy()
            ids[row, place] = -2 - held.flatten().field("item").to_numpy().astype(np.int64)
        scores, ids, more, _ = try_items(own, items, scores, ids, later)
        named = np.where(ids >= 0, names[np.maximum(ids, 0)], -2 - ids)
        real = ids != -1
        ends = np.append(0, real.sum(1).cumsum()).astype(np.int32)
        best = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
            [pa.array(scores[real]), pa.array(named[real].astype(np.int32))], ["score", "item"]))
        yield pa.RecordBatch.from_arrays([part["id"], part["features"], best, pa.array(more)], ["id", "features", "best", "open"])
