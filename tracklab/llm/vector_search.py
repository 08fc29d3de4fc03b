"""Nearest vectors by inner product: a proximity graph per shard, searched by every query.

Equal vectors enter a graph once, with their smallest ids.  A shard holds about
SHARD_ROWS vectors of one length, drawn by hash, so a hot vector or group doesn't
make one larger.  The queries go to every shard in blocks, and the shards' best
are ranked together.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklab.llm.proximity_graph import ProximityGraph
from tracklab.session import materialize
from tracklab.sources.tables import read_table

SHARD_ROWS = 10_000
NEAREST = 20
BLOCK = 512


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is not null, has only finite numbers, and not just zeros."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).where(finite & F.exists("vector", lambda x: x != 0))


def search_shards(rows: DataFrame, k: int) -> DataFrame:
    """(query_id, vec_id, score) of the best `k` in each shard, for rows (shard, vec_id, vector, ids).

    Rows with `ids` are vectors of the shard, and the others queries.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, graph, vectors, ids = None, [], None, None, None

        def answer(part: pa.RecordBatch) -> pa.RecordBatch:
            queries = matrix(part["vector"])
            found = graph.search(queries, k + 1)
            of, at = np.nonzero(found >= 0)
            at = found[of, at]
            # Exactly the inner product of the original vectors, in double precision.
            scores = np.einsum("nd,nd->n", queries[of].astype(np.float64), vectors[at].astype(np.float64))
            copies = ids.take(pa.array(at))
            each = copies.value_parent_indices().to_numpy()
            query, other, scores = part["vec_id"].to_numpy()[of[each]], copies.flatten().to_numpy(), scores[each]
            keep = query != other
            query, other, scores = query[keep], other[keep], scores[keep]
            order = np.lexsort((other, -scores, query))
            query, other, scores = query[order], other[order], scores[order]
            _, first, counts = np.unique(query, return_index=True, return_counts=True)
            best = np.arange(len(query)) - np.repeat(first, counts) < k
            return pa.RecordBatch.from_arrays([pa.array(x[best]) for x in (query, other, scores)], ["query_id", "vec_id", "score"])

        for batch in batches:
            keys = batch["shard"].to_pylist()
            indexed = batch["ids"].is_valid().to_pylist()
            cuts = [i for i in range(1, len(keys)) if keys[i] != keys[i - 1] or indexed[i] != indexed[i - 1]]
            for a, b in zip([0, *cuts], [*cuts, len(keys)]):
                part = batch.slice(a, b - a)
                if keys[a] != shard:
                    shard, held, graph = keys[a], [], None
                if indexed[a]:
                    held.append(part)
                    continue
                if not held:
                    continue
                if graph is None:
                    vectors = np.concatenate([matrix(p["vector"]) for p in held])
                    ids = pa.concat_arrays([p["ids"] for p in held])
                    graph = ProximityGraph(vectors)
                for i in range(0, part.num_rows, BLOCK):
                    yield answer(part.slice(i, BLOCK))

    return rows.repartition("shard").sortWithinPartitions("shard", F.col("ids").isNull()).select("shard", "vec_id", "vector", "ids") \
        .mapInArrow(search, "query_id long, vec_id long, score double")


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float32).reshape(len(column), -1)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEAREST, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The `k` vectors with the largest inner product found for each query.

    Both tables have vec_id (long, unique) and vector (array of float).  A
    query's own vec_id is no candidate.  Null vectors, zero vectors and those
    holding null or non-finite numbers take no part; a query only meets vectors
    of its own length.  Returns query_id, rank (from 1, ties to the smaller
    vec_id), vec_id and score, with fewer ranks if there are fewer candidates.
    The search is approximate.
    """
    # Of equal vectors, the k + 1 smallest ids are all that a result can name.
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = materialize(usable(vectors).select("vec_id", "vector").withColumn("nth", nth).where(F.col("nth") <= k + 1)
                           .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    sizes = distinct.groupBy(F.size("vector").alias("size")).agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("shards"))
    sharded = lambda rows: rows.withColumn("size", F.size("vector")).join(sizes, "size")
    shard = lambda n: F.concat_ws("-", "size", n)
    index = sharded(distinct).select(shard(F.pmod(F.xxhash64("vector"), "shards")).alias("shard"),
                                     F.lit(None).cast("long").alias("vec_id"), "vector", "ids")
    asked = sharded(usable(queries)).withColumn("n", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))) \
        .select(shard(F.col("n")).alias("shard"), "vec_id", "vector", F.lit(None).cast("array<long>").alias("ids"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return search_shards(index.unionByName(asked), k).withColumn("rank", rank).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
