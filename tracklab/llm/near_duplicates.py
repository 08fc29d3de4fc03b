"""Near-duplicate documents by SetSketch registers of their word shingles.

Each set of shingles is summed up in registers: the smallest of its
exponential random values per register, kept as a truncated power of BASE.  The
registers of a union are the register-wise maxima, so sketches merge.  Texts
that share all registers of a band become candidates, the registers of a pair
give the likeliest similarity, and pairs that may be similar enough are
confirmed on their full sets.

Groups of copies never expand into all their pairs.  Equal sets collapse to one
document first.  Then candidates are compared with one leader of their bucket
only, with LEADERS in turn while many pairs are not connected yet, and at last in
full.  Pairs within a component can't change the
result, so the components of the confirmed links are those of all links.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklab.llm.components import connected_components
from tracklab.llm.text import MIX, binary_rows, documents, mix, slices, split_words, whole_shingles
from tracklab.session import materialize

# Registers per band and bands: at a similarity of 0.8 about 3 in a million pairs share no band.
BAND, BANDS = 5, 32
BASE = 1.02
TOP = 65_534
RATE = 20.0
# Pairs below this likeliest similarity can't reach 0.8: it lies over five standard errors away.
HOPEFUL = 0.6
# Leaders that a bucket's documents meet before the pairs that are left.
LEADERS = 1
# Bits of a set's parities, a multiple of 64.
BITS = 512
FACTORS = mix(np.arange(1, BAND * BANDS + 1, dtype=np.uint64) * MIX) | np.uint64(1)
SIMILARITIES = np.linspace(0, 1, 201)


def registers(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Registers of non-empty sets: `values` holds their element hashes, `starts` where each begins."""
    out = np.empty((len(starts), len(FACTORS)), np.uint16)
    for i, factor in enumerate(FACTORS):
        least = np.minimum.reduceat((values ^ (values >> np.uint64(29))) * factor, starts)
        # The least of uniform values, made the least of exponential ones with rate RATE.
        value = -np.log1p(-((least >> np.uint64(12)) + 0.5) / 2.0**52) / RATE
        out[:, i] = np.clip(np.floor(1 - np.log(value) / np.log(BASE)), 0, TOP)
    return out


def likely_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Likeliest Jaccard similarity of pairs of sets, given their registers and sizes.

    The counts of registers that are larger in one, larger in the other and
    equal follow a multinomial law whose chances depend on the similarity.
    """
    more, less = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    same = a.shape[1] - more - less
    u = (n_a / (n_a + n_b))[:, None]
    v = 1 - u
    j = SIMILARITIES[None, :] * np.minimum(u / v, v / u)
    chance = lambda x: -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)
    p, q = chance(u - v * j), chance(v - u * j)
    tiny = 1e-12
    fit = more * np.log(p + tiny) + less * np.log(q + tiny) + same * np.log(np.maximum(1 - p - q, 0) + tiny)
    return np.take_along_axis(np.broadcast_to(j, fit.shape), fit.argmax(1)[:, None], 1)[:, 0]


def shingle_sets(texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, one text after another, and how many each has.

    A text of fewer than `k` words has one shingle of all its words, and one
    without words has none.
    """
    words = split_words(texts, lower=True)
    at, grams = whole_shingles(words, k)
    rows = words.rows[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < k))
    first = words.firsts[short]
    whole = words.counts[short].astype(np.uint64)
    for j in range(k - 1):
        more = words.counts[short] > j
        whole[more] = mix(whole[more] * MIX + words.hashes[first[more] + j])
    rows, grams = np.concatenate([rows, short]), np.concatenate([grams, whole])
    order = np.lexsort((grams, rows))
    rows, grams = rows[order], grams[order]
    keep = np.ones(len(rows), bool)
    keep[1:] = (rows[1:] != rows[:-1]) | (grams[1:] != grams[:-1])
    return grams[keep], np.bincount(rows[keep], minlength=len(texts))


def sketch(docs: DataFrame, k: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, registers) of each document; a set's hashes tell it apart."""
    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            grams, counts = shingle_sets(batch["text"], k)
            full = counts > 0
            starts = (np.cumsum(counts) - counts)[full]
            kept = np.zeros((len(counts), len(FACTORS)), np.uint16)
            sums = np.zeros((2, len(counts)), np.uint64)
            if len(starts):
                kept[full] = registers(grams, starts)
                sums[0, full] = np.add.reduceat(grams, starts)
                sums[1, full] = np.add.reduceat(mix(grams ^ MIX), starts)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts.astype(np.int64)), *map(pa.array, sums.view(np.int64)),
                 binary_rows(kept.ravel(), np.full(len(counts), len(FACTORS)))],
                ["doc_id", "n_shingles", "set_a", "set_b", "registers"])

    return docs.select("doc_id", "text").mapInArrow(
        sketches, "doc_id long, n_shingles long, set_a long, set_b long, registers binary")


def bands(sketches: DataFrame) -> DataFrame:
    """(bucket, doc_id): a row for each band of a document's registers."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            kept = _matrix(batch["registers"]).reshape(-1, BANDS, BAND)
            key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), kept.shape[:2]).copy()
            for j in range(BAND):
                key = mix(key * MIX + kept[:, :, j].astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.ravel().view(np.int64)),
                 pa.array(np.repeat(batch["doc_id"].to_numpy(), BANDS))], ["bucket", "doc_id"])

    return sketches.select("doc_id", "registers").mapInArrow(split, "bucket long, doc_id long")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), len(FACTORS))


def hopeful(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b) whose likeliest similarity is HOPEFUL or more."""
    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 2000):
                part = batch.slice(i, 2000)
                like = likely_similarity(_matrix(part["ra"]), _matrix(part["rb"]), part["na"].to_numpy(), part["nb"].to_numpy())
                yield part.select(["a", "b"]).filter(pa.array(like >= HOPEFUL))

    of = lambda x: sketches.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n{x}"),
                                   F.col("registers").alias(f"r{x}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").mapInArrow(estimate, "a long, b long")


def full_sets(docs: DataFrame, wanted: DataFrame, k: int) -> DataFrame:
    """(doc_id, grams) of the documents whose ids are `wanted`; the only time that texts are shuffled."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            grams, counts = shingle_sets(batch["text"], k)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], binary_rows(grams, counts)], ["doc_id", "grams"])

    # The same way at every size: a broadcast would only work while few are wanted.
    return docs.select("doc_id", "text").join(wanted.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi") \
        .mapInArrow(sets, "doc_id long, grams binary")


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets share at least `percent` of their union."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["ga"], batch["gb"]):
                x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                at = np.searchsorted(x, y)
                both = int((x[np.minimum(at, len(x) - 1)] == y).sum())
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    of = lambda x: sets.select(F.col("doc_id").alias(x), F.col("grams").alias(f"g{x}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").mapInArrow(compare, "a long, b long")


def apart(parts: DataFrame) -> DataFrame:
    """Rows (bucket, doc_id, n_shingles, component) of the buckets with several components."""
    several = parts.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    return parts.join(several.select("bucket"), "bucket", "left_semi")


def pairs_apart(parts: DataFrame) -> int:
    """How many pairs within buckets lie in different components."""
    sizes = parts.groupBy("bucket", "component").agg(F.count("*").cast("double").alias("n")).groupBy("bucket") \
        .agg((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))).alias("n"))
    return (sizes.agg(F.sum("n")).first()[0] or 0) / 2


def leader_pairs(parts: DataFrame, turn: int) -> DataFrame:
    """Pairs (a, b) of each bucket's leader, drawn by hash, with the members of other components."""
    draw = F.xxhash64("bucket", "doc_id", F.lit(turn))
    leaders = parts.groupBy("bucket").agg(F.min_by("doc_id", draw).alias("leader"), F.min_by("component", draw).alias("led"))
    return parts.join(leaders, "bucket").where("component != led") \
        .select(F.least("leader", "doc_id").alias("a"), F.greatest("leader", "doc_id").alias("b"))


def rare_shingles(sets: DataFrame) -> DataFrame:
    """(a, b) for each shingle that stands in one (a = b) or two of the sets."""
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "grams"):
            grams = np.frombuffer(b"".join(batch["grams"].to_pylist()), np.int64)
            counts = pc.binary_length(batch["grams"]).to_numpy() // grams.itemsize
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch["doc_id"].to_numpy(), counts)), pa.array(grams)], ["doc_id", "gram"])

    return sets.mapInArrow(explode, "doc_id long, gram long") \
        .groupBy("gram").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n")).where("n <= 2").select("a", "b")


def odd_bits(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Parities of sets of shingle hashes: BITS bits each as 64-bit numbers, set where an odd number of shingles falls.

    What two sets share cancels out, so they differ in at least as many shingles as bits.
    """
    bit = (mix(grams ^ MIX) % np.uint64(BITS)).astype(np.int64)
    hits = np.bincount(np.repeat(np.arange(len(counts)), counts) * BITS + bit, minlength=len(counts) * BITS)
    return np.packbits((hits & 1).astype(bool).reshape(-1, BITS), axis=1).view(np.int64)


def parities(sets: DataFrame) -> DataFrame:
    """(doc_id, odd) with the `odd_bits` of each set."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "grams"):
            for i in range(0, batch.num_rows, 2000):
                part = batch.slice(i, 2000)
                odd = odd_bits(np.frombuffer(b"".join(part["grams"].to_pylist()), np.uint64), pc.binary_length(part["grams"]).to_numpy() // 8)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.ListArray.from_arrays(np.arange(0, odd.size + 1, odd.shape[1], dtype=np.int32), odd.ravel())], ["doc_id", "odd"])

    return sets.mapInArrow(mark, "doc_id long, odd array<long>")


def all_pairs(parts: DataFrame, rare: DataFrame, odd: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) across components that may be links: of all within a bucket, none that is one is left out.

    Two documents that share a shingle which stands nowhere else are a pair.  For
    any others, the shingles in `rare` count in the union only, and the
    intersection lies within the smaller rest.  Either way the sets differ in at
    least as many shingles as their parities `odd` do in bits, which rules out most
    pairs just below `percent`.  A pair comes from its first bucket.
    """
    n_rare = rare.select(F.explode(F.array_distinct(F.array("a", "b"))).alias("doc_id")).groupBy("doc_id").agg(F.count("*").alias("n_rare"))
    nodes = materialize(parts.groupBy("doc_id", "component", "n_shingles").agg(F.sort_array(F.collect_set("bucket")).alias("buckets"))
                        .join(n_rare, "doc_id", "left").fillna(0, ["n_rare"]).join(odd, "doc_id")
                        .select("doc_id", "component", "n_shingles", "buckets", "odd", "n_rare", (F.col("n_shingles") - F.col("n_rare")).alias("n_rest")), "bucket-members")
    of = lambda x, *more: nodes.select(F.col("doc_id").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in ("component", "n_shingles", "odd", *more)])
    differing = sum(F.bit_count(F.col("odd_a")[i].bitwiseXOR(F.col("odd_b")[i])) for i in range(BITS // 64))
    # Of sets with s shingles together, d of them in one only, (s - d) / 2 are shared and (s + d) / 2 in the union.
    near = (100 + percent) * differing <= (100 - percent) * (F.col("n_shingles_a") + F.col("n_shingles_b"))
    sharing = rare.where("a < b").distinct().join(of("a"), "a").join(of("b"), "b") \
        .where((F.col("component_a") != F.col("component_b"))
               & (100 * F.least("n_shingles_a", "n_shingles_b") >= percent * F.greatest("n_shingles_a", "n_shingles_b")) & near)
    placed = lambda x: of(x, "n_rare", "n_rest", "buckets").withColumn("bucket", F.explode(f"buckets_{x}"))
    within = placed("a").join(placed("b"), "bucket").where(
        (F.col("a") < F.col("b")) & (F.col("component_a") != F.col("component_b"))
        & (100 * F.least("n_rest_a", "n_rest_b") >= percent * (F.greatest("n_rest_a", "n_rest_b") + F.col("n_rare_a") + F.col("n_rare_b")))
        & near & (F.col("bucket") == F.array_min(F.array_intersect("buckets_a", "buckets_b"))))
    return within.select("a", "b").unionAll(sharing.select("a", "b"))


def group_near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of `percent` or more.

    Takes doc_id (long, unique) and text.  Sets hold the distinct `k`-word
    shingles, with A-Z in lower case and words parted by ASCII white space; a
    shorter text is one shingle.  Returns for each document doc_id, n_shingles,
    component_id (the smallest doc_id it reaches over links) and kept (whether
    that is itself).  Null texts and texts without words are linked with nothing.
    """
    sketches = materialize(sketch(docs, k), "sketches")
    whole = ["n_shingles", "set_a", "set_b"]
    first = sketches.where("n_shingles > 0").groupBy(*whole).agg(F.min("doc_id").alias("first"))
    members = materialize(sketches.select("doc_id", *whole).join(first, whole, "left")
                          .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")), "set-members")
    firsts = members.where("doc_id = first AND n_shingles > 0").select("doc_id")
    sketches = materialize(sketches.join(firsts, "doc_id", "left_semi"), "sketches")
    placed = bands(sketches)
    shared = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    parts = materialize(placed.join(shared, "bucket").join(sketches.select("doc_id", "n_shingles"), "doc_id")
                        .withColumn("component", F.col("doc_id")), "buckets")
    sets = materialize(full_sets(docs, parts, k), "shingle-sets")
    links = tried = None
    for turn in range(LEADERS + 1):
        # While groups are still large, a leader joins most of each; what stays apart is compared in full.
        last = turn == LEADERS or pairs_apart(parts) <= parts.count()
        if last:
            left = sets.join(parts.select("doc_id").distinct(), "doc_id", "left_semi")
            pairs = all_pairs(parts, materialize(rare_shingles(left), "rare-shingles"), parities(left), percent).distinct()
        else:
            pairs = leader_pairs(parts, turn).distinct()
        pairs = materialize(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"), "pairs")
        found = materialize(confirm(materialize(hopeful(pairs, sketches), "pairs"), sets, percent), "links")
        links, tried = (found, pairs) if links is None else (links.unionAll(found), tried.unionAll(pairs))
        joined = connected_components(links)
        if last:
            break
        parts = materialize(apart(parts.drop("component").join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                                  .withColumn("component", F.coalesce("component", "doc_id"))), "buckets")
    return members.join(joined.withColumnRenamed("node", "first"), "first", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")) \
        .withColumn("kept", F.col("component_id") == F.col("doc_id"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on four-word shingles."""
    return group_near_duplicates(documents(spark, tables_dir), k=4)
