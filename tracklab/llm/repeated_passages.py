"""Removal of passages that already stand earlier in the corpus, by sharded FM-indexes.

A passage counts as repeated from `window` words on.  Equal windows must meet in
one shard, without sending every text to every shard: a window's anchor is the
smallest hash among its short word sequences, and consecutive windows with one
anchor travel together as a segment.  Segments whose anchor stands nowhere else
can't repeat and stay behind.  Equal segments collapse to the first.  The words
of the others go to the shard of their anchor, which builds an FM-index over
them and searches every window in it.
"""

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklab.llm.fm_index import FmIndex
from tracklab.llm.text import binary_rows, documents, hash_spans, shingles, slices, split_words
from tracklab.session import materialize

ANCHOR = 6
# A segment has at most so many windows, so that one number can mark them.
SEGMENT = 32
HIGH = np.uint64(0xFFFFFFFF00000000)
SHARD_SYMBOLS = 1_000_000
# Segments with different words that one anchor may send to one shard.
CROWD = 20_000


def smallest_in_windows(values: np.ndarray, n: int) -> np.ndarray:
    """The smallest of every n consecutive values, by the place of the first."""
    span = 1
    while span * 2 <= n:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = n - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def segments(docs: DataFrame, window: int) -> DataFrame:
    """(anchor, content, doc_id, start, windows, cyclic): every run of windows with one anchor.

    A cyclic segment holds its anchor more than once, so its own windows may be equal.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch["text"])
            places, total = words.places, len(words.hashes)
            if total < window:
                continue
            grams = shingles(words.hashes, ANCHOR)
            # Half of each hash orders the sequences, the place tells which one won.
            marked = (grams & HIGH) | np.arange(len(grams), dtype=np.uint64)
            won = smallest_in_windows(marked, window - ANCHOR + 1) & ~HIGH
            left = np.repeat(words.counts, words.counts) - places
            at = np.flatnonzero(left[:len(won)] >= window)
            if not len(at):
                continue
            won = won[at].astype(np.int64)
            anchors = grams[won]
            new = np.ones(len(at), bool)
            new[1:] = (np.diff(at) != 1) | (anchors[1:] != anchors[:-1])
            run = np.flatnonzero(new)
            since = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
            first = np.flatnonzero(since % SEGMENT == 0)
            count = np.diff(np.append(first, len(at)))
            begin, end = at[first], at[first] + count + window - 1
            moved = np.zeros(len(at), bool)
            moved[1:] = (won[1:] != won[:-1])
            moved[first] = False
            content = hash_spans(words.hashes, begin, end)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors[first].view(np.int64)), pa.array(content.view(np.int64)),
                 batch["doc_id"].take(pa.array(words.rows[begin])), pa.array(places[begin].astype(np.int32)),
                 pa.array(count.astype(np.int32)), pa.array(np.add.reduceat(moved, first) > 0)],
                ["anchor", "content", "doc_id", "start", "windows", "cyclic"])

    return docs.select("doc_id", "text").mapInArrow(
        find, "anchor long, content long, doc_id long, start int, windows int, cyclic boolean")


def segment_words(docs: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """(shard, crowded, doc_id, start, words): the words of the wanted segments, as hashes.

    A crowded anchor's segments are cut into single windows, whose shard is their content.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch["text"])
            lists = pa.array(batch["segments"])
            of, flat = lists.value_parent_indices().to_numpy(), lists.flatten()
            start, count = flat.field("start").to_numpy(), flat.field("windows").to_numpy()
            shard, crowded = flat.field("anchor").to_numpy(), flat.field("crowded").to_numpy(zero_copy_only=False)
            begin = words.firsts[of] + start
            pick = np.repeat(np.arange(len(of)), np.where(crowded, count, 1))
            offset = np.arange(len(pick)) - np.searchsorted(pick, pick)
            begin, start, length = begin[pick] + offset, start[pick] + offset, np.where(crowded, window, count + window - 1)[pick]
            at = np.repeat(begin, length) + np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
            ends = np.concatenate([[0], np.cumsum(length)])
            flat_words = words.hashes[at]
            shard = np.where(crowded[pick], hash_spans(flat_words, ends[:-1], ends[1:]).view(np.int64) if len(pick) else 0, shard[pick])
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard), pa.array(crowded[pick]), batch["doc_id"].take(pa.array(of[pick])), pa.array(start.astype(np.int32)),
                 binary_rows(flat_words, length)], ["shard", "crowded", "doc_id", "start", "words"])

    lists = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "crowded", "start", "windows")).alias("segments"))
    return docs.select("doc_id", "text").join(lists, "doc_id").mapInArrow(
        cut, "shard long, crowded boolean, doc_id long, start int, words binary")


def search_shards(rows: DataFrame, window: int) -> DataFrame:
    """(doc_id, start, late): bit i of `late` marks the segment's window i if an equal one stands earlier.

    Each task takes whole shards in turn, as many as fit an index of SHARD_SYMBOLS.
    """
    def late(table: pa.Table) -> pa.RecordBatch:
        order = pc.sort_indices(table, [("doc_id", "ascending"), ("start", "ascending")])
        table = table.take(order).combine_chunks()
        length = pc.binary_length(table["words"]).to_numpy() // 8
        words = np.frombuffer(b"".join(table["words"].to_pylist()), np.uint64)
        _, symbols = np.unique(words, return_inverse=True)
        first = np.cumsum(length) - length
        windows = length - window + 1
        of = np.repeat(np.arange(len(length)), windows)
        nth = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
        found, place = FmIndex(symbols, window + 1).repeated(symbols, first[of] + nth, window)
        order = np.lexsort((found, place))
        found, place = found[order], place[order]
        again = found[1:][place[1:] == place[:-1]]
        marks = np.zeros(len(length), np.int64)
        np.bitwise_or.at(marks, of[again], np.int64(1) << nth[again])
        some = np.flatnonzero(marks)
        return pa.RecordBatch.from_arrays([table["doc_id"].combine_chunks().take(pa.array(some)), table["start"].combine_chunks().take(pa.array(some)),
                                           pa.array(marks[some])], ["doc_id", "start", "late"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, symbols = [], 0
        for batch in batches:
            shard = batch["shard"].to_numpy()
            size = pc.binary_length(batch["words"]).to_numpy() // 8
            edges = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), len(shard)]
            for a, b in zip(edges, edges[1:]):
                begins = a > 0 or not held or held[-1]["shard"][-1].as_py() != shard[0]
                if begins and symbols >= SHARD_SYMBOLS:
                    yield late(pa.Table.from_batches(held))
                    held, symbols = [], 0
                held.append(batch.slice(a, b - a))
                symbols += int(size[a:b].sum())
        if held:
            yield late(pa.Table.from_batches(held))

    return rows.select("shard", "doc_id", "start", "words").repartition("shard").sortWithinPartitions("shard") \
        .mapInArrow(search, "doc_id long, start int, late long")


def remove_repeats(docs: DataFrame, window: int = 20, crowd: int = CROWD) -> DataFrame:
    """Each document without the words of passages that stand earlier in the corpus.

    Takes doc_id (long, unique) and text.  Words are parted by ASCII white
    space.  A window is `window` consecutive words of one document; it repeats
    if the same words start earlier: in a smaller doc_id, or further up in the
    same document.  All words of repeating windows go, judged on the input.
    Returns doc_id, n_words, n_removed, kept (the other words joined by single
    spaces) for every document; null and empty texts have no words.
    """
    found = segments(docs, window)
    twice = found.groupBy("anchor").agg(F.count("*").alias("n"), F.max("cyclic").alias("c")).where("n > 1 OR c").select("anchor")
    found = materialize(found.join(twice, "anchor"), "segments")
    firsts = found.groupBy("anchor", "content").agg(
        F.min(F.struct("doc_id", "start", "windows")).alias("first"), F.count("*").alias("n"), F.max("cyclic").alias("cyclic"))
    firsts = materialize(firsts.select("anchor", "content", "first.*", "n", "cyclic"), "first-segments")
    copied = firsts.where("n > 1").select("anchor", "content", F.col("doc_id").alias("d"), F.col("start").alias("s"))
    copies = found.join(copied, ["anchor", "content"]).where("doc_id != d OR start != s") \
        .select("doc_id", "start", (F.lit(-1).cast("long")).alias("late"), "windows")

    several = firsts.groupBy("anchor").agg(F.count("*").alias("n"), F.max("cyclic").alias("c")).where("n > 1 OR c") \
        .select("anchor", (F.col("n") > crowd).alias("crowded"))
    rows = materialize(segment_words(docs, firsts.drop("n", "cyclic").join(several, "anchor"), window), "segment-words")
    late = search_shards(rows.where("NOT crowded"), window).withColumn("windows", F.lit(SEGMENT))
    single = rows.where("crowded").select("shard", "doc_id", "start")
    first = single.groupBy("shard").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    single = single.join(first, "shard").where(F.struct("doc_id", "start") != F.col("first")) \
        .select("doc_id", "start", F.lit(1).cast("long").alias("late"), F.lit(1).alias("windows"))
    marks = copies.unionAll(late).unionAll(single).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "late", "windows")).alias("marks"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for text, marks in zip(batch["text"].cast(pa.binary()), batch["marks"]):
                words = (text.as_py() or b"").split()
                gone = 0
                kept = words
                if marks.is_valid:
                    flat = marks.values
                    start, bits, count = (flat.field(c).to_numpy() for c in ("start", "late", "windows"))
                    set_ = ((bits[:, None] >> np.arange(SEGMENT)) & 1).astype(bool) & (np.arange(SEGMENT) < count[:, None])
                    begins = (start[:, None] + np.arange(SEGMENT))[set_]
                    change = np.bincount(begins, minlength=len(words) + 1)[:len(words) + 1] - np.bincount(begins + window, minlength=len(words) + 1)[:len(words) + 1]
                    stays = np.cumsum(change)[:len(words)] == 0
                    kept = list(compress(words, stays.tolist()))
                    gone = len(words) - len(kept)
                out.append((len(words), gone, b" ".join(kept)))
            n, gone, kept = zip(*out)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept"])

    return docs.select("doc_id", "text").join(marks, "doc_id", "left").mapInArrow(
        keep, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of every document after removing repeated passages of 20 words and more."""
    return remove_repeats(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
