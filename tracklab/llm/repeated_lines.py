"""Removal of runs of lines that already stand earlier in the corpus, by winnowing.

A line's fingerprint is the hash of the shortest run of lines from it that has GRAM
words.  Over every shortest run of WINDOW words, the smallest fingerprint within is
selected.  So two places that share lines of WINDOW words or more always share a
selected fingerprint, and only a small part of all lines is compared across the corpus.

Around a shared fingerprint, the match is extended both ways by windows: the shortest runs
of WINDOW words that begin or end at each line.  Every line of a repeated run lies in such a
window of that run.  A window goes where it isn't the first with its lines, wherever
the fingerprint's own first place may be.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklab.llm.text import documents, hash_spans, slices, split_lines
from tracklab.session import materialize

GRAM, WINDOW = 20, 50
TOP = np.uint64(2**64 - 1)
# Separators and control characters that part words, in any script.
WORD = r"[^\p{Z}\s\x0b\x1c-\x1f\x{85}]+"


class Lines:
    """Lines of several texts: hashes, how many each text has, and words before each line."""

    def __init__(self, texts: pa.Array):
        lines = split_lines(texts)
        self.hashes, self.counts = lines.hashes, lines.counts
        # Each line with the line feed after it.
        cuts = np.append(lines.starts, len(lines.data)).astype(np.int64)
        spans = pa.Array.from_buffers(pa.large_string(), len(lines.starts), [None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(lines.data))])
        self.before = np.append(0, np.cumsum(pc.count_substring_regex(spans, WORD).to_numpy()))
        first = np.repeat(np.cumsum(self.counts) - self.counts, self.counts)
        self.first, self.last = first, first + np.repeat(self.counts, self.counts)

    def ends(self, size: int) -> np.ndarray:
        """Where the shortest run of `size` words from each line ends; past the last line if there is none."""
        end = np.searchsorted(self.before, self.before[:-1] + size)
        return np.where(end <= self.last, end, len(self.hashes) + 1)

    def begins(self, size: int) -> np.ndarray:
        """Where the shortest run of `size` words up to each line (included) begins; -1 if there is none."""
        begin = np.searchsorted(self.before, self.before[1:] - size, "right") - 1
        return np.where((self.before[1:] >= size) & (begin >= self.first), begin, -1)


def selected(lines: Lines, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The lines whose fingerprints are the least of some window, and these fingerprints."""
    gram_end, window_end = lines.ends(gram), lines.ends(window)
    n = len(lines.hashes)
    whole = np.flatnonzero(gram_end <= n)
    prints = np.full(n, TOP)
    prints[whole] = hash_spans(lines.hashes, whole, gram_end[whole])
    full = np.flatnonzero(window_end <= n)
    best, chosen, step = prints[full], full.copy(), 1
    at = np.arange(len(full))
    while True:
        line = full[at] + step
        inside = line < window_end[full[at]]
        at, line = at[inside], line[inside]
        if not len(at):
            break
        fits = (gram_end[line] <= window_end[full[at]]) & (prints[line] < best[at])
        best[at[fits]], chosen[at[fits]] = prints[line[fits]], line[fits]
        step += 1
    picked = np.unique(chosen)
    return picked, prints[picked]


def windows_around(lines: Lines, shared: np.ndarray, gram: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(from, to, hash) of the windows that hold a whole fingerprint run of the `shared` lines."""
    n = len(lines.hashes)
    end, begin = lines.ends(window), lines.begins(window)
    forward, backward = np.flatnonzero(end <= n), np.flatnonzero(begin >= 0)
    runs = np.unique(np.concatenate([np.stack([forward, end[forward]], 1), np.stack([begin[backward], backward + 1], 1)]), axis=0)
    # The first shared line from a run's start on has the earliest end.
    gram_end = np.append(lines.ends(gram)[shared], n + 1)
    runs = runs[gram_end[np.searchsorted(shared, runs[:, 0])] <= runs[:, 1]]
    return runs[:, 0], runs[:, 1], hash_spans(lines.hashes, runs[:, 0], runs[:, 1])


def late_lines(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """(doc_id, late): runs of lines [a, b) of each document that stand earlier in the corpus; only documents that have some."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines = Lines(batch["text"])
            picked, prints = selected(lines, gram, window)
            of = np.searchsorted(np.cumsum(lines.counts), picked, "right")
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(of)), pa.array((picked - lines.first[picked]).astype(np.int32)), pa.array(prints.view(np.int64))],
                                             ["doc_id", "line", "print"])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines = Lines(batch["text"])
            start = np.cumsum(lines.counts) - lines.counts
            held = batch["shared"]
            shared = np.sort(held.flatten().to_numpy() + np.repeat(start, np.diff(held.offsets.to_numpy())))
            a, b, hashes = windows_around(lines, shared, gram, window)
            of = np.searchsorted(np.cumsum(lines.counts), a, "right")
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(of)), *[pa.array((x - start[of]).astype(np.int32)) for x in (a, b)], pa.array(hashes.view(np.int64))],
                                             ["doc_id", "a", "b", "window"])

    prints = materialize(docs.select("doc_id", "text").mapInArrow(find, "doc_id long, line int, print long"), "line-prints")
    repeated = prints.groupBy("print").agg(F.count("*").alias("n")).where("n > 1").select("print")
    places = prints.join(repeated, "print").groupBy("doc_id").agg(F.sort_array(F.collect_list("line")).alias("shared"))
    windows = materialize(docs.select("doc_id", "text").join(places.hint("merge"), "doc_id")
                          .mapInArrow(extend, "doc_id long, a int, b int, window long"), "line-windows")
    first = windows.groupBy("window").agg(F.min(F.struct("doc_id", "a")).alias("first"), F.count("*").alias("n")).where("n > 1").select("window", "first")
    return windows.join(first, "window").where(F.struct("doc_id", "a") > F.col("first")) \
        .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("a", "b"))).alias("late"))


def remove_repeated_lines(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """All columns of `docs`, with later repeated runs of lines taken out of text, and n_removed (lines).

    Takes doc_id (long, unique) and text.  A line goes if it lies in a run of lines with
    `window` words or more that stands in a smaller doc_id too, or from an earlier line of the same text on.
    Lines are parted by line feeds and compared as they are; places are looked for in the
    given texts, not in what is left of them.  A text that loses all its lines becomes empty.  Null texts stay null.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, removed = batch["text"].to_pylist(), np.zeros(batch.num_rows, np.int64)
            for i in np.flatnonzero(batch["late"].is_valid().to_numpy(zero_copy_only=False)):
                lines = texts[i].split("\n")
                gone = np.zeros(len(lines) + 1, np.int64)
                runs = batch["late"][i].values
                np.add.at(gone, runs.field("a").to_numpy(), 1)
                np.add.at(gone, runs.field("b").to_numpy(), -1)
                kept = np.cumsum(gone)[:-1] == 0
                texts[i], removed[i] = "\n".join([line for line, k in zip(lines, kept) if k]), (~kept).sum()
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string()), pa.array(removed)], ["row", "text", "n_removed"])

    others = [c for c in docs.columns if c != "text"]
    rows = docs.select("doc_id", "text", F.struct(*others).alias("row")).join(late_lines(docs, gram, window), "doc_id", "left")
    kind = rows.schema["row"].dataType.simpleString()
    done = rows.select("text", "late", "row").mapInArrow(cut, f"row {kind}, text string, n_removed long")
    return done.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "n_removed"], "n_removed")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents after removing runs of lines that stand earlier in the corpus."""
    return remove_repeated_lines(documents(spark, tables_dir)).select("doc_id", "text", "n_removed")
