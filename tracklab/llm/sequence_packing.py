"""Packing tokenised documents into as few full training sequences as possible.

Sequences are filled by minimum bin slack: each takes the longest piece left and
the combination of others that fills the rest best, found by subset sums kept
as bits of one number.  Only the lengths matter, so the search runs on the count of pieces
of each length, at most one row per token of a sequence.  A combination is used
as often as the counts allow; this uses up a length each time, so there are no more
combinations than lengths, however large the corpus.  Pieces are then numbered
within their length in parallel, and each looks up its place.
"""

import os
from base64 import b64decode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklab.llm.sentencepiece_codec import model_bytes
from tracklab.llm.text import documents, slices
from tracklab.session import join_small, materialize

CAPACITY = 2048
RANKS_FILE = "byte_bpe_50k.tiktoken"
# How this vocabulary's tokenizer splits a text before merging, and its one special token.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
SEPARATOR = 0
# Pieces of one length that a task numbers.
NUMBERED_ROWS = 200_000


def token_pieces(docs: DataFrame, ranks: bytes, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of every document, cut into pieces of at most `capacity`.

    Takes doc_id (long) and text, and the bytes of a byte-level rank file.  Each
    document ends with the id SEPARATOR.  Longer documents are cut so that only
    their first piece is short.  Returns doc_id, piece (from 0), start (ids of the
    document before it), length and ids (unsigned 32-bit, little-endian).  A null
    text counts as empty: one piece with the separator alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = {b64decode(token): int(rank) for token, rank in map(bytes.split, shared.value.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens=SPECIAL_TOKENS)
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.array([*encoding.encode(text or "", allowed_special="all"), SEPARATOR], "<u4")
                starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
                rows += [(doc_id, i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)]))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                                             ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def fullest(left: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length come nearest to filling `room`; longer ones are preferred.

    Bit s of `sums` says that some combination is s long.
    """
    sums, steps = 1, []
    for length in sorted((n for n in left if n <= room), reverse=True):
        copies, before, add = min(left[length], room // length), sums, 1
        while copies:
            add = min(add, copies)
            sums |= sums << add * length & (2 << room) - 1
            copies, add = copies - add, 2 * add
        steps.append((length, before))
        if sums >> room:
            break
    total, taken = sums.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            taken[length] = taken.get(length, 0) + 1
    return taken


def fill_sequences(counts: dict[int, int], capacity: int) -> Iterator[tuple[dict[int, int], int]]:
    """Pieces of each length in a sequence, and how many sequences are filled like this, until none are left."""
    left = dict(counts)
    while left:
        longest = max(left)
        left[longest] -= 1
        taken = fullest({n: c for n, c in left.items() if c}, capacity - longest)
        left[longest] += 1
        taken = {longest: taken.pop(longest, 0) + 1} | taken
        times = min(left[n] // c for n, c in taken.items())
        for n, c in taken.items():
            left[n] -= c * times
            if not left[n]:
                del left[n]
        yield taken, times


def places(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (length, first, copies, sequence, offset), sorted.

    Pieces of a length from number `first` on go to the sequences from `sequence` on,
    `copies` to each, where they lie one after another from `offset`.
    """
    rows, used, sequence = [], dict.fromkeys(counts, 0), 0
    for taken, times in fill_sequences(counts, capacity):
        offset = 0
        for length, copies in taken.items():
            rows.append((length, used[length], copies, sequence, offset))
            used[length] += copies * times
            offset += copies * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def number_pieces(pieces: DataFrame, counts: DataFrame) -> DataFrame:
    """Add __nth, the number of each piece within its length, from 0.

    Frequent lengths are split into parts of about NUMBERED_ROWS, so no task numbers a whole one.
    """
    # One row per length.
    parts = counts.select(F.col("length").alias("__length"), F.ceil(F.col("n") / NUMBERED_ROWS).alias("__parts"))
    dealt = pieces.join(F.broadcast(parts), F.col("length") == F.col("__length")) \
        .withColumn("__part", F.pmod(F.xxhash64("doc_id", "piece"), "__parts")).drop("__parts")
    earlier = Window.partitionBy("__length").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = dealt.groupBy("__length", "__part").agg(F.count("*").alias("__n")) \
        .select("__length", "__part", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__first"))
    within = F.row_number().over(Window.partitionBy("__length", "__part").orderBy("doc_id", "piece"))
    return join_small(dealt, firsts, ["__length", "__part"]) \
        .withColumn("__nth", F.col("__first") + within - 1).drop("__length", "__part", "__first")


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset (both long) to pieces, so that few sequences of at most `capacity` are needed.

    Takes doc_id, piece (together unique) and length (from 1 to `capacity`, else ValueError); other
    columns stay.  Pieces in a sequence lie without gaps from offset 0.  An empty
    table gives an empty one.
    """
    stored = materialize(pieces, "pieces")
    counts = stored.groupBy("length").agg(F.count("*").alias("n"))
    outside = counts.where(f"length IS NULL OR length NOT BETWEEN 1 AND {capacity}").first()
    if outside:
        raise ValueError(f"{outside.n} pieces have the length {outside.length}; sequences hold 1 to {capacity}")
    # At most `capacity` rows.
    found = places({r.length: r.n for r in counts.collect()}, capacity)
    keys = found[:, 0] << 40 | found[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, nth = batch["length"].to_numpy().astype(np.int64), batch["__nth"].to_numpy()
            _, first, copies, sequence, offset = found[np.searchsorted(keys, length << 40 | nth, "right") - 1].T
            nth = nth - first
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence + nth // copies), pa.array(offset + nth % copies * length)],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    numbered = number_pieces(stored, counts).select(*stored.columns, "__nth")
    schema = stored.schema.add("sequence_id", "long").add("offset", "long")
    return numbered.mapInArrow(place, schema)


def join_sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the token ids of each sequence, from packed pieces that carry ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.aggregate(parts, F.lit(b""), lambda a, p: F.concat(a, p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces with a checksum of their ids and their place; the rank file is in $TOKENIZER_DIR."""
    ranks = model_bytes(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    pieces = token_pieces(documents(spark, tables_dir), ranks)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
