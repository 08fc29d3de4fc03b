"""SentencePiece encoding and decoding of a corpus with a merge-type (BPE) vocabulary.

A text is escaped (a leading space is added, spaces become U+2581) and merged
from single characters: an agenda holds every adjacent pair of symbols that
forms a piece of the vocabulary, best score first and leftmost among equals.
The top pair is merged and its new neighbours join the agenda, until it is
empty.  No piece of the usual vocabularies continues past the start of the next
word, so words are merged on their own and remembered; where a vocabulary has
such pieces, the whole text is merged at once.  Every newly merged word is
compared with the sentencepiece library's result, a batch at a time.
"""

import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2

from tracklab.llm.text import documents, slices

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
REMEMBERED_WORDS = 600_000
SHORT = 40
NO_PIECE = float("inf")
LONGEST_REMEMBERED = 64
MERGE_TYPE = 2
NORMAL, USER_DEFINED, UNUSED = 1, 4, 5


class Codec:
    """Encoder and decoder for one model, given as the bytes of its file.

    Supports merge-type models with byte fallback, without normalization rules,
    user-defined or unused pieces; others raise ValueError.
    """

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules, kinds = proto.normalizer_spec, {p.type for p in proto.pieces}
        if (proto.trainer_spec.model_type != MERGE_TYPE or not proto.trainer_spec.byte_fallback
                or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
                or not rules.escape_whitespaces or kinds & {USER_DEFINED, UNUSED}):
            raise ValueError("only merge-type models with byte fallback and plain spacing are supported")
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.scores = {p.piece: -p.score for p in proto.pieces if p.type == NORMAL}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        joined = [p for p in self.scores if len(p) > 1]
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in joined)
        self.by_line = self.by_word and not any("\n" in p for p in joined)
        self.parts = re.compile(rf"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+" if self.by_line
                                else rf"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.known: dict[str, tuple[tuple[int, ...], str]] = {"": ((), "")}

    def merge(self, part: str) -> list[int]:
        """Ids of an escaped text, merged by the agenda of adjacent pairs."""
        symbols = self._merge_short(part) if len(part) <= SHORT else self._merge_long(part)
        ids = []
        for symbol in symbols:
            found = self.ids.get(symbol)
            ids += [self.bytes[b] for b in symbol.encode()] if found is None else [found]
        return ids

    def _merge_short(self, part: str) -> list[str]:
        """The agenda as a list of the pairs' scores in place order: quickest for a word."""
        score, symbols = self.scores.get, list(part)
        agenda = [score(a + b, NO_PIECE) for a, b in zip(part, part[1:])]
        while agenda and (best := min(agenda)) != NO_PIECE:
            i = agenda.index(best)
            joined = symbols[i] + symbols.pop(i + 1)
            symbols[i] = joined
            del agenda[i]
            if i:
                agenda[i - 1] = score(symbols[i - 1] + joined, NO_PIECE)
            if i < len(agenda):
                agenda[i] = score(joined + symbols[i + 1], NO_PIECE)
        return symbols

    def _merge_long(self, part: str) -> list[str]:
        """The agenda as a heap, whose work stays near linear for texts of any length."""
        score, symbols, n = self.scores.get, list(part), len(part)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = []

        def propose(i: int, j: int) -> None:
            pair = symbols[i] + symbols[j]
            if (found := score(pair)) is not None:
                heapq.heappush(agenda, (found, i, j, len(pair)))

        for i in range(n - 1):
            propose(i, i + 1)
        while agenda:
            _, i, j, size = heapq.heappop(agenda)
            # Either symbol may have been merged since the pair was proposed.
            if not symbols[i] or not symbols[j] or len(symbols[i]) + len(symbols[j]) != size:
                continue
            symbols[i], symbols[j] = symbols[i] + symbols[j], ""
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
                propose(i, after[i])
            if before[i] >= 0:
                propose(before[i], i)
        return [s for s in symbols if s]

    def split(self, text: str) -> list[str]:
        """The escaped text in parts that merge on their own; empty parts don't count."""
        if not text:
            return []
        if self.by_line and text[0] != " " and "  " not in text and SPACE not in text:
            return f"{SPACE}{text.replace(' ', f' {SPACE}')}".replace("\n", " \n ").split(" ")
        escaped = SPACE + text.replace(" ", SPACE)
        return self.parts.findall(escaped) if self.by_word else [escaped]

    def learn(self, parts: set[str]) -> dict[str, tuple[tuple[int, ...], str]]:
        """Merge parts and compare them with the library; remembers the short ones.

        Raises ValueError where the library has other ids.
        """
        # The library adds a leading space to what it gets, so each part goes without one,
        # and those that have none go after a line break, which stays a symbol of its own.
        plain = [p[1:].replace(SPACE, " ") if p[0] == SPACE else f"\n{p}" for p in parts]
        lead = self.library.encode("\n")
        out = {}
        for part, text, theirs in zip(parts, plain, self.library.encode(plain, num_threads=1)):
            ids = self.merge(part)
            if part != SPACE and ids != (theirs if part[0] == SPACE else theirs[len(lead):]):
                raise ValueError(f"the library encodes {text[:80]!r} differently")
            out[part] = tuple(ids), ",".join(map(str, ids))
        return out

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], str]]:
        """Ids of each text, and the same in decimal with commas between."""
        split = [self.split(t) for t in texts]
        known = self.known
        new = set(chain.from_iterable(split)).difference(known)
        learnt = self.learn(new) if new else {}
        if len(known) + len(learnt) > REMEMBERED_WORDS:
            known.clear()
            known[""] = (), ""
            learnt |= self.learn(set(chain.from_iterable(split)).difference(learnt, known))
        short = {p: v for p, v in learnt.items() if len(p) <= LONGEST_REMEMBERED}
        known.update(short)
        rest = learnt if len(short) < len(learnt) else None
        for parts in split:
            if rest is None:
                found = [known[p] for p in parts if p]
            else:
                found = [known.get(p) or rest[p] for p in parts if p]
            yield list(chain.from_iterable([f[0] for f in found])), ",".join([f[1] for f in found])

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.library.decode(ids, num_threads=1)


def model_bytes(spark: SparkSession, path: str) -> bytes:
    """The model file, from any file system that Spark reads."""
    if "://" not in path:
        path = f"file://{os.path.abspath(path)}"
    return bytes(spark.read.format("binaryFile").load(path).first().content)


def encode_texts(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every text, and the text they decode to.

    Returns `key`, ids (array of int), n_tokens, decoded, ids_sha256 (of the
    decimal ids joined by commas) and decoded_sha256.  A null text counts as
    empty and has no ids.  Repeated rows each give a row; an empty table gives
    none.  Needs no shuffle: each task handles its own rows in slices.
    """
    spark_model = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(spark_model.value)
        for batch in slices(batches, "text"):
            texts = [t or "" for t in batch["text"].to_pylist()]
            ids, decimals = map(list, zip(*codec.encode(texts)))
            decoded = codec.decode(ids)
            sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
            yield pa.RecordBatch.from_pydict({
                "key": batch["key"], "ids": pa.array(ids, pa.list_(pa.int32())), "n_tokens": pa.array(map(len, ids), pa.int64()),
                "decoded": decoded, "ids_sha256": list(map(sha, decimals)), "decoded_sha256": list(map(sha, decoded))})

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(encode, f"key {kind}, ids array<int>, n_tokens long, decoded string, "
                                   "ids_sha256 string, decoded_sha256 string").withColumnRenamed("key", key)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document, with the model in $TOKENIZER_DIR."""
    model = model_bytes(spark, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return encode_texts(documents(spark, tables_dir), model).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
