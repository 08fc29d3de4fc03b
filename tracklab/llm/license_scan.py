"""License notices in documents, found by diagonal voting and verified word by word.

The hashes of every three consecutive words are joined with the table of all
templates' words.  A hit at word p of a document and word q of a template votes
for the diagonal p - q, where the template would start.  Words left out or added
move the rest of a notice to a neighbouring diagonal, so those are merged.  A span
is a candidate if enough of its template's places voted for it.  Its words, and
those around it, are then compared with the template's: a notice doesn't count if
the difference makes it another license.
"""

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklab.llm.text import PUNCTUATION, Words, documents, slices, split_words, whole_shingles
from tracklab.session import join_small, materialize

GRAM = 3
# Most words that a notice may have in one place instead of its template's, such as the name of an owner.
SLACK = 8
# Share of a template's places that must have voted, and the least share for a diagonal to count.
COVERED, NOISE = 0.7, 0.03
# Documents with hits that may be broadcast to the scan of the texts.
SMALL = 200_000

# Phrases that count wherever their words stand consecutively.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

# A notice without one of these words of its template, or with one of the others added, is another license.
NEEDED = set("apache mozilla gnu creative commons attribution free source with without".split())
FOREIGN = set("non noncommercial commercial nc share alike sharealike sa no noderivatives noderivs derivative derivatives nd not "
              "lesser library affero academic educational research evaluation personal internal".split())
# Terms that take back what a notice grants, if they stand among the AROUND words before or after it.
AROUND = 30
RESTRICTED = re.compile(
    r"\b(commons clause|not (for )?evil|non ?commercial (use|purposes?) only|only for non ?commercial|not for commercial"
    r"|(not be (used|sold)|no use) (for )?commercial(ly)?|commercial (use|purposes?|redistribution) (is|are) (not|forbidden|prohibited)"
    r"|(academic|educational|research|evaluation|personal|internal) (use|purposes?) only)\b")


def read_notices() -> dict[str, str]:
    """Notices by label, found also with small changes: the files of the folder `licenses`."""
    return {p.stem: p.read_text() for p in sorted((Path(__file__).parent / "licenses").glob("*.txt"))}


class Templates(NamedTuple):
    """Labels and words of all phrases and notices, and rows (gram, template, offset, n_grams, is_phrase) of their grams."""
    labels: list[str]
    words: list[list[str]]
    grams: list[tuple]


def word_list(words: Words, start: int, end: int) -> list[str]:
    return [words.data[a:b].tobytes().decode(errors="replace") for a, b in zip(words.starts[start:end], words.ends[start:end])]


def read_templates(phrases: dict[str, str], notices: dict[str, str]) -> Templates:
    texts = [*phrases.values(), *notices.values()]
    words = split_words(pa.array(texts, pa.string()), PUNCTUATION, lower=True)
    if len(texts) and words.counts.min() < GRAM:
        raise ValueError(f"a template needs {GRAM} words or more: {texts[words.counts.argmin()]!r}")
    at, grams = whole_shingles(words, GRAM)
    template = words.rows[at]
    return Templates([*phrases, *notices], [word_list(words, a, a + n) for a, n in zip(words.firsts, words.counts)],
                     list(zip(grams.view(np.int64).tolist(), template.tolist(), words.places[at].tolist(),
                              (words.counts - GRAM + 1)[template].tolist(), (template < len(phrases)).tolist())))


def same_license(template: list[str], found: list[str], versioned: bool) -> bool:
    """Whether the words in which a notice differs from its template leave it the same license.

    Words of `found` before the first and after the last common one don't belong
    to the notice.  Numbers other than 0 matter if `versioned`.
    """
    changes = SequenceMatcher(None, template, found, autojunk=False).get_opcodes()
    common = [i for i, change in enumerate(changes) if change[0] == "equal"]
    if not common:
        return False
    missing, added = set(), set()
    for i, (kind, a, b, c, d) in enumerate(changes):
        inside = common[0] < i < common[-1]
        if kind != "equal":
            missing.update(template[a:b])
            added.update(found[c:d] if inside else [])
            if max(b - a, d - c if inside else 0) > SLACK:
                return False
    number = lambda w: versioned and w.isdecimal() and int(w) > 0
    return not (missing & NEEDED or added & FOREIGN or any(map(number, missing | added)))


def word_grams(docs: DataFrame) -> DataFrame:
    """(doc_id, place, gram) of every GRAM consecutive words."""
    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch["text"], PUNCTUATION, lower=True)
            at, grams = whole_shingles(words, GRAM)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(words.rows[at])), pa.array(words.places[at]), pa.array(grams.view(np.int64))],
                ["doc_id", "place", "gram"])

    return docs.select("doc_id", "text").mapInArrow(grams, "doc_id long, place long, gram long")


def vote(grams: DataFrame, templates: DataFrame) -> DataFrame:
    """(doc_id, template, is_phrase, start, last, share) of each phrase in full and each span that may be a notice.

    `start` and `last` are the smallest and largest word at which the template would begin.
    """
    kind = ["doc_id", "template", "n_grams", "is_phrase"]
    diagonals = join_small(grams, templates, "gram") \
        .groupBy(*kind, (F.col("place") - F.col("offset")).alias("diagonal")).agg(F.count("*").alias("votes")) \
        .where(F.when(F.col("is_phrase"), F.col("votes") == F.col("n_grams")).otherwise(F.col("votes") >= NOISE * F.col("n_grams")))
    order = Window.partitionBy(*kind).orderBy("diagonal")
    apart = F.col("is_phrase") | (F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order), F.lit(0)) > SLACK)
    return diagonals.withColumn("apart", apart.cast("long")).withColumn("span", F.sum("apart").over(order)) \
        .groupBy(*kind, "span").agg(F.min("diagonal").alias("start"), F.max("diagonal").alias("last"),
                                    F.least(F.lit(1.0), F.sum("votes") / F.col("n_grams")).alias("share")) \
        .where(F.col("share") >= COVERED).drop("n_grams", "span")


def is_notice(words: Words, text: int, span: dict, templates: Templates) -> bool:
    """Whether a span of a text, and the words around it, grant what the template does."""
    own, label = templates.words[span["template"]], templates.labels[span["template"]]
    low, count = words.firsts[text], int(words.counts[text])
    begin, end = max(0, span["start"]), min(span["last"] + len(own) + SLACK, count)
    # A label that ends in a number names a version.
    if not same_license(own, word_list(words, low + begin, low + end), label[-1].isdecimal()):
        return False
    near = word_list(words, low + max(0, begin - AROUND), low + min(end + AROUND, count))
    return not RESTRICTED.search(" ".join(near))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] | None = None) -> DataFrame:
    """License labels of every document.

    Takes doc_id (long, unique) and text.  Words are runs of letters and digits,
    with A-Z in lower case; null texts have none.  `notices` are those of
    `read_notices` unless given.  Returns doc_id, n_words, n_base (places where a
    phrase stands in full), first_word and last_word (the smallest and largest of
    them, or null), base_labels (of the phrases), labels (also of notices), both
    sorted and joined by commas, and score (the largest share of a template found,
    0 without labels).  A notice that other terms nearby restrict gets no label.
    """
    templates = read_templates(phrases, read_notices() if notices is None else notices)
    table = docs.sparkSession.createDataFrame(templates.grams, "gram long, template int, offset int, n_grams int, is_phrase boolean")
    base = F.col("is_phrase")
    found = materialize(vote(word_grams(docs), table).groupBy("doc_id").agg(
        F.count(F.when(base, True)).alias("n_base"), F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"), F.collect_set(F.when(base, F.col("template"))).alias("phrases"),
        F.collect_list(F.when(~base, F.struct("template", "start", "last", "share"))).alias("spans")), "license-spans")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch["text"], PUNCTUATION, lower=True)
            names = lambda held: ",".join(sorted({templates.labels[i] for i in held}))
            rows = []
            for i, (held, spans) in enumerate(zip(batch["phrases"].to_pylist(), batch["spans"].to_pylist())):
                kept = [s for s in spans or [] if is_notice(words, i, s, templates)]
                held = held or []
                rows.append((names(held), names([*held, *(s["template"] for s in kept)]),
                             max([1.0 if held else 0.0, *(s["share"] for s in kept)])))
            base_labels, labels, score = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(words.counts.astype(np.int64)), batch["n_base"], batch["first_word"], batch["last_word"],
                 pa.array(base_labels), pa.array(labels), pa.array(score)],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return join_small(docs.select("doc_id", "text"), found, "doc_id", "left", SMALL).fillna(0, ["n_base"]).mapInArrow(
        verify, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of every document."""
    return scan_licenses(documents(spark, tables_dir))
