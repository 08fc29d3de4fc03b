"""Corpus operators against plain statements of their rules, on small made-up rows."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tracklab.llm import near_duplicates
from tracklab.llm.components import connected_components
from tracklab.llm.fingerprints import fingerprint_edits, paragraph_lanes
from tracklab.llm.license_scan import scan_licenses
from tracklab.llm.near_duplicates import group_near_duplicates
from tracklab.llm.quality_rules import keep_good, score_quality
from tracklab.llm.repeated_lines import remove_repeated_lines
from tracklab.llm.repeated_passages import remove_repeats
from tracklab.llm.sentencepiece_codec import MODEL_FILE, encode_texts, model_bytes
from tracklab.llm.source_mixing import mix_sources, mixture
from tracklab.llm.vector_search import nearest_vectors
from tracklab.llm.web_archives import archive_payloads, read_archives
from tracklab.session import run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, row string, bucket int"


def prose(seed: int, n: int) -> list[str]:
    """Made-up words."""
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n)]


def texts() -> list:
    a, b = prose(1, 120), prose(2, 60)
    near = a[:70] + ["changed"] + a[71:]
    return [" ".join(a), " ".join(near), " ".join(a), None, "", " \t\n", "one two", "One TWO",
            " ".join(prose(3, 40) + b), " ".join(b + prose(4, 40)), "la la " * 60, "  two  spaces\n\nand ▁ marks \x00 𝒳é漢",
            "\n".join([" ".join(prose(5, 30)), " ".join(b), " ".join(prose(6, 30))]),
            "\n".join([" ".join(prose(7, 30)), " ".join(b), " ".join(prose(8, 30))]),
            "Released under the MIT License. Apache License, Version 2; CC BY-NC cc by nc", " ".join(prose(9, 30_000))]


@pytest.fixture(scope="module")
def docs(spark):
    # The last two columns have names that operators use themselves.
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, f"s{i % 4}", len(t or ""), "x", i) for i, t in enumerate(texts())], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def split(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_encoding_equals_the_library(spark, docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    model, library = model_bytes(spark, path), sentencepiece.SentencePieceProcessor(model_file=path)
    got = by_id(encode_texts(docs, model))
    for i, t in enumerate(texts()):
        assert got[i].ids == library.encode(t or "")
        assert got[i].decoded == library.decode(got[i].ids)
    assert encode_texts(empty, model).count() == 0


@pytest.mark.parametrize("crowd", [20_000, 1])
def test_repeated_passages_equal_brute_force(docs, empty, crowd):
    seen, want = set(), {}
    for i, t in enumerate(texts()):
        words = split(t)
        keep = [True] * len(words)
        for a in range(len(words) - 19):
            window = tuple(words[a:a + 20])
            if window in seen:
                keep[a:a + 20] = [False] * 20
            seen.add(window)
        want[i] = " ".join(w for w, k in zip(words, keep) if k)
    got = by_id(remove_repeats(docs, crowd=crowd))
    assert {i: r.kept for i, r in got.items()} == want
    assert remove_repeats(empty).count() == 0


def test_near_duplicates_equal_brute_force(docs, empty):
    sets = {}
    for i, t in enumerate(texts()):
        words = split((t or "").lower())
        sets[i] = {tuple(words[a:a + 5]) for a in range(len(words) - 4)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = by_id(group_near_duplicates(docs))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert group_near_duplicates(empty).count() == 0


def test_links_among_many_texts_near_the_threshold(spark):
    # Made-up versions of one text, most of them just below or above a similarity of 0.8 to each other.
    rng, base = np.random.default_rng(5), prose(10, 200)
    versions = []
    for i in range(40):
        words = list(base)
        for at in rng.choice(200, 2 + i % 5, replace=False):
            words[at] = f"new{rng.integers(0, 30)}"
        versions.append(words)
    sets = [{tuple(w[a:a + 5]) for a in range(196)} for w in versions]
    links = [(a, b) for a in range(40) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    group = list(range(40))
    for _ in group:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    got = by_id(group_near_duplicates(spark.createDataFrame(list(enumerate(map(" ".join, versions))), "doc_id long, text string")))
    assert 0 < len(links) < 780 and [got[i].component_id for i in range(40)] == group


def test_texts_just_below_the_threshold_are_rarely_compared(spark):
    # Made-up versions of one text without 5 of 20 words: those that lack at most 2 in common are no links.
    rng, base = np.random.default_rng(6), prose(11, 200)
    gone = []
    for _ in range(2000):
        new = set(rng.choice(20, 5, replace=False) * 9 + 10)
        if all(len(new & g) <= 2 for g in gone):
            gone.append(new)
    versions = [[w for at, w in enumerate(base) if at not in g] for g in gone]
    n = len(versions)
    versions += [w[:-1] for w in versions[:5]]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(versions)], "doc_id long, text string")
    parts = spark.createDataFrame([(1, i, len(w) - 4, i) for i, w in enumerate(versions)], "bucket long, doc_id long, n_shingles long, component long")
    sets = near_duplicates.full_sets(docs, parts, 5)
    pairs = {(r.a, r.b) for r in near_duplicates.all_pairs(parts, near_duplicates.rare_shingles(sets), near_duplicates.parities(sets), 80).collect()}
    assert n > 30 and {(i, n + i) for i in range(5)} <= pairs and len(pairs) <= 3 * n


def test_components_of_a_long_path_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 140)}


def test_fingerprints_of_equal_and_reordered_texts(spark, docs, empty):
    got = by_id(fingerprint_edits(docs))
    assert len(got) == len(texts())
    assert got[0].fingerprint == got[2].fingerprint != got[1].fingerprint
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got.values())
    turned = by_id(fingerprint_edits(spark.createDataFrame([(1, "a b\nc d\ne"), (2, "e\na b\nc d"), (3, "e\na b\nc")], "doc_id long, text string")))
    assert turned[1].fingerprint == turned[2].fingerprint != turned[3].fingerprint
    assert fingerprint_edits(empty).count() == 0


def test_edited_texts_equal_plain_slices(docs):
    got, all_texts = by_id(fingerprint_edits(docs)), [t or "" for t in texts()]
    for i, text in enumerate(all_texts):
        quarter, after = len(text) // 4, all_texts[(i + 1) % len(all_texts)]
        edited = text[:len(text) - quarter] + after[:quarter]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())


def test_license_places_and_labels(docs, empty):
    row = by_id(scan_licenses(docs))[14]
    assert (row.n_base, row.first_word, row.last_word, row.base_labels, row.score) == (4, 1, 12, "apache-2,cc-by-nc,mit", 1.0)
    assert by_id(scan_licenses(docs))[3].n_words == 0
    assert scan_licenses(empty).count() == 0


def test_fingerprints_tell_colliding_paragraphs_apart(spark):
    # Made-up paragraphs with the same 64-bit hash under Spark's own seed.
    pair = ["dteatjbl" + "x" * 24 + "aaqgbmfv" + "x" * 24, "ybgrcbaz" + "x" * 24 + "xH,(#}^=" + "x" * 24]
    rows = spark.createDataFrame([(p,) for p in pair], "text string").select(F.xxhash64("text"), paragraph_lanes(F.col("text"))).collect()
    assert rows[0][0] == rows[1][0] and rows[0][1] != rows[1][1]


def test_notices_of_other_licenses_get_no_label(spark):
    commons = "This work is licensed under a Creative Commons Attribution{} International License."
    mozilla = "This Source Code Form is subject to the terms of the Mozilla Public License, {}."
    apache = "Licensed under the {} (the License); you may not use this file except in compliance with the License."
    want = {
        commons.format(" 4.0"): "cc-by", commons.format(" 3.0"): "cc-by", commons.format("-NonCommercial 4.0"): "",
        commons.format("-ShareAlike 4.0"): "", commons.format("-NonCommercial-NoDerivatives 4.0"): "",
        mozilla.format("v. 2.0"): "mpl-2", mozilla.format("version 2.0"): "mpl-2", mozilla.format("v. 1.1"): "",
        apache.format("Apache License, Version 2.0"): "apache-2", apache.format("Educational Community License, Version 2.0"): "",
        "Before it. " + commons.format(" 4.0") + " No commercial use of the name.": "cc-by",
    }
    got = by_id(scan_licenses(spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")))
    assert {t: got[i].labels for i, t in enumerate(want)} == want
    assert all((r.score > 0) == (r.labels != "") for r in got.values())


def test_repeated_lines_go_from_the_later_text(docs, empty):
    got = by_id(remove_repeated_lines(docs))
    assert got[12].text == texts()[12]
    assert got[13].text == "\n".join(texts()[13].split("\n")[::2])
    assert got[2].text == "" and got[3].text is None and got[6].text == "one two"
    assert remove_repeated_lines(docs).columns == [*docs.columns, "n_removed"]
    assert remove_repeated_lines(empty).count() == 0


def test_archives_give_payloads_back(spark, docs, empty):
    rows = docs.withColumn("text", F.when(F.col("doc_id") == 15, F.repeat("text", 12)).otherwise(F.col("text")))
    archives = archive_payloads(rows, run_dir(spark, "warc-test"), "doc_id", "text", "source")
    chunks = {}
    for r in read_archives(archives).orderBy("record_id", "chunk_no").collect():
        chunks.setdefault(r.record_id, []).append(r)
    for r in rows.collect():
        own = chunks[r.doc_id]
        source = chunks[own[0].refers_to] if own[0].record_type == "revisit" else own
        assert b"".join(c.data for c in source) == (r.text or "").encode()
        assert own[-1].total_bytes == own[-1].bytes_so_far == len((r.text or "").encode())
    assert len(chunks[15]) > 1 and chunks[0][0].refers_to == 2
    assert read_archives(archive_payloads(empty, run_dir(spark, "warc-test"), "doc_id", "text", "source")).count() == 0


def test_nearest_vectors_skip_unusable_ones(spark):
    rng = np.random.default_rng(0)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 8)).astype(np.float32))]
    rows += [(300 + i, rows[0][1]) for i in range(30)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [float("inf")] * 8), (905, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<float>")
    got = {}
    for r in nearest_vectors(table, table.where("vec_id % 20 = 0"), shard_rows=100).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    x, hits = np.array([v for _, v in rows], float), 0
    for q, found in got.items():
        scores = x @ x[q]
        want = [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != q][:20]
        hits += len(set(want) & set(found))
    assert set(got) == set(range(0, 330, 20)) and hits >= 0.9 * 20 * len(got)
    assert nearest_vectors(table.limit(0), table).count() == 0


def test_mixing_keeps_rows_and_the_share(spark, docs, empty):
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("some words of text").alias("text"),
                                    F.when(F.col("id") % 10 == 0, "rare").otherwise("hot").alias("source"), F.lit("en").alias("lang"))
    chance = {r.source: r.chance for r in mix_sources(many, share=0.5).select("source", "chance").distinct().collect()}
    assert chance["rare"] > chance["hot"] and abs(0.1 * chance["rare"] + 0.9 * chance["hot"] - 0.5) < 0.05
    assert mix_sources(docs).select("row.*").columns == docs.columns and mix_sources(docs).count() == len(texts())
    assert mix_sources(empty).count() == 0


def test_mixture_reaches_its_target_shares(spark):
    # Made-up texts, very unevenly spread over sources, languages and topics.
    at = F.col("id")
    many = spark.range(20_000).select(
        at.alias("doc_id"), F.when(at % 50 == 0, "small").when(at % 7 < 2, "middle").otherwise("large").alias("source"),
        F.when(at % 11 == 0, "de").otherwise("en").alias("lang"),
        F.when(at % 89 == 0, "see www.example.org for more words").otherwise("just some words of text").alias("text"))
    rows = mix_sources(many).groupBy("source", "lang", "topic").agg(F.sum("n_tokens"), F.sum(F.col("n_tokens") * F.col("copies"))).collect()
    size, mixed = sum(r[3] for r in rows), sum(r[4] for r in rows)
    assert abs(mixed / size - 0.8) < 0.02
    for part in range(3):
        total = lambda column, value: sum(r[column] for r in rows if r[part] == value)
        values = {r[part] for r in rows}
        powers = {v: (total(3, v) / size) ** 0.7 for v in values}
        for v in values:
            assert total(4, v) / mixed == pytest.approx(powers[v] / sum(powers.values()), rel=0.1, abs=0.002)
    assert mixture(many).columns == many.columns and 5 * mixture(many).count() == mixed


def test_quality_learns_made_up_junk(spark, docs, empty):
    # Junk here is made up: words with bars between.
    rows = [(i, (" | " if i % 4 == 0 else " ").join(prose(i, 50)), int(i % 4 != 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = score_quality(table.drop("quality"), table.select("doc_id", "quality")).where("held_out").join(table, "doc_id").collect()
    assert np.mean([(r.score >= 0.3) == (r.quality == 1) for r in scored]) > 0.95
    assert keep_good(docs, table.select("doc_id", "quality").limit(0)).columns == docs.columns
    assert keep_good(empty, table.select("doc_id", "quality")).count() == 0


def test_held_out_labels_teach_nothing(spark):
    # Made-up texts and labels; those of held-out documents are turned round in the second table.
    rows = [(i, (" | " if i % 3 == 0 else " ").join(prose(i, 30)), int(i % 3 != 0)) for i in range(200)]
    held = lambda i: zlib.crc32(str(i).encode()) % 5 == 0
    table = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    scores = [by_id(score_quality(table, spark.createDataFrame(labels, "doc_id long, quality int"))) for labels in (
        [(i, q) for i, _, q in rows], [(i, 1 - q if held(i) else q) for i, _, q in rows])]
    assert scores[0] == scores[1] and all(r.held_out == held(i) for i, r in scores[0].items())
