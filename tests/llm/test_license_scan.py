"""License labels: phrase places against a plain search, and notices with changes that matter or don't."""

import re

import pytest

from tracklab.llm.license_scan import PHRASES, read_notices, scan_licenses

NOTICES = read_notices()


def scan(spark, texts: list, **options) -> list:
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), **options).collect()
    return sorted(rows, key=lambda r: r.doc_id)


def phrase_places(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for label, phrase in PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({n for _, n in found}))


def test_phrases_equal_a_plain_search(spark):
    # Made-up texts with phrases at edges, in parts, repeated, and across texts.
    texts = [None, "", "...", "under the MIT", "license apache", "CC-BY-NC", "cc by nc by nc cc by nc", "É under the mit license2",
             "x " * 3000 + "Under The MIT License, apache license\nversion 2" + " y" * 3000, "under the mit license " * 500, "cc by", "nc"]
    got = scan(spark, texts)
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got] == [phrase_places(t) for t in texts]


@pytest.mark.parametrize("around", ["{}", "Copyright 2020 A. Writer\n\n{}\n\nint main() { return 0; }"])
def test_whole_notices_get_their_own_label_only(spark, around):
    got = scan(spark, [around.replace("{}", text) for text in NOTICES.values()])
    assert [r.labels for r in got] == list(NOTICES)


def test_changes_that_matter(spark):
    # Made-up notices: standard texts with names filled in, terms added or parts left out.
    mit, bsd, apache = NOTICES["mit"], NOTICES["bsd-3-clause"], NOTICES["apache-2"]
    want = {
        bsd.replace("copyright holder nor", "University of Somewhere in the North nor"): "bsd-3-clause",
        mit.replace("AUTHORS OR COPYRIGHT HOLDERS", "X CONSORTIUM"): "mit",
        mit.replace("THE SOFTWARE IS", "The Software shall be used for Good, not Evil. THE SOFTWARE IS"): "",
        mit.split(", including")[0] + ". The Software shall be used for Good, not Evil.": "",
        "Commons Clause License Condition v1.0. " + apache: "",
        apache + " With Commons Clause.": "",
        bsd.split("1.")[0] + "Commercial use is forbidden.": "",
        bsd + " Commercial use is forbidden.": "",
        bsd.replace("3. Neither", "3. Commercial use needs a license. 4. Neither"): "",
    }
    # Without phrases: the one for Apache stands in its notice, and keeps its label whatever else is there.
    got = scan(spark, list(want), phrases={})
    assert [r.labels for r in got] == list(want.values())
    assert [r.score > 0 for r in got] == [bool(w) for w in want.values()]
