"""Line removal against a search for every run, on made-up texts."""

import numpy as np

from tracklab.llm.repeated_lines import remove_repeated_lines

SCHEMA = "doc_id long, text string, late int"


def without_repeats(texts: dict, window: int) -> dict:
    """Texts and removed lines, by looking up every run of enough words."""
    seen, done = set(), {}
    for i in sorted(texts):
        if texts[i] is None:
            done[i] = (None, 0)
            continue
        lines = texts[i].split("\n")
        kept = [True] * len(lines)
        for a in range(len(lines)):
            runs = [(tuple(lines[a:b]), b) for b in range(a + 1, len(lines) + 1) if sum(len(x.split()) for x in lines[a:b]) >= window]
            for run, b in runs:
                if run in seen:
                    kept[a:b] = [False] * (b - a)
            seen |= {r for r, _ in runs}
        done[i] = ("\n".join(x for x, k in zip(lines, kept) if k), kept.count(False))
    return done


def test_removal_equals_a_search_for_every_run(spark):
    rng = np.random.default_rng(6)
    pool = ["", " ", "one", "two  words", "x y　z", "a b c d e f", "é" * 9, "long line " * 6, "\t", "same same same", "漢 字   e", "B"]
    texts = {int(i): "\n".join(rng.choice(pool, rng.integers(1, 14))) for i in rng.permutation(250)}
    # Repeats in other contexts than at their first place, within one text, and overlapping.
    texts |= {300: None, 301: "", 302: "a b c d\n" * 9, 303: texts[5], 304: texts[7] + "\nnew\n" + texts[5] + "\n" + texts[9]}
    rows = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], SCHEMA)
    got = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(rows, gram=4, window=10).collect()}
    assert got == without_repeats(texts, 10)
    assert sum(n for _, n in got.values()) > 100
