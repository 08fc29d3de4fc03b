import datetime as dt
import random
from collections import Counter

from tracklab.operators import topic_health as th


def _ts(m):
    return dt.datetime(2026, 3, 2, 0, 0) + dt.timedelta(minutes=m)


def test_late_messages_match_running_max(spark):
    times = [0, 5, 3, 4.5, 10, 2, 11, 9.5, 30, 1]
    rows = [(p, o, _ts(t + p)) for p in range(2) for o, t in enumerate(times)]
    df = spark.createDataFrame(rows, "partition INT, offset LONG, timestamp TIMESTAMP")
    got = {(r["partition"], r["offset"]): r["lateness_us"] for r in th.late_messages(df, span=3).collect()}
    expected = {}
    for p in range(2):
        prior = None
        for o, t in enumerate(times):
            ts = _ts(t + p)
            if prior is not None and (prior - ts).total_seconds() > 60:
                expected[(p, o)] = int((prior - ts).total_seconds() * 1_000_000)
            prior = ts if prior is None else max(prior, ts)
    assert got == expected


def test_rewinds_and_lag(spark):
    commits = [("g", 0, 10, _ts(1)), ("g", 0, 10, _ts(2)), ("g", 0, 7, _ts(3)), ("g", 0, 12, _ts(4)),
               ("h", 0, 5, _ts(1)), ("h", 0, 3, _ts(1)), ("h", 1, 2, _ts(5))]
    c = spark.createDataFrame(commits, "group_id STRING, partition INT, committed_offset LONG, committed_at TIMESTAMP")
    rew = sorted((r["group_id"], r["from_offset"], r["to_offset"], r["replayed"])
                 for r in th.commit_rewinds(c).collect())
    assert rew == [("g", 10, 7, 3), ("h", 5, 3, 2)]
    msgs = spark.createDataFrame([(0, o) for o in range(20)] + [(1, o) for o in range(4)],
                                 "partition INT, offset LONG")
    lag = {(r["group_id"], r["partition"]): (r["committed_offset"], r["lag"])
           for r in th.consumer_lag(c, msgs).collect()}
    assert lag == {("g", 0): (12, 8), ("h", 0): (5, 15), ("h", 1): (2, 2)}


def test_rewinds_do_not_depend_on_the_span(spark):
    # Made-up commits with equal times, gaps, and unknown offsets, times and groups.
    draw = random.Random(4)
    commits = [(draw.choice(["g", "h", None]), draw.randrange(2), draw.choice([None, *range(30)]), draw.choice([None, *map(_ts, range(40))]))
               for _ in range(400)]
    order = lambda c: (c[3] is not None, c[3] or _ts(0), c[2] is None, -(c[2] or 0))
    want = Counter()
    for key in {c[:2] for c in commits}:
        own = sorted((c for c in commits if c[:2] == key), key=order)
        want.update((*key, a[2], b[2]) for a, b in zip(own, own[1:]) if None not in (a[2], b[2]) and b[2] < a[2])
    table = spark.createDataFrame(commits, "group_id STRING, partition INT, committed_offset LONG, committed_at TIMESTAMP")
    for span in (1, 7, 3600):
        rows = th.commit_rewinds(table, span).collect()
        assert Counter((r.group_id, r.partition, r.from_offset, r.to_offset) for r in rows) == want


def test_resent_first_copy(spark):
    rows = [(1, 5, b"a"), (0, 9, b"a"), (0, 3, b"b"), (2, 1, b""), (3, 0, b""), (0, 1, None), (0, 2, None)]
    df = spark.createDataFrame([(p, o, bytearray(v) if v is not None else None) for p, o, v in rows],
                               "partition INT, offset LONG, value BINARY")
    got = {bytes(r["value"]): (r["n_copies"], r["first_partition"], r["first_offset"])
           for r in th.resent_messages(df).collect()}
    assert got == {b"a": (2, 0, 9), b"": (2, 2, 1)}


def test_quarantine_report_counts_rejections(spark):
    from tests.conftest import data_dir
    from tracklab.plans import topic
    folder = data_dir("odd")
    rep = topic.quarantine_report(spark, folder).collect()
    verdicts = topic.split_malformed_messages(spark, folder)
    rejected = verdicts.where("NOT valid").groupBy("reason", "partition").count().collect()
    assert {(r["reason"], r["partition"]): r["n_messages"] for r in rep} == \
        {(r["reason"], r["partition"]): r["count"] for r in rejected}
