from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.csv_model import encode, verdict
from tracklab.config import SOURCE_COLUMNS
from tracklab.functions.records import encode_record, reject_reason, split_record


def _row(fields):
    return ",".join(fields)


GOOD = _row(["1", "Artist", "Title", "TID"] + ["0.5"] * 16)
# Made-up messages for the test, covering every kind of defect.
CASES = [
    None,
    b"",
    b"   ",
    b"\t \r\n",
    GOOD.encode(),
    _row(["1", '"A, ""B"""', "x\ny"] + ["0"] * 17).encode(),
    _row(["1", '"multi\nline"', "t"] + ["0"] * 17).encode(),
    _row(["1"] * 19).encode(),
    _row(["1"] * 21).encode(),
    (GOOD + ",").encode(),
    ('"open,' + GOOD).encode(),
    _row(['"a"x'] + ["1"] * 19).encode(),
    (GOOD + "\n" + GOOD).encode(),
    (GOOD + "\r\n" + GOOD).encode(),
    (GOOD + "\n").encode(),
    b"\xff\xfe" + GOOD.encode(),
    ",".join(["id"] + SOURCE_COLUMNS[1:]).encode(),
    _row(['ab"c'] + ["1"] * 19).encode(),
    _row(["", ""] + ["1"] * 18).encode(),
    _row(["1", "éè \U0001F600 ", " spaced "] + ["1"] * 17).encode(),
    _row(["1", '"' + "long title " * 2000 + '"'] + ["1"] * 18).encode(),
    _row(["1", "x" * 30000] + ["1"] * 18).encode(),
    (GOOD + "\n" + '"unclosed').encode(),
    b'\r""',
    (GOOD + '\n""').encode(),
]


def _check(spark, values):
    df = spark.createDataFrame([(i, bytearray(v) if v is not None else None)
                                for i, v in enumerate(values)], "i INT, value BINARY")
    out = df.select("i", reject_reason("value").alias("reason"),
                    F.when(reject_reason("value").isNull(), split_record("value")).alias("fields"))
    got = {r["i"]: (r["reason"], r["fields"]) for r in out.collect()}
    for i, v in enumerate(values):
        assert got[i] == verdict(v), (v, got[i], verdict(v))


def test_verdicts_match_the_rules(spark):
    _check(spark, CASES)


field = st.one_of(st.none(), st.text(alphabet='ab ,"\n\ré\U0001F600', max_size=6))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(field, min_size=18, max_size=22), min_size=1, max_size=10),
       st.lists(st.text(alphabet='a,"\n\r ', max_size=12), max_size=10))
def test_random_records(spark, rows, junk):
    values = [encode(r).encode() for r in rows] + [j.encode() for j in junk]
    _check(spark, values)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(field, min_size=20, max_size=20), min_size=1, max_size=8))
def test_encode_matches_producer_rule(spark, rows):
    df = spark.createDataFrame([tuple(r) for r in rows], ", ".join(f"{c} STRING" for c in SOURCE_COLUMNS))
    got = [r[0] for r in df.select(encode_record(SOURCE_COLUMNS)).collect()]
    assert got == [encode(r) for r in rows]


def test_round_trip_of_ordinary_rows(spark):
    rows = [["1", 'Say "hi", then go', "line\nbreak", None] + ["0.1"] * 16,
            ["2", "", " spaces inside ", "x"] + [None] * 16]
    df = spark.createDataFrame([tuple(r) for r in rows], ", ".join(f"{c} STRING" for c in SOURCE_COLUMNS))
    enc = df.select(encode_record(SOURCE_COLUMNS).cast("binary").alias("value"))
    back = [r[0] for r in enc.select(split_record("value")).collect()]
    assert back == [[f if f != "" else None for f in r] for r in rows]
