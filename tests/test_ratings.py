import hashlib
import math
import os

from tests.conftest import data_dir
from tracklab.plans import tracks as plans


def _rotl(x, r):
    return ((x << r) | (x >> (32 - r))) & 0xFFFFFFFF


def _mix(h, k):
    k = (k * 0xCC9E2D51) & 0xFFFFFFFF
    k = _rotl(k, 15)
    k = (k * 0x1B873593) & 0xFFFFFFFF
    h ^= k
    h = _rotl(h, 13)
    return (h * 5 + 0xE6546B64) & 0xFFFFFFFF


def spark_hash(text, seed=42):
    """Murmur3 x86_32 as Spark's `hash` applies it to a string.

    Whole 4-byte little-endian blocks, then each remaining byte mixed on its
    own as a sign-extended block, then the usual finalisation.
    """
    data = text.encode("utf-8")
    h = seed
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        h = _mix(h, int.from_bytes(data[i:i + 4], "little"))
    for b in data[n:]:
        h = _mix(h, (b - 256 if b > 127 else b) & 0xFFFFFFFF)
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def item_of(track_id):
    return abs(spark_hash(track_id)) % (1 << 31)


def test_known_value():
    assert spark_hash("0123456789abcdefghijkl") == -1975190321


def test_hash_track_ids_match_model(spark):
    folder = data_dir("odd")
    got = {r["track_id"]: (r["item_id_int"], r["user_id"]) for r in plans.hash_track_ids(spark, folder).collect()}
    ids = {r[0] for r in spark.read.parquet(os.path.join(folder, "track_rows.parquet")).select("track_id").collect()
           if r[0] is not None}
    assert set(got) == ids
    for t, (item, user) in got.items():
        assert item == item_of(t) and user == item % 100000
    odd = ["", "é", "ab\U0001F600", " x ", "abc"]
    df = spark.createDataFrame([(t,) for t in odd], "track_id STRING")
    from tracklab.operators.ratings import hash_track_ids
    got = {r["track_id"]: r["item_id_int"] for r in hash_track_ids(df).collect()}
    assert got == {t: item_of(t) for t in odd}


def test_ratings_match_model(spark):
    folder = data_dir("sf0.01")
    got = sorted((r["user_id"], r["item_id_int"], round(r["rating"], 9))
                 for r in plans.synthesize_ratings(spark, folder).collect())
    clean = {r["id"]: r["popularity_numeric"] for r in plans.clean_popularity(spark, folder).collect()}
    tracks = {r["id"]: r["track_id"] for r in plans.read_typed_tracks(spark, folder).collect()}
    want = []
    for i, pop in clean.items():
        x = int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16)
        rating = pop / 20 + 0.5 * x / 4294967296
        if math.isfinite(rating):
            item = item_of(tracks[i])
            want.append((item % 100000, item, round(rating, 9)))
    assert got == sorted(want)
    hist = {r["bin_start"]: r["n_ratings"] for r in plans.rating_histogram(spark, folder).collect()}
    assert sum(hist.values()) == len(want)
    preview = plans.preview_ratings(spark, folder).collect()
    assert [r["rank"] for r in preview] == [1, 2, 3, 4, 5]
    assert [(r["item_id_int"], r["user_id"], round(r["rating"], 9)) for r in preview] == \
        sorted((w[1], w[0], w[2]) for w in want)[:5]


def test_collision_reports_are_consistent(spark):
    folder = data_dir("sf0.01")
    ids = plans.hash_track_ids(spark, folder).collect()
    hist = plans.pseudo_user_collisions(spark, folder).collect()
    assert sum(r["n_track_ids"] * r["n_users"] for r in hist) == len(ids)
    by_item = {}
    for r in ids:
        by_item.setdefault(r["item_id_int"], []).append(r["track_id"])
    want = {k: sorted(v) for k, v in by_item.items() if len(v) > 1}
    got = {r["item_id_int"]: list(r["track_ids"]) for r in plans.item_id_collisions(spark, folder).collect()}
    assert got == want
