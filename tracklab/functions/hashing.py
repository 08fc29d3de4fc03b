"""Integer ids derived from track ids, and keyed rating noise.

The same expressions are used for training and for scoring, so a liked track
always maps to the user bucket it was trained under.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracklab.config import NOISE_KEY, RATING_JITTER, USER_BUCKETS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def item_id(track_id) -> Column:
    """31-bit item id: |murmur3_32(track_id, seed 42)| mod 2^31, in 64 bits.

    Spark's `hash` is Murmur3 x86_32 with seed 42 over the UTF-8 bytes.
    Widening before `abs` maps -2^31 to 0 instead of overflowing.
    """
    h = F.hash(_col(track_id)).cast("long")
    return F.pmod(F.abs(h), F.lit(2 ** 31)).cast("int")


def pseudo_user(track_id, buckets: int = USER_BUCKETS) -> Column:
    """Pseudo-user bucket of a track id: item id mod `buckets`."""
    return (item_id(track_id) % F.lit(buckets)).cast("int")


def keyed_noise(row_id, key: int = NOISE_KEY, amplitude: float = RATING_JITTER) -> Column:
    """Uniform noise in [0, amplitude) that depends only on key and row id.

    The first eight hex digits of md5('<key>:<id>') read as an unsigned
    32-bit number, scaled to [0, 1).  Unlike rand(seed) it does not depend on
    partitioning, so a rerun gives the same ratings.
    """
    digest = F.md5(F.concat(F.lit(f"{key}:"), _col(row_id).cast("string")))
    x = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.lit(amplitude) * x.cast("double") / F.lit(4294967296.0)
