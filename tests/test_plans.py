"""Plan properties the jobs rely on at scale: pruned scans and pushed filters."""

import contextlib
import io

from tests.conftest import data_dir
from tracklab.plans import tracks


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _read_schemas(plan):
    return [line for line in plan.splitlines() if line.startswith("ReadSchema")]


def test_scans_read_only_needed_columns(spark):
    folder = data_dir("sf0.01")
    plan = _plan(tracks.clean_popularity(spark, folder))
    assert _read_schemas(plan) == ["ReadSchema: struct<id:string,popularity:string>"]
    plan = _plan(tracks.genre_feature_profile(spark, folder))
    assert all("track_name" not in s and "artist_name" not in s for s in _read_schemas(plan))
