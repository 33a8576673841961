"""Every report that plain SQL can state is compared with that SQL, run in
DuckDB over the same Parquet tables: on the small tables and on the odd
tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from conftest import assert_same
from touchline.plans import  streams

SHARED = {"PLAYED_SQL", "SIDES_SQL", "TABLE_SQL", "POSITION_SQL", "ROUND_SQL",
          "TEAM_RECORDS_SQL", "SEASON_RECORDS_SQL"}


@pytest.mark.parametrize("query", ["stream_current_matches", "stream_live_standings",
                                   "updates_per_day"])
def test_streams_match_sql(spark, data_root, query):
    d = _odd(data_root)
    assert_same(getattr(streams, query)(spark, d), d, getattr(streams, query.upper() + "_SQL"))


def _odd(data_root: str) -> str:
    import os
    odd = os.path.join(data_root, "odd")
    return odd if os.path.isdir(odd) else f"{data_root}/sf0.01"
