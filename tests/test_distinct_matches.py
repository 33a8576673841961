"""One row per match, whatever share of the rows are copies."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from touchline.sources import tables


@pytest.mark.parametrize("most", [4_000_000, 3])
def test_only_rows_of_repeated_ids_are_compared(spark, sf0001, monkeypatch, most):
    monkeypatch.setattr(tables, "REPEATED_IDS", most)
    m = tables.match_results(spark, sf0001).distinct()
    changed = m.where("match_id % 7 = 0").withColumn("round", F.lit(99))
    no_id = m.limit(2).withColumn("match_id", F.lit(None).cast("bigint"))
    rows = m.unionByName(m.where("match_id % 5 = 0")).unionByName(changed).unionByName(no_id).unionByName(no_id).checkpoint()
    got = tables.distinct_matches(rows)
    assert rows_of(got) == rows_of(rows.distinct()) and got.count() < rows.count()
    # Whole rows are aggregated only after a join has picked those of repeated ids.
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert ("LeftSemi" in plan) == (most > 3)


def test_reports_move_only_rows_of_repeated_ids(spark, sf0001):
    m = tables.match_results(spark, sf0001)
    got = tables.played_matches(m, ["home_team", "visitor_team"])
    played = m.dropna(subset=["home_score", "visitor_score"])
    assert rows_of(got) == rows_of(played.select("match_id", "home_team", "visitor_team").distinct())
    assert "LeftSemi" in got._jdf.queryExecution().optimizedPlan().toString()
