"""Lines, files and restarts that once lost data.  All lines are made up."""

from __future__ import annotations

import os

from touchline.operators.graph import connected_components
from touchline.sources.match_lines import load_match_lines

LINE = "{},1,05/06/2011,16:00,A,B,4-4-2,4-4-2,C,D,A,{},2,1,SP,RJ"


def lines(spark, *texts):
    return spark.createDataFrame([("f.csv", i + 1, t) for i, t in enumerate(texts)],
                                 "file_name string, line_no long, line string")


def test_stray_and_many_quotes(spark):
    many = '"' * 20_000
    got = load_match_lines(lines(spark, LINE.format(1, 'Arena 12" Norte'), LINE.format(2, '"Arena, ""Sul"""'),
                                 LINE.format(3, f"x{many}"))).orderBy("match_id").collect()
    assert [r.stadium for r in got] == ['Arena 12" Norte', 'Arena, "Sul"', f"x{many}"]


def test_components_of_a_long_badly_ordered_path(spark):
    order = [0, *range(1_999, 0, -1)]
    got = connected_components(spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long"))
    assert got.where("component = 0").count() == 2_000
