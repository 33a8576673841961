"""The match-line loader against a line-by-line statement of its rules."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from line_rules import classify
from touchline.sources.match_lines import classify_lines, load_match_lines, malformed_match_lines
from touchline.sources.tables import match_lines


def _brute(rows):
    acc, rej, skipped = [], [], 0
    for fn, ln, line in rows:
        st, reason, row = classify(line)
        if st == "accepted":
            acc.append((fn, ln) + row)
        elif st == "rejected":
            rej.append((fn, ln, line, reason))
        else:
            skipped += 1
    return sorted(acc, key=repr), sorted(rej, key=repr), skipped


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_loader_agrees_with_rules(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    rows = duckdb.sql(f"SELECT file_name, line_no, line FROM '{d}/match_lines.parquet'").fetchall()
    acc, rej, skipped = _brute(rows)
    lines = match_lines(spark, d)
    assert sorted((tuple(r) for r in load_match_lines(lines).collect()), key=repr) == acc
    assert sorted((tuple(r) for r in malformed_match_lines(lines).collect()), key=repr) == rej
    # Accepted, skipped and rejected lines partition the table.
    assert len(acc) + len(rej) + skipped == len(rows)


# Lines made up for the test, covering each layout and each rejection.
ODD_LINES = [
    "",
    "id,round,date,kickoff,home,visitor,hf,vf,hc,vc,winner,stadium,hg,vg,hs,vs",
    '1,1,29/03/2003,16:00,Alfa,Beta, , ,Ana,Bia,Alfa,"Arena, Norte",2,0,SP,SP',
    '2,,5/4/2003,16:00,Beta,Alfa,,,Bia,Ana,-,"Say ""hi""",1,1,SP,SP,',
    "3,3,12/04/2003,18:00,Sabado,Rio Azul,Alfa,4-4-2,4-3-3,Caio,Ana,Rio Azul, Praia,3,1,RJ,SP,RJ",
    "4,4,31/04/2003,18:00,Beta,Rio Azul,,,,Caio,Rio Azul,Sul,0,1,SP,RJ",
    "5,5,26/04/03,16:00,Omega,Beta,,,Davi, ,-,Praia,1,1,RJ,SP",
    "6,1,21/04/2004,16:00,Alfa,Beta,,,Ana,Bia,-,Norte,x,0,SP,SP",
    "7,2,28/04/2004,20:30,Omega,Rio Azul,,,Davi,Caio,Omega,Praia, 2,1,RJ,RJ",
    "8,3,05/05/2004,16:00,Alfa,Omega,,,Ana,Davi,ALFA,Norte,,2,SP,RJ",
    "x9,4,12/05/2004,16:00,Beta,Rio Azul,,,,Caio,Beta,Sul,1,0,SP,RJ",
    "10,r,12/05/2004,16:00,Beta,Rio Azul,,,,Caio,Beta,Sul,1,0,SP,RJ",
    "11,4,29/02/2004,16:00,Beta,Rio Azul,,,,Caio,Beta,Sul,1,0,SP,RJ",
    "12,1,29/03/2003,16:00,Alfa,Beta",
    "   ",
    "13,1,29/03/2003,16:00,Alfa,Beta,,,Ana,Bia,Alfa,Norte,2,0,SP,SP,SP,x,y",
]


def test_odd_lines(spark):
    rows = [("f.csv", i + 1, line) for i, line in enumerate(ODD_LINES)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {(r.line_no): (r.status, r.reason) for r in classify_lines(df).collect()}
    want = {ln: classify(line)[:2] for _, ln, line in rows}
    assert got == want
    acc = {r.match_id: r for r in load_match_lines(df).collect()}
    assert set(acc) == {1, 2, 3, 11}
    assert acc[1].stadium == "Arena, Norte" and acc[1].home_formation == " "
    assert acc[2].round is None and acc[2].stadium == 'Say "hi"' and acc[2].home_formation == ""
    assert acc[3].home_team == "Rio Azul" and acc[3].stadium == " Praia"
    assert acc[11].match_date == dt.date(2004, 2, 29)
    reasons = {r.line_no: r.reason for r in malformed_match_lines(df).collect()}
    assert reasons == {6: "date", 7: "date", 8: "score", 9: "score", 10: "score",
                       11: "match_id", 12: "round", 14: "field_count", 15: "field_count",
                       16: "field_count"}
