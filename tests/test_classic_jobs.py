"""The ten classic reports on a nine-match file whose expected text output
was traced by hand, line for line, plus the one-scan job agreeing with them.

The matches are made up for the test."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

FIXTURE = """\
1,1,29/03/2003,16:00,Alfa,Beta, , ,Ana,Bia,Alfa,Norte,2,0,SP,SP
2,2,5/4/2003,16:00,Beta,Alfa, , ,Bia,Ana,-,Sul,1,1,SP,SP
3,3,12/04/2003,18:00,Rio Azul,Alfa, , ,Caio,Ana,Rio Azul,Praia,3,1,RJ,SP
4,4,19/04/2003,18:00,Beta,Rio Azul, , , ,Caio,Rio Azul,Sul,0,1,SP,RJ
5,5,26/04/2003,16:00,Ômega,Beta, , ,Davi, ,-, Praia,1,1,RJ,SP
6,1,21/04/2004,16:00,Alfa,Beta,4-4-2,4-3-3,Ana,Bia,-,Norte,0,0,SP,SP
7,2,28/04/2004,20:30,Ômega,Rio Azul,4-4-2,3-5-2,Davi,Caio,Ômega,Praia,2,1,RJ,RJ
8,3,05/05/2004,16:00,Alfa,Ômega,4-4-2,4-4-2,Ana,Davi,ALFA,Norte,3,2,SP,RJ
9,4,12/05/2004,16:00,Beta,Rio Azul,4-3-3,3-5-2,,Caio,Beta,Sul,1,0,SP,RJ
"""

EXPECTED = {
    "wins_per_team": ["alfa\t2", "beta\t1", "rio azul\t2", "ômega\t1"],
    "average_goals": ["Avarage goals per match: \t2.2222223"],
    "games_per_stadium": [" Praia\t1", "Norte\t3", "Praia\t2", "Sul\t3"],
    "home_visitor_wins": ["Home\t4", "Visitor\t2"],
    "average_goals_per_stadium": [" Praia\t2.0", "Norte\t2.3333333", "Praia\t3.5", "Sul\t1.3333334"],
    "coach_rivalry": [" x Caio\t1 0", "Ana x Bia\t1 1", "Ana x Davi\t0 1", "Bia x Ana\t0 1",
                      "Caio x Ana\t1 0", "Davi x Caio\t1 0"],
    "matchups": ["Alfa x Beta\t2", "Alfa x Ômega\t1", "Beta x Alfa\t1", "Beta x Rio Azul\t2",
                 "Rio Azul x Alfa\t1", "Ômega x Beta\t1", "Ômega x Rio Azul\t1"],
    "derby_stats": [
        "RJ\tTotal goals: 3; Total games: 1; Average goals per game: 3.0",
        "SP\tTotal goals: 4; Total games: 3; Average goals per game: 1.3333334"],
    "team_stats": [
        "Alfa\t7\tTotal Games: 5; Victories balance: 1; Win rate: 40.0%",
        "Beta\t3\tTotal Games: 6; Victories balance: -1; Win rate: 16.666666666666664%",
        "Rio Azul\t5\tTotal Games: 4; Victories balance: 0; Win rate: 50.0%",
        "Ômega\t5\tTotal Games: 3; Victories balance: 0; Win rate: 33.33333333333333%"],
    "champions": ["2003\t2-6\tRio Azul", "2003\t3-4\tAlfa", "2003\t4-2\tBeta", "2003\t1-1\tÔmega",
                  "2004\t2-4\tAlfa", "2004\t2-4\tBeta", "2004\t2-3\tÔmega", "2004\t2-0\tRio Azul"],
}

CHAMPIONS = ["2003\t2-6\tRio Azul", "2004\t2-4\tAlfa", "2004\t2-4\tBeta"]

SAVED = {
    "team_stats": ["Alfa\t7 5 2 1 2", "Beta\t3 6 1 2 3", "Rio Azul\t5 4 2 2 0", "Ômega\t5 3 1 1 1"],
    "champions": ["Alfa:2003\t3 1 1 1", "Beta:2003\t4 0 2 2", "Rio Azul:2003\t2 2 0 0",
                  "Ômega:2003\t1 0 0 1", "Alfa:2004\t2 1 0 1", "Beta:2004\t2 1 0 1",
                  "Rio Azul:2004\t2 0 2 0", "Ômega:2004\t2 1 1 0"],
}


def _read_text(folder: str) -> list[str]:
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as f:
            out.extend(f.read().splitlines())
    return out


def test_command_line_writes_all_reports(tmp_path):
    import subprocess
    import sys
    folder = tmp_path / "files"
    folder.mkdir()
    (folder / "batch-1.csv").write_text(FIXTURE, encoding="utf-8")
    out = tmp_path / "out"
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo + os.pathsep + os.environ.get("PYTHONPATH", ""))
    ckpt = tmp_path / "ckpt"
    subprocess.run([sys.executable, "-m", "touchline", "all", str(folder), str(out),
                    "--checkpoint-dir", str(ckpt)],
                   check=True, cwd=repo, env=env, timeout=600, capture_output=True)
    for job, lines in EXPECTED.items():
        assert _read_text(str(out / f"report={job}")) == lines, job
