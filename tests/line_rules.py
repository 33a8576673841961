"""A plain-Python statement of the match-line rules, line by line, used as
the brute-force answer the Spark parser must agree with."""

from __future__ import annotations

import datetime as dt
import re

COLUMNS = ["match_id", "round", "match_date", "kickoff", "home_team", "visitor_team",
           "home_formation", "visitor_formation", "home_coach", "visitor_coach", "winner",
           "stadium", "home_score", "visitor_score", "home_state", "visitor_state"]


def split(line: str) -> list[str]:
    fields, at = [], 0
    while True:
        m = re.compile(r'"(?:[^"]|"")*"(?=,|$)').match(line, at)
        end = m.end() if m else line.find(",", at)
        end = len(line) if end < 0 else end
        fields.append(line[at:end])
        if end >= len(line):
            break
        at = end + 1
    out = []
    for f in fields:
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out


def _date(text: str):
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text)
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None


def classify(line: str):
    """('skipped', None, None) | ('rejected', reason, None) | ('accepted', None, row)."""
    if line == "":
        return "skipped", None, None
    f = split(line)
    if f[0] == "id":
        return "skipped", None, None
    if not 16 <= len(f) <= 18:
        return "rejected", "field_count", None
    if len(f) == 18:
        f = f[:4] + f[5:17]
    else:
        f = f[:16]
    d = dict(zip(COLUMNS, f))
    digits = re.compile(r"[0-9]+")
    if not digits.fullmatch(d["match_id"]) or int(d["match_id"]) >= 2 ** 63:
        return "rejected", "match_id", None
    if d["round"] != "" and (not digits.fullmatch(d["round"]) or int(d["round"]) >= 2 ** 31):
        return "rejected", "round", None
    date = _date(d["match_date"])
    if date is None:
        return "rejected", "date", None
    for s in ("home_score", "visitor_score"):
        if not digits.fullmatch(d[s]) or int(d[s]) >= 2 ** 31:
            return "rejected", "score", None
    d["match_id"] = int(d["match_id"])
    d["round"] = int(d["round"]) if d["round"] else None
    d["match_date"] = date
    d["home_score"], d["visitor_score"] = int(d["home_score"]), int(d["visitor_score"])
    return "accepted", None, tuple(d[c] for c in COLUMNS)
