"""The survey jobs against a plain-Python reading of the same rules, over
every survey export of the small table set."""

import csv
import io
import os
import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from forklore.plans import surveys


def read_exports(root):
    out = []
    for e in pq.read_table(os.path.join(root, "survey_exports.parquet")).to_pylist():
        body = e["body"][1:] if e["body"].startswith("\ufeff") else e["body"]
        recs = [r for r in csv.reader(io.StringIO(body, newline="")) if r]
        header, rows = recs[0], recs[1:]
        col = {name: i for i, name in reversed(list(enumerate(header)))}
        for row_no, f in enumerate(rows, 1):
            def get(name):
                i = col.get(name)
                return f[i] if i is not None and i < len(f) else None
            try:
                when = datetime.strptime(get("tsubmit"), "%m/%d/%Y %H:%M")
            except (TypeError, ValueError):
                when = None
            base = dict(survey_id=e["survey_id"], row_no=row_no, rater=get("part_uname"),
                        first=get("part_fname"), last=get("part_lname"),
                        ratee=get("eval_uname") or None, at=when)
            answers = {q: (f[17 + q] if 17 + q < len(f) else None) or None
                       for q in range(1, len(header) - 17)}
            out.append((base, answers, header))
    return out


def plain(root):
    rows = read_exports(root)
    latest = {}
    for base, _, _ in rows:
        key = (base["survey_id"], base["rater"], base["ratee"])
        rank = (base["at"] is not None, base["at"] or datetime.min, base["row_no"])
        if key not in latest or rank > latest[key][0]:
            latest[key] = (rank, base["row_no"])
    kept = {(k[0], v[1]) for k, v in latest.items()}
    kinds = {}
    for base, _, _ in rows:
        if (base["survey_id"], base["row_no"]) in kept:
            kind = "overall" if base["ratee"] is None else (
                "self" if base["ratee"] == base["rater"] else "peer")
            kinds[(base["survey_id"], base["row_no"])] = kind
    scopes = {}
    for base, answers, header in rows:
        kind = kinds.get((base["survey_id"], base["row_no"]))
        if kind is None:
            continue
        for q, a in answers.items():
            g = scopes.setdefault((base["survey_id"], kind, q), [0, 0])
            if a is not None:
                g[0] += 1
                g[1] += 0 if re.fullmatch(r"[+-]?[0-9]+", a) else 1
    in_scope = {k: (v[0] > 0 and not (k[1] == "overall" and v[1] == 0)) for k, v in scopes.items()}
    given = {}
    for base, answers, _ in rows:
        if kinds.get((base["survey_id"], base["row_no"])) != "peer":
            continue
        for q, a in answers.items():
            if in_scope.get((base["survey_id"], "peer", q)):
                given[(base["survey_id"], base["rater"], base["ratee"], q)] = a
    recip = {}
    for (s, p, t, q), a in given.items():
        recip[(s, p, t, q)] = (a, given.get((s, t, p, q)))
        recip[(s, t, p, q)] = (given.get((s, t, p, q)), a)
    people = {}
    for base, _, _ in rows:
        key = (base["survey_id"], base["rater"])
        rank = (base["at"] is not None, base["at"] or datetime.min, base["row_no"])
        if key not in people or rank > people[key][0]:
            people[key] = (rank, base["first"], base["last"])
    pairs = {}
    for (survey, _), (_, first, last) in people.items():
        pairs.setdefault((survey, first), set()).add((first, last))
    short = {k: (first if len(pairs[(k[0], first)]) == 1 else f"{first} {last}")
             for k, (_, first, last) in people.items()}
    return kinds, {k: (scopes[k][0], v) for k, v in in_scope.items()}, recip, short


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_surveys_equal_plain_python(spark, data_dir, table_set):
    small_dir = os.path.join(data_dir, table_set)
    kinds, scopes, recip, short = plain(small_dir)
    got_short = {(r.survey_id, r.username): r.short_name
                 for r in surveys.short_names(spark, small_dir).collect()}
    assert got_short == short
    got_kinds = {(r.survey_id, r.row_no): r.kind
                 for r in surveys.classify_reviews(spark, small_dir).collect()}
    assert got_kinds == kinds
    got_scopes = {(r.survey_id, r.kind, r.question_idx): (r.n_answers, r.in_scope)
                  for r in surveys.question_scopes(spark, small_dir).collect()}
    assert got_scopes == scopes
    got_recip = {(r.survey_id, r.person, r.teammate, r.question_idx): (r.given, r.received)
                 for r in surveys.reciprocal_reviews(spark, small_dir).collect()}
    assert got_recip == recip
    assert set(kinds.values()) == {"overall", "self", "peer"}
