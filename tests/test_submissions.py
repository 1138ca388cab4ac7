import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from forklore.operators import submissions as O
from forklore.sources import repo_export as R

from table_rows import rows

SPECS = ("origin_repo string, course string, assignment string, mode string, "
         "deadline timestamp, staff_email string, display_tz string, starter_folder string")
PAGES = "page_id long, source string, request string, page_no int, fetched_at timestamp, body string"


def ts(text):
    return datetime.fromisoformat(text).astimezone(timezone.utc).replace(tzinfo=None)


def gql_page(nodes):
    return json.dumps({"data": {"organization": {"repositories": {
        "nodes": nodes, "pageInfo": {"hasNextPage": False, "endCursor": None}}}}})


def node(name_with_owner, template=None, readme=None, commits=()):
    edges = [{"node": {"oid": sha, "authoredDate": when, "committedDate": when, "pushedDate": None,
                       "author": {"name": "x", "email": email, "date": when}}}
             for sha, when, email in commits]
    return {"name": name_with_owner.split("/")[1], "nameWithOwner": name_with_owner,
            "readme": None if readme is None else {"text": readme},
            "templateRepository": None if template is None else {"nameWithOwner": template},
            "ref": {"target": {"history": {"edges": edges}}}}


@pytest.fixture(scope="module")
def pages(spark):
    # made-up listing pages: one REST fork list, an older and a newer organisation page,
    # and a cut-off copy of the newer page
    t0 = datetime(2020, 1, 1)
    forks = json.dumps([
        {"id": 1, "name": "lab", "full_name": "amy/lab", "owner": {"login": "amy", "type": "User"},
         "fork": True, "parent": {"full_name": "org/lab"}, "created_at": "x", "pushed_at": None,
         "default_branch": "main", "owner_name": "Amy Lee"},
        {"id": 2, "name": "lab", "full_name": "Prof/lab", "owner": {"login": "Prof", "type": "User"},
         "fork": True, "parent": {"full_name": "org/lab"}, "created_at": "x", "pushed_at": None,
         "default_branch": "main", "owner_name": ""}])
    org = gql_page([
        node("org/hw", commits=[("s1", "2020-01-01T00:00:00Z", "staff@x")]),
        node("org/hw-al", template="org/hw", readme="# About Me\nhi",
             commits=[("a1", "2020-01-02T00:00:00Z", "al@x")]),
        node("org/hw-ab", template="org/hw", readme=None),
        node("org/lab2-bo"), node("org/lab2-cy"), node("org/lab2"),
    ])
    stale = gql_page([node("org/hw-al", template="org/other")])
    data = [(1, "rest_forks", "org/lab", 0, t0, forks),
            (2, "graphql_org", "org", 0, t0, stale),
            (3, "graphql_org", "org", 1, datetime(2020, 2, 1), org),
            (4, "graphql_org", "org", 2, datetime(2020, 3, 1), org[: len(org) // 2])]
    return spark.createDataFrame(data, PAGES)


@pytest.fixture(scope="module")
def specs(spark):
    d = datetime(2020, 1, 10)
    data = [("org/lab", "c1", "lab", "fork", d, "staff@x", "UTC", "origin"),
            ("org/hw", "c1", "hw", "template", d, "staff@x", "UTC", "origin"),
            ("org/lab2", "c1", "lab2", "prefix", d, "staff@x", "UTC", "origin")]
    return spark.createDataFrame(data, SPECS)


def test_flatten_skips_invalid_and_takes_latest_page(pages):
    repos = R.flatten_repo_export(pages)
    got = {r.repo_id: r for r in repos.collect()}
    assert got["org/hw-al"].template_of == "org/hw"         # page 3 is newer than page 2
    assert got["org/hw-al"].n_commits == 1 and got["org/hw-ab"].n_commits == 0
    assert got["amy/lab"].fork_of == "org/lab" and got["amy/lab"].n_commits is None
    assert rows(R.rejected_pages(pages), "page_id") == [(4,)]


def test_find_submissions_in_every_mode(pages, specs):
    subs = O.find_submissions(R.flatten_repo_export(pages), specs)
    assert rows(subs, "assignment", "repo_id", "login") == [
        ("hw", "org/hw-ab", "b"), ("hw", "org/hw-al", "l"),
        ("lab", "Prof/lab", "Prof"), ("lab", "amy/lab", "amy"),
        ("lab2", "org/lab2-bo", "bo"), ("lab2", "org/lab2-cy", "cy")]


def test_infer_logins_edge_cases(spark):
    specs = spark.createDataFrame([("o/t", "c", "t", "template")],
                                  "origin_repo string, course string, assignment string, mode string")
    repos = spark.createDataFrame([("o/hw-al", "hw-al", "o/t"), ("o/hw-bo", "hw-bo", "o/t")],
                                  "repo_id string, name string, template_of string")
    assert rows(O.infer_logins(repos, specs), "login") == [("al",), ("bo",)]
    lone = repos.limit(1)
    assert rows(O.infer_logins(lone, specs), "login") == [("",)]
    none = spark.createDataFrame([("o/x", "x", "o/t"), ("o/y", "y", "o/t")],
                                 "repo_id string, name string, template_of string")
    assert rows(O.infer_logins(none, specs), "login") == [("x",), ("y",)]


def test_exclusions_ignore_case_and_space(spark):
    subs = spark.createDataFrame([("c", "a", "x/1", "Prof", "Prof"), ("c", "a", "x/2", "amy", "amy"),
                                  ("c", "a", "x/3", "org", " Dropped "), ("d", "a", "x/4", "amy", "amy")],
                                 "course string, assignment string, repo_id string, owner string, login string")
    team = spark.createDataFrame([("c", "NINJAS", "prof"), ("c", "alumni", "amy")],
                                 "course string, team string, login string")
    excl = spark.createDataFrame([("c", "dropped ", "dropped"), ("d", "AMY", "instructor")],
                                 "course string, login string, reason string")
    kept = O.exclude_non_students(subs, O.excluded_logins(team, excl))
    assert rows(kept, "repo_id") == [("x/2",)]


def test_rank_by_login_binary_order(spark):
    subs = spark.createDataFrame([("c", "a", f"r/{x}", x) for x in ["bob", "Amy", "amy", "Zed", "cy", "dan"]],
                                 "course string, assignment string, repo_id string, login string")
    ranked = rows(O.rank_by_login(subs), "position", "login")
    assert [login for _, login in ranked] == ["Amy", "Zed", "amy", "bob", "cy", "dan"]
    assert len(rows(O.rank_by_login(subs, limit=5))) == 5


def test_lateness_compares_instants(spark):
    subs = spark.createDataFrame([("c", "a", "r/1", "o", "amy"), ("c", "a", "r/2", "o", "bob"),
                                  ("c", "a", "r/3", "o", "cy"), ("c", "a", "r/4", "o", "dan")],
                                 "course string, assignment string, repo_id string, owner string, login string")
    deadline = ts("2019-09-09T03:00:00+08:00")
    specs = spark.createDataFrame([("c", "a", deadline, "staff@x", "Asia/Shanghai")],
                                  "course string, assignment string, deadline timestamp, "
                                  "staff_email string, display_tz string")
    commits = spark.createDataFrame([
        ("r/1", "s1", "amy@x", ts("2019-09-08T20:00:00+00:00")),   # after the deadline
        ("r/1", "s1", "amy@x", ts("2019-09-08T20:00:00+00:00")),   # listed twice
        ("r/2", "s2", "bob@x", ts("2019-09-08T18:00:00+00:00")),
        ("r/2", "s3", "bob@x", ts("2019-09-08T19:30:00+00:00")),
        ("r/3", "s4", "staff@x", ts("2019-09-10T00:00:00+00:00")),  # staff only
        ("r/4", "s5", "dan@x", ts("2019-09-08T18:00:00+00:00")),
    ], "repo_id string, sha string, author_email string, authored_at timestamp")
    got = rows(O.submission_lateness(subs, commits, specs), "login", "n_commits", "n_late", "label")
    assert got == [("amy", 1, 1, "late"), ("bob", 2, 1, "some_late"), ("cy", 0, 0, "no_commits"),
                   ("dan", 1, 0, "on_time")]
    shown = rows(O.late_commit_times(subs, commits, specs), "login", "shown")
    assert shown == [("amy", "04:00 Mon, Sep 9"), ("bob", "03:30 Mon, Sep 9")]


def test_roster_names_both_layouts(spark):
    data = [("c", "full_name", 1, " amy ", "Amy Lee", None, None, None, None, None),
            ("c", "full_name", 2, "bo", "Bo", "", None, None, None, None),
            ("c", "full_name", 3, "cy", "Cyrus Q Public", "Cy", None, None, None, None),
            ("c", "full_name", 4, "amy", "Amy Lin", None, None, None, None, None),
            ("c", "full_name", 5, None, "No Login", None, None, None, None, None),
            ("d", "split", 1, "dan", None, None, "Daniel", None, "Danny", "Ng"),
            ("d", "split", 2, "eve", None, None, "Eve", None, None, "Ong")]
    rost = spark.createDataFrame(data, "course string, layout string, row_no long, github string, "
                                       "full_name string, nickname string, first string, preferred string, "
                                       "english string, last string")
    got = rows(O.roster_names(rost))
    assert got == [("c", "amy", "Amy Lin"), ("c", "bo", "Bo"), ("c", "cy", "Cy Public"),
                   ("d", "dan", "Danny Ng")]


def test_sample_options_and_explicit_prefix(spark):
    subs = spark.createDataFrame([("c", "a", f"r/{x}", x) for x in ["bob", "Amy", "amy", "Zed"]],
                                 "course string, assignment string, repo_id string, login string")
    folded = rows(O.rank_by_login(subs, ignore_case=True), "position", "login")
    assert [login for _, login in folded] == ["Amy", "amy", "bob", "Zed"]
    assert rows(O.rank_by_login(subs, match="m"), "login") == [("Amy",), ("amy",)]
    specs = spark.createDataFrame([("o/t", "c", "t", "template")],
                                  "origin_repo string, course string, assignment string, mode string")
    repos = spark.createDataFrame([("o/hw-al", "hw-al", "o/t"), ("o/xx", "xx", "o/t")],
                                  "repo_id string, name string, template_of string")
    assert rows(O.infer_logins(repos, specs, prefix="hw-"), "login") == [("al",), ("xx",)]


def test_student_commit_rules(spark):
    subs = spark.createDataFrame([("c", "a", "r/1", "amy")],
                                 "course string, assignment string, repo_id string, login string")
    specs = spark.createDataFrame([("c", "a", "staff@x")],
                                  "course string, assignment string, staff_email string")
    t = datetime(2020, 1, 1)
    commits = spark.createDataFrame([
        ("r/1", "s1", 0, ["p"], "AMY", "amy@x", t, t, ["a"]),
        ("r/1", "s2", 1, ["p", "q"], "amy", "amy@x", t, t, []),       # a merge
        ("r/1", "s3", 2, ["p"], None, "you@example.com", t, t, ["b"]),  # unlinked identity
        ("r/1", "s4", 3, [], "prof", "staff@x", t, t, ["c"]),
    ], "repo_id string, sha string, seq int, parents array<string>, author_login string, "
       "author_email string, authored_at timestamp, committed_at timestamp, files array<string>")
    assert rows(O.student_commits(commits, subs), "sha") == [("s1",)]
    assert rows(O.student_commits(commits, subs, "not_staff", specs), "sha") == \
        [("s1",), ("s2",), ("s3",)]


def test_times_do_not_depend_on_the_session_zone(spark):
    from forklore.operators import surveys as SV
    subs = spark.createDataFrame([("c", "a", "r/1", "o", "amy")],
                                 "course string, assignment string, repo_id string, owner string, login string")
    specs = spark.createDataFrame([("c", "a", ts("2019-09-09T03:00:00+08:00"), "staff@x", "Asia/Shanghai")],
                                  "course string, assignment string, deadline timestamp, "
                                  "staff_email string, display_tz string")
    commits = spark.createDataFrame([("r/1", "s1", "amy@x", ts("2019-09-08T20:00:00+00:00"))],
                                    "repo_id string, sha string, author_email string, authored_at timestamp")
    # made-up one-row survey export
    body = ("surveyname,a,b,c,d,e,f,g,resp_fac,eval_id,eval_uname,eval_email,tsubmit,mobile,"
            "part_fname,part_lname,part_uname,part_id,Q1\r\nS,,,,,,,,(overall),,,,12/17/2016 8:44,0,"
            "Ann,Lee,al,1,yes\r\n")
    exports = spark.createDataFrame([(1, "c", body)], "survey_id long, course string, body string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for session_zone in ["UTC", "America/Los_Angeles"]:
            spark.conf.set("spark.sql.session.timeZone", session_zone)
            shown = rows(O.late_commit_times(subs, commits, specs), "shown")
            assert shown == [("04:00 Mon, Sep 9",)]
            when = SV.response_rows(SV.survey_rows(exports)).select(
                F.date_format(F.col("submitted_at").cast("timestamp_ntz"), "yyyy-MM-dd HH:mm")
                if session_zone == "UTC" else F.unix_timestamp("submitted_at")).first()[0]
            expected = "2016-12-17 08:44" if session_zone == "UTC" else 1481964240
            assert when == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_error_pages_are_rejected(spark):
    fork = '{"id":1,"full_name":"amy/hw","owner":{"login":"amy"}}'
    pages = spark.createDataFrame(
        [(1, "rest_forks", '{"message":"Not Found"}'), (2, "rest_forks", '[{"message":"rate limit"}]'),
         (3, "rest_forks", "[]"), (4, "rest_forks", f"[{fork}]"), (5, "rest_forks", f"[{fork}] x"),
         (6, "graphql_org", '{"data":null}'), (7, "rest_forks", None), (8, "rest_forks", f"[{fork}]".replace('"', "'")),
         (9, "rest_forks", f'[{fork}],"more":[]'), (10, "rest_forks", f'[{fork[:-1]},"n":NaN}}]')],
        "page_id long, source string, body string").withColumn("fetched_at", F.lit("2020-01-01").cast("timestamp"))
    assert rows(R.rejected_pages(pages), "page_id") == [(1,), (10,), (2,), (5,), (6,), (7,), (8,), (9,)]
    assert rows(R.flatten_repo_export(pages), "repo_id", "page_id") == [("amy/hw", 4)]
