import pytest

from forklore.operators import surveys as O
from forklore.plans import surveys

from table_rows import rows

FIXED = ("surveyname,datestart,dateclose,crsnum,crsname,crsyear,deptname,crs_dir,resp_fac,"
         "eval_id,eval_uname,eval_email,tsubmit,mobile,part_fname,part_lname,part_uname,part_id")
QUESTIONS = "Overall Q1.,Rating R1. (1-5),Peer P1. text?"


def line(ratee, tsubmit, first, last, user, o1, r1, p1, name="Review"):
    fac = "(overall)" if not ratee else '"X, Y"'
    return (f"{name},1/1/2020,/  /,C1,Course,1,ENGR,Staff,{fac},,{ratee},,{tsubmit},0,"
            f"{first},{last},{user},1,{o1},{r1},{p1}")


@pytest.fixture(scope="module")
def survey(spark):
    # made-up survey export: three people, two share a first name
    lines = [
        FIXED + "," + QUESTIONS,
        line("", "1/2/2020 8:00", "Jane", "Doe", "jd", '"all good, thanks"', "0", ""),
        line("jd", "1/2/2020 8:00", "Jane", "Doe", "jd", "", "4", "self text"),
        line("js", "1/2/2020 8:00", "Jane", "Doe", "jd", "", "3", '"said ""hi""\nthen left"'),
        line("jk", "1/2/2020 8:00", "Jane", "Doe", "jd", "", "5", "NA"),
        line("jd", "1/3/2020 9:15", "John", "Doe", "jk", "", "2", "first"),
        line("jd", "1/4/2020 10:00", "John", "Doe", "jk", "", "1", "second"),
        line("", "1/3/2020 9:15", "John", "Smith", "js", "", "0", ""),
    ]
    body = "\ufeff" + "\r\n".join(lines) + "\r\n"
    exports = spark.createDataFrame([(7, "c1", body)], "survey_id long, course string, body string")
    responses = O.response_rows(O.survey_rows(exports))
    return responses, O.survey_responses(responses), O.classify_reviews(responses)


def test_long_form(survey):
    _, long_form, _ = survey
    got = rows(long_form.filter("row_no = 3"), "question_idx", "question", "answer")
    assert got == [(1, "Overall Q1.", None), (2, "Rating R1. (1-5)", "3"),
                   (3, "Peer P1. text?", 'said "hi"\nthen left')]
    assert rows(long_form.filter("row_no = 4 and question_idx = 3"), "answer") == [("NA",)]
    assert len(rows(long_form)) == 21


def test_short_names(survey):
    responses, _, _ = survey
    assert rows(O.short_names(responses), "username", "short_name") == [
        ("jd", "Jane"), ("jk", "John Doe"), ("js", "John Smith")]


def test_classify_keeps_latest(survey):
    _, _, classified = survey
    got = rows(classified, "row_no", "rater", "ratee", "kind")
    assert got == [(1, "jd", None, "overall"), (2, "jd", "jd", "self"), (3, "jd", "js", "peer"),
                   (4, "jd", "jk", "peer"), (6, "jk", "jd", "peer"), (7, "js", None, "overall")]


def test_scopes_and_reciprocity(survey):
    _, long_form, classified = survey
    scopes = O.question_scopes(long_form, classified)
    got = {(r.kind, r.question_idx): (r.n_answers, r.in_scope) for r in scopes.collect()}
    assert got[("overall", 1)] == (1, True)
    assert got[("overall", 2)] == (2, False)   # only integer placeholders
    assert got[("peer", 3)] == (3, True)
    recip = O.reciprocal_reviews(O.peer_answers(long_form, classified, scopes))
    table = {(r.person, r.teammate, r.question_idx): (r.given, r.received) for r in recip.collect()}
    assert table[("jd", "jk", 2)] == ("5", "1")
    assert table[("jk", "jd", 2)] == ("1", "5")
    assert table[("js", "jd", 3)] == (None, 'said "hi"\nthen left')   # one-way review
    for (p, t, q), (g, r) in table.items():
        assert table[(t, p, q)] == (r, g)


def test_reports_render(survey):
    responses, long_form, classified = survey
    scopes = O.question_scopes(long_form, classified)
    reports = O.participant_reports(long_form, classified, scopes, O.short_names(responses))
    jd = reports.filter("username = 'jd'").first()
    assert [o.answer for o in jd.overall] == ["all good, thanks"]
    p3 = [q for q in jd.peer_questions if q.question_idx == 3][0]
    assert p3.self_answer == "self text"
    assert [(r.teammate_name, r.given) for r in p3.reviews] == [("John Doe", "NA"),
                                                                ("John Smith", 'said "hi"\nthen left')]
    html = O.render_reports(reports).filter("username = 'jd'").first().html
    assert "said &quot;hi&quot;" in html and "<h2>Jane</h2>" in html


def test_rating_summary_splits_exports_row_by_row(spark):
    # An Arrow batch would hold thousands of exports with all their fields.
    exports = spark.createDataFrame([(1, "a,b\r\n1,2\r\n")], "survey_id long, body string")
    p = surveys.build_pipeline(exports, cut_lineage=False)
    plan = O.peer_rating_summary(p.long_form, p.classified)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan


def test_responses_split_exports_row_by_row(spark):
    exports = spark.createDataFrame([(1, "a,b\r\n1,2\r\n")], "survey_id long, body string")
    plan = O.survey_responses(O.response_rows(O.survey_rows(exports)))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
