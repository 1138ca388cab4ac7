import pytest

from forklore.operators import answers as R
from forklore.plans.notebook_answers import build_pipeline
from forklore.sources import notebooks as S

from table_rows import rows
from notebook_fixtures import FILES_SCHEMA, SPEC, SPECS_SCHEMA, files_rows


@pytest.fixture(scope="module")
def nb(spark):
    files = spark.createDataFrame(files_rows(), FILES_SCHEMA)
    specs = spark.createDataFrame([SPEC], SPECS_SCHEMA)
    return files, build_pipeline(files, specs)


def test_cells_and_rejects(nb):
    files, _ = nb
    cells = S.notebook_cells(files, with_metadata=False)
    assert rows(cells.filter("login = 'bob' and cell_idx = 3"), "text", "first_line") == \
        [("### Exercise 2\nName two sorting algorithm please!!\n", "### Exercise 2")]
    assert rows(cells.filter("login = 'fay'")) == []
    rejects = rows(S.notebook_rejects(files), "login")
    assert rejects == [("eve",), ("gus",)]
    readable = rows(S.readable_notebooks(files), "login", "n_cells")
    assert ("fay", 0) in readable and len(readable) == 6


def test_prompts(nb):
    _, p = nb
    got = rows(p.prompts, "prompt_idx", "cell_idx", "name", "stop_mode", "is_optional", "is_poll")
    assert got == [(0, 1, "1. Exercise 1", "next_cell", False, False),
                   (1, 3, "2. Exercise 2", "until", False, False),
                   (2, 5, "3. Exercise 3 (Optional)", "next_cell", True, False),
                   (3, 7, "4. Quick poll", "next_cell", False, True)]
    stop = p.prompts.filter("prompt_idx = 1").first()["stop_text"]
    assert stop.startswith("### Exercise 3")


def test_matches_and_status(nb):
    _, p = nb
    matches = {(r.prompt_idx, r.login): (r.cell_idx, r.distance) for r in p.matches.collect()}
    assert matches[(1, "bob")] == (3, 3)
    assert (0, "cat") not in matches and (1, "dan") not in matches
    status = {(r.prompt_idx, r.login): r.status for r in p.status.collect()}
    assert status[(0, "amy")] == "answered"
    assert status[(1, "amy")] == "answered"
    assert status[(0, "bob")] == "blank"          # white space only
    assert status[(1, "bob")] == "blank"          # span ends with an empty cell
    assert status[(2, "bob")] == "blank"
    assert status[(0, "cat")] == "missed"         # prompt deleted
    for prompt in range(4):                       # a notebook with no cells
        assert status[(prompt, "fay")] == "missed"
    assert not any(login in ("eve", "gus", "origin") for _, login in status)
    spans = {(r.prompt_idx, r.login): [c.cell_idx for c in r.cells] for r in p.answers.collect()}
    assert spans[(1, "amy")] == [4, 5]            # until the next prompt
    assert spans[(3, "cat")] == [4]               # next cell only


def test_dedupe_rank_and_polls(nb, spark):
    _, p = nb
    spans = R.answered_spans(p.status, p.answers)
    distinct = R.dedupe_answers(spans)
    assert rows(distinct.filter("prompt_idx = 2"), "login", "answer_key") == \
        [("amy", "a function calling itself"), ("cat", "same")]
    again = R.dedupe_answers(spans.join(distinct.select(*R.KEYS), R.KEYS, "left_semi"))
    assert rows(again) == rows(distinct)
    ranked = rows(R.rank_answers(distinct).filter("prompt_idx = 2"), "login", "position")
    assert ranked == [("amy", 2), ("cat", 1)]
    names = spark.createDataFrame([("cs1", "hw1", "amy", "Amy Lee")],
                                  "course string, assignment string, login string, display_name string")
    polls = rows(R.poll_results(p.prompts, p.answers, names), "login", "slug", "student", "response")
    assert polls == [("amy", "quick_poll", "Amy Lee", "2 hours"), ("bob", "quick_poll", "bob", "ab"),
                     ("cat", "quick_poll", "cat", "a"), ("dan", "quick_poll", "dan", "ab")]
    # bob and dan gave the same poll answer: one distinct answer, lowest login
    assert rows(distinct.filter("prompt_idx = 3"), "login", "answer_key") == \
        [("amy", "2 hours"), ("bob", "ab"), ("cat", "a")]


def test_answer_counts_margins(nb):
    _, p = nb
    counts = R.answer_counts(p.status).collect()
    by_level = {}
    for r in counts:
        by_level.setdefault(r.level, []).append(r)
    total = sum(r.answered for r in by_level["cell"])
    assert sum(r.answered for r in by_level["prompt"]) == total
    assert sum(r.answered for r in by_level["student"]) == total
    assert [r.answered for r in by_level["notebook"]] == [total]


def test_collated_notebook_is_valid_json(nb):
    import json
    from forklore.operators import answers as R2
    _, p = nb
    spans = R2.answered_spans(p.status, p.answers)
    doc = R2.collate_notebooks(p.prompts, p.template_cells, p.student_cells, p.template_notebooks,
                               R2.rank_answers(R2.dedupe_answers(spans)), spans).first()
    parsed = json.loads(doc["notebook_json"])
    assert parsed["nbformat"] == 4 and parsed["metadata"]["kernelspec"]["name"] == "python3"
    sources = [c["source"] for c in parsed["cells"]]
    assert sources[0].startswith("### Exercise 1")
    assert all("outputs" not in c or c["outputs"] == [] for c in parsed["cells"])


def test_which_notebooks_are_readable(spark):
    bodies = {
        "trailing": '{"cells":[{"cell_type":"code","source":"x"}]} more text',
        "two": '{"cells":[]},{"cells":[]}',
        "mixed": '{"cells":[{"cell_type":"code","source":["a","b"]},5,{"cell_type":"markdown","source":"c"}]}',
        "none": '{"cells":{}}',
        "quotes": "{'cells':[]}",
        "nan": '{"cells":[],"n":NaN}',
        "tail": '{"cells":[]},"x":{"cells":[]}',
        "closed": '{"cells":[]},"end":true},{"x":{}',
        "empty": ' {"cells":[]}\n',
    }
    files = spark.createDataFrame([("c", "hw", login, "a.ipynb", bytearray(body.encode())) for login, body in bodies.items()],
                                  "course string, assignment string, login string, path string, content binary")
    assert rows(S.notebook_rejects(files), "login") == [
        ("closed",), ("nan",), ("none",), ("quotes",), ("tail",), ("trailing",), ("two",)]
    assert rows(S.notebook_cells(files), "login", "cell_idx", "cell_type", "text") == [
        ("mixed", 0, "code", "ab"), ("mixed", 1, None, ""), ("mixed", 2, "markdown", "c")]
