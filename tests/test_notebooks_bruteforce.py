"""The notebook pipeline against a plain-Python reading of the same rules,
over every stored notebook of the small table set."""

import json
import os

import pyarrow.parquet as pq
import pytest

from forklore.plans.notebook_answers import pipeline

LIMIT = 10


def distance(a: str, b: str, limit: int = LIMIT) -> int | None:
    """Levenshtein distance, or None when above `limit`."""
    if abs(len(a) - len(b)) > limit:
        return None
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i] + [0] * len(b)
        for j, cb in enumerate(b, 1):
            cur[j] = min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb))
        if min(cur) > limit:
            return None
        prev = cur
    return prev[-1] if prev[-1] <= limit else None


def truthy(v):
    return bool(v)


def read_cells(content: bytes):
    try:
        doc = json.loads(content.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("cells"), list):
        return None
    cells = []
    for c in doc["cells"]:
        src = c.get("source")
        text = "".join(src) if isinstance(src, list) else (src if isinstance(src, str) else "")
        cells.append((c.get("cell_type"), text, c.get("metadata") or {}))
    return cells


def expected(root):
    """Prompts, matches, spans and statuses by the plain-Python reading."""
    out = {"prompts": {}, "matches": {}, "spans": {}, "status": {}}
    _expected(root, out)
    return out


def expected_status(root):
    out = {"prompts": {}, "matches": {}, "spans": {}, "status": {}}
    _expected(root, out)
    return out["status"]


def _expected(root, result):
    import re
    files = pq.read_table(os.path.join(root, "collected_files.parquet")).to_pylist()
    specs = {(s["course"], s["assignment"]): s["starter_folder"]
             for s in pq.read_table(os.path.join(root, "assignment_specs.parquet")).to_pylist()}
    notebooks = {}
    for f in files:
        if f["path"].endswith(".ipynb"):
            cells = read_cells(f["content"])
            if cells is not None:
                notebooks[(f["course"], f["assignment"], f["path"], f["login"])] = cells
    out = result["status"]
    for (course, assignment, path, login), tcells in notebooks.items():
        if specs.get((course, assignment)) != login:
            continue
        prompts = []
        for idx, (kind, text, meta) in enumerate(tcells):
            first = text.split("\n")[0]
            exercise = kind == "markdown" and re.match(r"#+ Exercise", first, re.I)
            poll = kind == "markdown" and not exercise and re.match(
                r"#+ .*(poll|Notes for the Instructors|Reading Journal Feedback)", first, re.I)
            if exercise or poll or truthy(meta.get("is_question")):
                prompts.append([idx, text, "next_cell", None, meta])
        for i, p in enumerate(prompts):
            if truthy(p[4].get("allow_multi_cell")):
                if p[0] == len(tcells) - 1:
                    p[2] = "to_end"
                elif i + 1 < len(prompts):
                    p[2], p[3] = "until", prompts[i + 1][1]
        for i, p in enumerate(prompts):
            result["prompts"][(course, assignment, path, i)] = (p[0], p[2], p[3])
        for (c2, a2, p2, student), cells in notebooks.items():
            if (c2, a2, p2) != (course, assignment, path) or student == login:
                continue
            texts = [t for _, t, _ in cells]
            for i, (_, start, mode, stop, _) in enumerate(prompts):
                ds = [distance(start, t) for t in texts]
                best = min((d, j) for j, d in enumerate(ds) if d is not None) if any(
                    d is not None for d in ds) else None
                span = None
                if best is not None:
                    m = best[1]
                    result["matches"][(course, assignment, path, i, student)] = (m, best[0])
                    if mode == "next_cell":
                        span = texts[m + 1:m + 2]
                    elif mode == "to_end":
                        span = texts[m + 1:]
                    else:
                        sd = [(distance(stop, t), j) for j, t in enumerate(texts) if j >= m]
                        sd = [x for x in sd if x[0] is not None]
                        span = texts[m + 1:min(sd)[1]] if sd else None
                if span is not None:
                    result["spans"][(course, assignment, path, i, student)] = (m, tuple(span))
                if not span:
                    status = "missed"
                elif span[-1] == "" or "".join(span).strip() == "":
                    status = "blank"
                else:
                    status = "answered"
                out[(course, assignment, path, i, student)] = status


def test_answer_status_equals_plain_python(spark, small_dir):
    got = {(r.course, r.assignment, r.notebook, r.prompt_idx, r.login): r.status
           for r in pipeline(spark, small_dir).status.collect()}
    want = expected_status(small_dir)
    assert got == want
    assert {"answered", "blank", "missed"} <= set(want.values())


def test_prompts_matches_and_spans_equal_plain_python(spark, small_dir):
    want = expected(small_dir)
    p = pipeline(spark, small_dir)
    prompts = {(r.course, r.assignment, r.notebook, r.prompt_idx): (r.cell_idx, r.stop_mode, r.stop_text)
               for r in p.prompts.collect()}
    assert prompts == want["prompts"]
    matches = {(r.course, r.assignment, r.notebook, r.prompt_idx, r.login): (r.cell_idx, r.distance)
               for r in p.matches.collect()}
    assert matches == want["matches"]
    spans = {(r.course, r.assignment, r.notebook, r.prompt_idx, r.login):
             (r.start_idx, tuple(c.text for c in r.cells)) for r in p.answers.collect()}
    assert spans == want["spans"]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_cells_and_rejects_equal_plain_python(spark, data_dir, table_set):
    from forklore.plans import notebook_answers
    root = os.path.join(data_dir, table_set)
    files = pq.read_table(os.path.join(root, "collected_files.parquet")).to_pylist()
    want_cells, want_rejects = {}, set()
    for f in files:
        if not f["path"].endswith(".ipynb"):
            continue
        key = (f["course"], f["assignment"], f["login"], f["path"])
        cells = read_cells(f["content"])
        if cells is None:
            want_rejects.add(key)
            continue
        for i, (kind, text, _) in enumerate(cells):
            want_cells[(*key, i)] = (kind, text, text.split("\n")[0])
    got_cells = {(r.course, r.assignment, r.login, r.notebook, r.cell_idx):
                 (r.cell_type, r.text, r.first_line)
                 for r in notebook_answers.notebook_cells(spark, root).collect()}
    assert got_cells == want_cells
    got_rejects = {(r.course, r.assignment, r.login, r.notebook)
                   for r in notebook_answers.notebook_rejects(spark, root).collect()}
    assert got_rejects == want_rejects and want_rejects


def prompt_details(root):
    """Name, optional and poll flags of every prompt, by the plain reading."""
    import re
    files = pq.read_table(os.path.join(root, "collected_files.parquet")).to_pylist()
    specs = {(s["course"], s["assignment"]): s["starter_folder"]
             for s in pq.read_table(os.path.join(root, "assignment_specs.parquet")).to_pylist()}
    out = {}
    for f in files:
        if not f["path"].endswith(".ipynb") or specs.get((f["course"], f["assignment"])) != f["login"]:
            continue
        cells = read_cells(f["content"])
        if cells is None:
            continue
        n = 0
        for kind, text, meta in cells:
            first = text.split("\n")[0]
            exercise = kind == "markdown" and re.match(r"#+ Exercise", first, re.I)
            poll = bool(kind == "markdown" and not exercise and re.match(
                r"#+ .*(poll|Notes for the Instructors|Reading Journal Feedback)", first, re.I))
            if not (exercise or poll or truthy(meta.get("is_question"))):
                continue
            if meta.get("problem"):
                name = str(meta["problem"])
            elif "\n" in text:
                name = f"{n + 1}. " + re.sub(r"^#*\s*", "", first)
            else:
                name = str(n + 1)
            optional = (truthy(meta["is_optional"]) if meta.get("is_optional") is not None
                        else bool(re.search("optional", first, re.I)))
            is_poll = poll or truthy(meta.get("is_poll")) or (
                "is_poll" not in meta and "Reading Journal feedback" in first)
            out[(f["course"], f["assignment"], f["path"], n)] = (name, optional, is_poll)
            n += 1
    return out


def test_reports_equal_plain_python(spark, small_dir):
    from forklore.plans import notebook_answers as NA
    details = prompt_details(small_dir)
    got = {(r.course, r.assignment, r.notebook, r.prompt_idx): (r.name, r.is_optional, r.is_poll)
           for r in NA.build_prompts(spark, small_dir).collect()}
    assert got == details
    want = expected(small_dir)
    answered = {k: v for k, v in want["status"].items() if v == "answered"}
    keys = {}
    for k in answered:
        key = "\n".join(want["spans"][k][1]).strip()
        group = (*k[:4], key)
        keys[group] = min(keys.get(group, k[4]), k[4])
    want_distinct = {(*g[:4], login): g[4] for g, login in keys.items()}
    got_distinct = {(r.course, r.assignment, r.notebook, r.prompt_idx, r.login): r.answer_key
                    for r in NA.dedupe_answers(spark, small_dir).collect()}
    assert got_distinct == want_distinct
    by_prompt = {}
    for k, key in want_distinct.items():
        by_prompt.setdefault(k[:4], []).append((len(key), k[4]))
    want_rank = {(*p, login): i + 1 for p, items in by_prompt.items()
                 for i, (_, login) in enumerate(sorted(items))}
    got_rank = {(r.course, r.assignment, r.notebook, r.prompt_idx, r.login): r.position
                for r in NA.rank_answers(spark, small_dir).collect()}
    assert got_rank == want_rank
    want_polls = {}
    for k, (start, texts) in want["spans"].items():
        if details[k[:4]][2] and "".join(texts).strip():
            want_polls[k] = "".join(texts).strip()
    got_polls = {(r.course, r.assignment, r.notebook, r.prompt_idx, r.login): r.response
                 for r in NA.poll_results_export(spark, small_dir).collect()}
    assert got_polls == want_polls and want_polls
