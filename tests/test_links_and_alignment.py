"""Answer groups, aligned prompts, and renamed or outdated starter files against plain readings."""

import itertools
import os
import random
from collections import defaultdict

import pytest

from forklore.operators import answers as R
from forklore.operators.alignment import align
from forklore.plans import files, notebook_answers
from forklore.tables import Tables


def groups_of(links):
    """Union-find over (student, answer) rows: each linked student with its group's lowest."""
    members = defaultdict(set)
    for student, answer in links:
        members[answer].add(student)
    root = {s: s for s, _ in links}

    def find(s):
        while root[s] != s:
            s = root[s]
        return s
    for group in members.values():
        for s in group:
            a, b = sorted((find(s), find(min(group))))
            root[b] = a
    return {s: find(s) for s in root if any(s in m and len(m) > 1 for m in members.values())}


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
def test_overlap_groups_equal_union_find(spark, data_dir, table_set):
    root = os.path.join(data_dir, table_set)
    texts = notebook_answers.exercise_texts(notebook_answers.pipeline(spark, root)).collect()
    expected = groups_of([((r.course, r.assignment, r.login), (r.course, r.assignment, r.notebook, r.prompt_idx, r.text_id)) for r in texts])
    found = notebook_answers.overlap_groups(spark, root).collect()
    assert found and {(r.course, r.assignment, r.login): (r.course, r.assignment, r.group_login) for r in found} == expected
    assert all(r.n_members == sum(g == (r.course, r.assignment, r.group_login) for g in expected.values()) for r in found[:50])


def test_a_long_chain_of_answers_is_one_group(spark):
    rng = random.Random(1)
    order = rng.sample(range(60), 60)
    rows = [("c", "a", "n", k, f"s{s:02}", "same") for k, pair in enumerate(itertools.pairwise(order)) for s in pair]
    rows += [("c", "a", "n", 99, f"t{k}", "all") for k in range(30)] + [("c", "b", "n", 0, "s01", "same"), ("c", "a", "n", 98, "t1", "own")]
    texts = spark.createDataFrame(rows, "course string, assignment string, notebook string, prompt_idx int, login string, text_id string")
    found = {r.login: (r.group_login, r.n_members, r.n_shared) for r in R.overlap_groups(texts).collect()}
    assert found == {f"s{s:02}": ("s00", 60, 1 if s in (order[0], order[-1]) else 2) for s in order} | {f"t{k}": ("t0", 30, 1) for k in range(30)}


def test_alignment_equals_trying_all():
    rng = random.Random(2)
    for _ in range(300):
        near = {(rng.randrange(4), rng.randrange(6)): rng.randrange(3) for _ in range(rng.randrange(10))}
        best = None
        for cells in itertools.product([*range(6), None], repeat=4):
            taken = [(p, c) for p, c in enumerate(cells) if c is not None]
            if all(x in near for x in taken) and all(a[1] < b[1] for a, b in itertools.pairwise(taken)):
                key = (-len(taken), sum(near[x] for x in taken), [9 if c is None else c for c in cells])
                best = min(best or (key, taken), (key, taken))
        found = align([(*x, d) for x, d in near.items()])
        assert [(x["prompt_idx"], x["cell_idx"]) for x in found] == best[1]
        assert [x["next_idx"] for x in found] == [*[x["cell_idx"] for x in found][1:], None][:len(found)]


def test_aligned_answers_follow_their_cells(spark, small_dir):
    texts = defaultdict(dict)
    for r in notebook_answers.notebook_cells(spark, small_dir).collect():
        texts[r.course, r.assignment, r.notebook, r.login][r.cell_idx] = r.text
    modes = {(r.course, r.assignment, r.notebook, r.prompt_idx): r.stop_mode for r in notebook_answers.build_prompts(spark, small_dir).collect()}
    rows = notebook_answers.aligned_answers(spark, small_dir).collect()
    paired = defaultdict(list)
    for r in rows:
        if r.cell_idx is not None:
            paired[r.course, r.assignment, r.notebook, r.login].append(r.cell_idx)
    assert len(rows) == notebook_answers.answer_status(spark, small_dir).count()
    assert all(len(set(x)) == len(x) for x in paired.values())
    for r in rows:
        key, answer = (r.course, r.assignment, r.notebook, r.login), []
        if r.cell_idx is not None:
            end = min([c for c in paired[key] if c > r.cell_idx], default=len(texts[key]))
            answer = [texts[key][k] for k in range(r.cell_idx + 1, end)][:1 if modes[(*key[:3], r.prompt_idx)] == "next_cell" else None]
        status = "missed" if not answer else "blank" if not answer[-1] or not "".join(answer).strip() else "answered"
        assert (r.answer, r.status) == (answer, status)


@pytest.mark.parametrize("table_set", ["odd", "sf0.001"])
def test_renamed_starter_files_equal_all_pairs(spark, data_dir, table_set):
    root = os.path.join(data_dir, table_set)
    t = Tables(spark, root)
    lines = {(r.course, r.assignment, r.login, r.path): set(bytes(r.content).split(b"\n")) - {b""} for r in t.collected_files.collect()}
    folder = {(r.course, r.assignment): r.starter_folder for r in t.assignment_specs.collect()}
    missing, added = defaultdict(list), []
    for r in files.compare_to_origin(spark, root).collect():
        if r.status == "missing":
            missing[r.course, r.assignment, r.login].append(r.path)
        elif r.status == "added":
            added.append((r.course, r.assignment, r.login, r.path))
    expected = {}
    for file in added:
        own, scores = lines[file], []
        for path in missing[file[:3]]:
            other = lines[(*file[:2], folder[file[:2]], path)]
            if own and other:
                scores.append((-len(own & other) / len(own | other), path.encode()))
        if scores and min(scores)[0] <= -0.5:
            expected[file] = (min(scores)[1].decode(), -min(scores)[0])
    found = {(r.course, r.assignment, r.login, r.path): (r.starter_path, r.similarity) for r in files.renamed_starter_files(spark, root).collect()}
    assert found == expected and found


def test_outdated_files_equal_a_plain_reading(spark, small_dir):
    t = Tables(spark, small_dir)
    origin = {r.origin_repo: (r.course, r.assignment) for r in t.assignment_specs.collect()}
    seq = {(r.repo_id, r.sha): r.seq for r in t.commits.select("repo_id", "sha", "seq").collect()}
    versions = {}
    for r in t.tree_entries.where("type = 'blob'").collect():
        if r.repo_id in origin and (r.repo_id, r.commit_sha) in seq:
            key = (*origin[r.repo_id], r.path, r.blob_sha)
            versions[key] = min(versions.get(key, 99), seq[r.repo_id, r.commit_sha])
    heads = defaultdict(list)
    for r in files.head_files(spark, small_dir).collect():
        heads[r.repo_id].append((r.path, r.blob_sha))
    from forklore.plans.submissions import exclude_non_students
    expected = {(s.course, s.assignment, s.repo_id, s.login, path, versions[s.course, s.assignment, path, sha])
                for s in exclude_non_students(spark, small_dir).collect() for path, sha in heads[s.repo_id]
                if versions.get((s.course, s.assignment, path, sha), 0) >= 1}
    found = [tuple(r) for r in files.outdated_starter_files(spark, small_dir).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and found
