"""Whole runs that write their outputs as files."""

import csv
import json
import os

from forklore.plans import exports, files, notebook_answers, surveys

from table_rows import rows


def tree(folder):
    return {os.path.relpath(os.path.join(at, name), folder): os.stat(os.path.join(at, name)).st_mtime_ns
            for at, _, names in os.walk(folder) for name in names}


def test_second_collection_writes_only_what_is_missing(spark, small_dir, scratch_dir):
    missing = exports.collect_changed_files(spark, small_dir, scratch_dir).count()
    before = tree(f"{scratch_dir}/files")
    assert before and len(before) + missing == files.collection_set(spark, small_dir).count()
    lost = sorted(before)[0]
    os.remove(os.path.join(scratch_dir, "files", lost))
    exports.collect_changed_files(spark, small_dir, scratch_dir)
    after = tree(f"{scratch_dir}/files")
    assert after.keys() == before.keys()
    assert [path for path in after if after[path] != before[path]] == [lost]


def test_collated_copies(spark, small_dir, scratch_dir):
    exports.write_collated_files(spark, small_dir, scratch_dir)
    planned = rows(files.collate_downloaded_files(spark, small_dir), "course", "assignment", "collated_path")
    assert planned and set(tree(scratch_dir)) == {"/".join(p) for p in planned}


def test_reports_are_written(spark, small_dir, scratch_dir):
    for name in ["write_clone_lists", "write_mod_time_tables",
                 "write_late_commit_reports", "write_readme_documents", "write_flashcard_decks", "write_contact_sheets"]:
        getattr(exports, name)(spark, small_dir, f"{scratch_dir}/{name}")
        assert any(os.path.basename(f).startswith("part-") for f in tree(f"{scratch_dir}/{name}")), name


def test_named_notebooks_and_counts(spark, small_dir, scratch_dir):
    exports.write_named_notebooks(spark, small_dir, f"{scratch_dir}/named")
    exports.write_answer_counts(spark, small_dir, f"{scratch_dir}/counts")
    cells = {}
    for r in sorted(notebook_answers.collate_notebook_answers_named(spark, small_dir).collect(), key=lambda r: r.position):
        cells.setdefault(f"{r.course}/{r.assignment}/{r.notebook.removesuffix('.ipynb')}", []).append(r.text)
    for stem, texts in cells.items():
        with open(f"{scratch_dir}/named/{stem}_responses_with_names.ipynb", encoding="utf-8") as file:
            notebook = json.load(file)
        assert [c["source"] for c in notebook["cells"]] == texts and "nbformat" in notebook
        with open(f"{scratch_dir}/counts/{stem}_response_counts.csv", encoding="utf-8", newline="") as file:
            table = list(csv.reader(file))
        assert table[0][:2] == ["Prompt", "Total"] and table[-1][0] == "Total"
        assert all(int(row[1]) == sum(map(int, row[2:])) for row in table[1:])
    assert cells


def test_collated_notebooks_equal_the_documents(spark, small_dir, scratch_dir):
    exports.write_collated_notebooks(spark, small_dir, scratch_dir)
    written = {}
    for path in tree(f"{scratch_dir}/notebooks"):
        with open(f"{scratch_dir}/notebooks/{path}", encoding="utf-8") as file:
            written[path] = file.read()
    assert written and written == {f"{r.course}/{r.assignment}/{r.output_name}": r.notebook_json
                                   for r in notebook_answers.collate_notebook_answers(spark, small_dir).collect()}
    assert any(os.path.basename(f).startswith("part-") for f in tree(f"{scratch_dir}/polls"))


def test_peer_reports_hold_every_section_in_order(spark, small_dir, scratch_dir):
    exports.write_peer_reports(spark, small_dir, scratch_dir)
    sections = {}
    for r in sorted(surveys.summarize_peer_survey(spark, small_dir).collect(), key=lambda r: (r.short_name, r.username)):
        sections.setdefault(f"{r.survey_id}.html", []).append(r.html)
    assert set(tree(scratch_dir)) == set(sections)
    for name, parts in sections.items():
        with open(f"{scratch_dir}/{name}", encoding="utf-8") as file:
            page = file.read()
        assert page.startswith("<!DOCTYPE html>") and page.endswith("</body></html>\n") and "".join(parts) in page
