from forklore.operators import readmes as O
from forklore.operators import sites as S

from table_rows import rows


def test_demote_headings(spark):
    docs = spark.createDataFrame([("# T\n##x\n```\n# code\n```\ntext #no",), ("##  A\n###\tB",),
                                  ("#\nbody",)], "t string")
    from pyspark.sql import functions as F
    got = [r[0] for r in docs.select(O.demote_headings(F.col("t"))).collect()]
    assert got == ["## T\n### x\n```\n## code\n```\ntext #no", "## A\n### B", "## \nbody"]


def test_readme_sections_and_document(spark):
    # made-up students and READMEs
    named = spark.createDataFrame(
        [("c", "a", "r1", "ann", "Ann Lee"), ("c", "a", "r2", "bo", "Bo"), ("c", "a", "r3", "al", "Al"),
         ("c", "a", "r4", "zz", "Zed")],
        "course string, assignment string, repo_id string, login string, display_name string")
    repos = spark.createDataFrame(
        [("r1", "  # About Me\nI like **Spark**.\n# Part\n"), ("r2", "# Bo's page\n## Hi"),
         ("r3", "plain text"), ("r4", None)], "repo_id string, readme string")
    secs = {r.login: r.section for r in O.readme_sections(named, repos).collect()}
    assert secs["ann"] == "## Ann Lee\nI like **Spark**.\n## Part"
    assert secs["bo"] == "## Bo's page\n### Hi"
    assert secs["al"] == "## Al\nplain text"
    assert secs["zz"] == "## Zed\n"
    students = named.filter("login != 'zz'")
    doc = O.collate_readmes(O.readme_sections(named, repos), students).first()
    assert doc.n_sections == 3
    assert doc.document == ("## Al\nplain text\n\n---\n\n" + secs["ann"] + "\n\n---\n\n"
                            + secs["bo"] + "\n\n---\n\n")


def test_site_manifest(spark):
    # made-up site sheets: one with a URL column (repeated line, blank URL), one without
    lines = spark.createDataFrame(
        [(1, "c", 0, 'Name, Members ," HEROKU url "'), (1, "c", 1, 'ann,"a, b", https://a.example/ '),
         (1, "c", 1, 'ann,"a, b", https://a.example/ '), (1, "c", 2, "bo,c,  "),
         (2, "c", 0, "Name,URL"), (2, "c", 1, "x,https://x.example")],
        "sheet_id long, course string, line_no int, line string")
    parsed = S.sheet_lines(lines)
    got = rows(S.site_manifest(parsed), "sheet_id", "line_no", "device", "url", "file_name")
    assert got == [(1, 1, "iPhone 8", "https://a.example/", "ann-iphone-8.png"),
                   (1, 1, None, "https://a.example/", "ann.png")]
    assert rows(S.sheet_errors(parsed), "sheet_id") == [(2,)]
