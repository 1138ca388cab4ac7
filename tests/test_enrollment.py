import unicodedata

import pytest

from forklore.operators import enrollment as O
from forklore.sources import html_tables as H

from table_rows import rows

# Made-up class list page.
PAGE = """<html><body><div>nav</div>
<table id="pg0_V_ggClassList"><thead>
<tr><td colspan="5">Fall Term - 2016 | Undergraduate Day | CS101-01 | Intro &amp; More</td></tr>
<tr><th></th><th>Name</th><th>Class</th><th>Status</th><th> </th></tr>
</thead><tbody>
<tr><td><img src="files/p1.JPG" alt="">Lee,_Ann_Marie</td><td>Lee, Ann</td><td>FF</td><td>Registered</td><td>4</td></tr>
<tr><td><img src="files/p2.png">Ortiz, José</td><td>x</td><td>ZZ</td><td>Registered - Audit</td><td>4</td></tr>
<tr><td><img src="files/p3.jpg">Ortiz, José</td><td>x</td><td>SO</td><td>Dropped</td><td>4</td></tr>
<tr><td><img src="files/p4.jpg">Ortiz, José</td><td>x</td><td>SR</td><td>Registered</td><td>4</td></tr>
<tr><td><img src="files/p5.jpg">NoComma</td><td>x</td><td>SR</td><td>Registered</td><td>4</td></tr>
<tr><td colspan="2">Total: 5</td></tr>
</tbody></table></body></html>"""

BAD = "<html><table id='pg0_V_ggClassList'><tr><td>x</td></tr></table></html>"
MALFORMED = PAGE.replace("CS101-01", "CS101")


@pytest.fixture(scope="module")
def parsed(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, BAD), (3, MALFORMED), (4, "<p>none</p>")],
                                  "page_id long, html string")
    return H.parse_pages(pages)


def test_cells_and_rejects(parsed):
    cells = H.html_tables(parsed)
    header = rows(cells.filter("page_id = 1 and row_idx = 0"), "col_idx", "column", "text", "img_src")
    assert header == [(0, "_0", "Lee,_Ann_Marie", "files/p1.JPG"), (1, "Name", "Lee, Ann", None),
                      (2, "Class", "FF", None), (3, "Status", "Registered", None), (4, "_4", "4", None)]
    first = cells.filter("page_id = 1 and row_idx = 0 and col_idx = 0").first()
    assert first.html == '<img src="files/p1.JPG" alt="">Lee,_Ann_Marie'
    assert len(rows(cells.filter("page_id = 1"), "row_idx")) == 25   # footer dropped
    assert rows(H.table_rejects(parsed), "page_id") == [(2,), (4,)]


def test_sections(parsed):
    got = rows(O.course_sections(H.table_titles(parsed)))
    assert got == [(1, "Fall", 2016, "CS101", 1, "Intro & More", "CS101 §1 Fall 2016", "CS101 §1 Fa16")]


def test_records_and_nicknames(spark, parsed):
    recs = O.enrollment_records(H.html_tables(parsed)).filter("page_id = 1")
    got = rows(recs, "row_idx", "first_name", "last_name", "year", "image_dst")
    assert got == [(0, "Ann", "Lee", "First-year", "Ann Lee.JPG"),
                   (1, "José", "Ortiz", None, "José Ortiz.png"),
                   (3, "José", "Ortiz", "Senior", "José Ortiz.jpg")]
    decomposed = unicodedata.normalize("NFD", "JOSÉ")
    # made-up nickname file
    lines = spark.createDataFrame([(1, "# comment"), (2, ""), (3, f'{decomposed} “Pepe” ORTIZ'),
                                   (4, 'José "Joe" Ortiz'), (5, 'Ann  "A.M." Lee '), (6, "Jose Ortiz")],
                                  "line_no long, line string")
    nicks = O.parse_nicknames(lines)
    assert rows(nicks, "line_no", "nickname", "last_name") == [
        (3, "Pepe", "ORTIZ"), (4, "Joe", "Ortiz"), (5, "A.M.", "Lee ")]
    applied = rows(O.apply_nicknames(recs, nicks), "row_idx", "nickname")
    assert applied == [(0, "Ann"), (1, "Pepe"), (3, "Pepe")]   # "Lee " keeps its space
    keys = rows(O.name_keys(recs), "row_idx", "first_key")
    assert keys[1][1] == unicodedata.normalize("NFD", "josé") and keys[1][1] != "jose"


def test_decks_photos_and_sheets(spark, parsed):
    recs = O.enrollment_records(H.html_tables(parsed))
    assert rows(recs.select("page_id").distinct()) == [(1,), (3,)]
    secs = O.course_sections(H.table_titles(parsed))
    deck = rows(O.flashcard_deck(recs, secs), "row_idx", "text_1", "text_2", "deck_name")
    assert deck[0] == (0, "", "Ann Lee", "CS101 §1 Fa16")
    photos = rows(O.photo_sync(recs, secs), "dst", "src", "row_idx")
    assert ("CS101 §1 Fa16/José Ortiz.jpg", "files/p4.jpg", 3) in photos and len(photos) == 3
    nick = O.apply_nicknames(recs, O.parse_nicknames(spark.createDataFrame([], "line_no long, line string")))
    html = O.contact_sheets(recs, secs, nick).first().html
    assert 'src="./CS101%20%C2%A71%20Fa16/Ann%20Lee.JPG"' in html
    assert html.index("Ann Lee") < html.index("José Ortiz")


def test_photo_without_suffix_and_wide_gap(spark):
    cells = spark.createDataFrame(
        [(1, 0, 0, "Name", "<img src=photos.d/17>Li,  Bo", "Li,  Bo", "photos.d/17"),
         (1, 0, 1, "Status", "Registered", "Registered", None),
         (1, 1, 0, "Name", "<img src=photos/18.JPG>Ray, Al", "Ray, Al", "photos/18.JPG"),
         (1, 1, 1, "Status", "Registered", "Registered", None),
         (1, 2, 0, "Name", "<img>Sato, Ana", "Sato, Ana", None), (1, 2, 1, "Status", "Registered", "Registered", None)],
        "page_id long, row_idx int, col_idx int, column string, html string, text string, img_src string")
    assert rows(O.enrollment_records(cells), "first_name", "last_name", "image_dst") == [
        ("Al", "Ray", "Al Ray.JPG"), ("Ana", "Sato", "Ana Sato"), ("Bo", "Li", "Bo Li")]
