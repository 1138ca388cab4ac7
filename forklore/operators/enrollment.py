"""Class lists from enrollment pages: sections, students, nicknames, flashcard
decks, photo copies and contact sheets. Every key starts with `page_id` (one
course section per page)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forklore.functions.names import name_key
from forklore.functions.text import html_escape, strip

# Registrar class codes and the class year each one stands for.
CLASS_YEARS = {
    "FF": "First-year",
    "SO": "Sophomore",
    "JR": "Junior",
    "SR": "Senior",
    "TF": "Transfer",
    "XR": "Cross-registered",
}

# A nickname line: First "Nick" Last, with straight or curly quotes.
NICKNAME_RE = r'(?sU)^(.+?)\s*["“](.+)["”]\s*(.+)'


def course_sections(titles: DataFrame) -> DataFrame:
    """Split each page's term header `term | … | number | name` into season,
    year, course number, section and name, with a title and a short label.
    Pages whose header does not fit give no row."""
    fields = F.transform(F.split(F.col("title"), r"\|"), lambda f: strip(f))
    term, number, name = F.get(fields, 0), F.get(fields, 2), F.get(fields, 3)
    term_re = r"(Spring|Fall) Term - ([0-9]{4})"
    number_re = r"^(.+)-0([0-9]+)"
    season = F.regexp_extract(term, term_re, 1)
    year = F.regexp_extract(term, term_re, 2)
    course = F.regexp_extract(number, number_re, 1)
    section = F.regexp_extract(number, number_re, 2)
    ok = ((F.size(fields) == 4) & term.rlike(term_re) & number.rlike(number_re)
          & section.try_cast("int").isNotNull())
    section_int = section.try_cast("int")
    title = F.format_string("%s §%d %s %s", course, section_int, season, year)
    label = F.format_string("%s §%d %s%s", course, section_int,
                            F.substring(season, 1, 2), F.substring(year, 3, 2))
    return (titles.filter(F.coalesce(ok, F.lit(False)))
            .select("page_id", season.alias("season"), year.cast("int").alias("year"),
                    course.alias("course_number"), section_int.alias("section"),
                    name.alias("course_name"), title.alias("title"), label.alias("label")))


def enrollment_records(cells: DataFrame) -> DataFrame:
    """One row per registered student of each class list.

    The name and photo come from the row's cell holding an image; `Last,
    First Middle` (underscores read as spaces) gives last and first name. A photo
    without a suffix, or without a name, is copied to the bare full name. The
    status is the first word of `Status`; only `Registered` rows stay.
    """
    img_cell = F.when(F.col("img_src").isNotNull() | F.col("html").rlike(r"(?i)<img[\s/>]"),
                      F.struct("col_idx", "text", "img_src"))
    rows = (cells.groupBy("page_id", "row_idx")
            .agg(F.min(img_cell).alias("img"),
                 F.max(F.when(F.col("column") == "Status", F.col("text"))).alias("status_text"),
                 F.max(F.when(F.col("column") == "Class", F.col("text"))).alias("class_code")))
    name = F.regexp_replace(F.col("img.text"), "_", " ")
    name_re = r"(?U)^(.+?), \s*(\S+)"
    last = F.regexp_extract(name, name_re, 1)
    first = F.regexp_extract(name, name_re, 2)
    status = F.nullif(F.regexp_extract(F.col("status_text"), r"(?U)(\w+)", 1), F.lit(""))
    years = F.create_map(*[F.lit(x) for kv in CLASS_YEARS.items() for x in kv])
    year = F.try_element_at(years, F.col("class_code"))
    full = F.concat(first, F.lit(" "), last)
    ext = F.regexp_extract(F.col("img.img_src"), r"(\.[^./]+)\z", 1)
    return (rows.where(name.rlike(name_re) & (status == "Registered"))
            .select("page_id", F.col("row_idx").cast("int").alias("row_idx"),
                    first.alias("first_name"), last.alias("last_name"), full.alias("full_name"),
                    year.alias("year"), status.alias("status"),
                    F.col("img.img_src").alias("image_src"),
                    F.concat(full, F.coalesce(ext, F.lit(""))).alias("image_dst")))


def name_keys(records: DataFrame) -> DataFrame:
    return records.select("page_id", "row_idx", name_key("first_name").alias("first_key"),
                          name_key("last_name").alias("last_key"))


def parse_nicknames(lines: DataFrame) -> DataFrame:
    """Lines of the form First "Nick" Last; other lines give no row."""
    def part(i: int) -> F.Column:
        return F.regexp_extract(F.col("line"), NICKNAME_RE, i)
    return (lines.where(F.col("line").rlike(NICKNAME_RE))
            .select("line_no", part(1).alias("first_name"), part(2).alias("nickname"),
                    part(3).alias("last_name")))


def apply_nicknames(records: DataFrame, nicknames: DataFrame) -> DataFrame:
    """Each student's nickname from the earliest matching nickname line (names
    compared by `name_key`), defaulting to the first name. Never adds rows."""
    keyed = (nicknames.select(name_key("first_name").alias("first_key"),
                              name_key("last_name").alias("last_key"), "line_no", "nickname")
             .groupBy("first_key", "last_key")
             .agg(F.min_by("nickname", "line_no").alias("nick")))
    students = records.select("page_id", "row_idx", "first_name", "last_name",
                              name_key("first_name").alias("first_key"),
                              name_key("last_name").alias("last_key"))
    return (students.join(keyed, ["first_key", "last_key"], "left")
            .select("page_id", "row_idx", "first_name", "last_name",
                    F.coalesce("nick", "first_name").alias("nickname")))


def flashcard_deck(records: DataFrame, sections: DataFrame) -> DataFrame:
    """Deck rows: empty `Text 1`, the full name, the photo file, per section."""
    return (records.join(sections.select("page_id", F.col("label").alias("deck_name")), "page_id")
            .select("page_id", "row_idx", F.lit("").alias("text_1"),
                    F.col("full_name").alias("text_2"), F.col("image_dst").alias("picture_1"),
                    "deck_name"))


def photo_sync(records: DataFrame, sections: DataFrame) -> DataFrame:
    """Where each student's photo is copied: `<deck>/<image name>`. Namesakes
    share a destination and the last row in table order wins."""
    dst = F.concat(F.col("label"), F.lit("/"), F.col("image_dst"))
    wanted = (records.join(sections.select("page_id", "label"), "page_id")
              .select("page_id", dst.alias("dst"), "image_src", "row_idx"))
    return (wanted.groupBy("page_id", "dst")
            .agg(F.max_by(F.struct("image_src", "row_idx"), "row_idx").alias("w"))
            .select("page_id", "dst", F.col("w.image_src").alias("src"),
                    F.col("w.row_idx").alias("row_idx")))


def url_path(col: F.Column) -> F.Column:
    """Percent-encode a path but for ASCII letters, digits and `_.-~/`. `url_encode`
    writes form data, which differs from paths in four characters."""
    encoded = F.url_encode(col)
    for form, path in (("+", "%20"), ("*", "%2A"), ("%7E", "~"), ("%2F", "/")):
        encoded = F.replace(encoded, F.lit(form), F.lit(path))
    return encoded


def contact_sheet_entries(records: DataFrame, sections: DataFrame) -> DataFrame:
    """Caption and image path of each student on a section's contact sheet, in table order
    by `row_idx`. Namesakes keep their own rows."""
    path = F.concat(F.lit("./"), url_path(F.col("label")), F.lit("/"), url_path(F.col("image_dst")))
    return (records.join(sections.select("page_id", "label"), "page_id")
            .select("page_id", "row_idx", F.col("full_name").alias("caption"), path.alias("image_path")))


def contact_sheets(records: DataFrame, sections: DataFrame, nicknames: DataFrame) -> DataFrame:
    """One printable page per section: a numbered list of the students in table
    order, each with a photo and the name to call them by."""
    named = records.join(nicknames.select("page_id", "row_idx", "nickname"),
                         ["page_id", "row_idx"], "left")
    caption = F.when(F.col("nickname") != F.col("first_name"),
                     F.concat("full_name", F.lit(" ("), "nickname", F.lit(")"))) \
        .otherwise(F.col("full_name"))
    figure = F.format_string(
        '<li><p>%4$s</p><img loading="lazy" width="120" alt="Photo of %3$s" src="./%1$s/%2$s"></li>',
        url_path(F.col("label")), url_path(F.col("image_dst")),
        html_escape(F.col("full_name")), html_escape(F.col("caption")))
    rows = (named.join(sections.select("page_id", "title", "label"), "page_id")
            .withColumn("caption", caption)
            .select("page_id", "title", "label", "row_idx", figure.alias("figure")))
    body = F.expr("listagg(figure, '\n') within group (order by row_idx)")
    return (rows.groupBy("page_id", "title", "label")
            .agg(body.alias("figures"), F.count(F.lit(1)).alias("n_students"))
            .select("page_id", "label", "n_students",
                    F.concat(F.lit("<!DOCTYPE html>\n<html><head><meta charset=\"utf-8\"><title>"),
                             html_escape(F.col("title")), F.lit("</title></head>\n<body>\n<h1>"),
                             html_escape(F.col("title")),
                             F.lit("</h1>\n<ol>\n"), F.col("figures"),
                             F.lit("\n</ol>\n</body></html>\n")).alias("html")))
