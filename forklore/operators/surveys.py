"""Peer- and self-review surveys: long-form responses, short names, review
kinds, question scopes, reciprocal reviews and per-participant reports.

Every key starts with `survey_id`, so all surveys run in one job. People are
identified by username throughout, never by display name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forklore.functions.joins import spread_join
from forklore.functions.text import html_escape
from forklore.sources.csv_text import csv_records

N_FIXED = 18  # survey columns before the first question (the last is `part_id`)
INTEGER_RE = r"^[+-]?[0-9]+\z"


def survey_rows(exports: DataFrame) -> DataFrame:
    """One row per data record of every export: survey_id, row_no (from 1),
    header and fields."""
    recs = exports.select("survey_id", csv_records("body").alias("recs"))
    rows = recs.select("survey_id", F.get("recs", 0).alias("header"),
                       F.posexplode(F.slice("recs", 2, F.greatest(F.size("recs") - 1, F.lit(0))))
                       .alias("pos", "fields"))
    return rows.select("survey_id", (F.col("pos") + 1).cast("int").alias("row_no"),
                       "header", "fields")


def _field(name: str) -> F.Column:
    return F.get("fields", F.array_position("header", name).cast("int") - 1)


def response_rows(rows: DataFrame) -> DataFrame:
    """The fixed columns of each record: who rated whom, and when."""
    return rows.select(
        "survey_id", "row_no", "header", "fields",
        _field("surveyname").alias("survey_name"),
        _field("part_uname").alias("rater"),
        _field("part_fname").alias("rater_first"),
        _field("part_lname").alias("rater_last"),
        F.nullif(_field("eval_uname"), F.lit("")).alias("ratee"),
        F.try_to_timestamp(F.concat(_field("tsubmit"), F.lit(" +00:00")),
                           F.lit("M/d/yyyy H:mm XXX")).alias("submitted_at"))


def survey_responses(responses: DataFrame) -> DataFrame:
    """Long form: one row per record and question column (every column after
    the fixed ones), empty answers as null."""
    questions = F.slice("header", N_FIXED + 1, F.greatest(F.size("header") - N_FIXED, F.lit(1)))
    exploded = responses.select(
        "survey_id", "row_no", "survey_name", "rater", "rater_first", "rater_last", "ratee",
        "submitted_at", "fields",
        F.posexplode(F.when(F.size("header") > N_FIXED, questions)).alias("q", "question"))
    return exploded.select(
        "survey_id", "row_no", (F.col("q") + 1).cast("int").alias("question_idx"),
        "survey_name", "rater", "rater_first", "rater_last", "ratee", "submitted_at",
        "question", F.nullif(F.get("fields", F.col("q") + N_FIXED), F.lit("")).alias("answer"))


def short_names(responses: DataFrame) -> DataFrame:
    """First name, or first and last name when another participant of the
    survey shares the first name. A rater's name comes from their latest row."""
    people = (responses.groupBy("survey_id", F.col("rater").alias("username"))
              .agg(F.max_by(F.struct(F.col("rater_first").alias("first_name"),
                                     F.col("rater_last").alias("last_name")),
                            F.struct("submitted_at", "row_no")).alias("n"))
              .select("survey_id", "username", "n.first_name", "n.last_name"))
    shared = (people.groupBy("survey_id", "first_name")
              .agg(F.count_distinct(F.struct("first_name", "last_name")).alias("n_pairs")))
    short = F.when(F.col("n_pairs") > 1,
                   F.concat_ws(" ", F.col("first_name"), F.col("last_name"))) \
        .otherwise(F.col("first_name"))
    return (people.join(shared, ["survey_id", "first_name"], "left")
            .select("survey_id", "username", "first_name", "last_name", short.alias("short_name")))


def classify_reviews(responses: DataFrame) -> DataFrame:
    """`overall` (no ratee), `self` or `peer` per record, keeping each rater's
    latest record per ratee (then the highest row_no)."""
    kind = (F.when(F.col("ratee").isNull(), F.lit("overall"))
            .when(F.col("ratee") == F.col("rater"), F.lit("self"))
            .otherwise(F.lit("peer")))
    latest = (responses.groupBy("survey_id", "rater", "ratee")
              .agg(F.max(F.struct("submitted_at", "row_no")).alias("k"))
              .select("survey_id", F.col("k.row_no").alias("row_no")))
    return (responses.join(latest, ["survey_id", "row_no"], "left_semi")
            .select("survey_id", "row_no", "rater", "ratee", kind.alias("kind"), "submitted_at"))


def question_scopes(long_form: DataFrame, classified: DataFrame, policy: str = "any") -> DataFrame:
    """Which questions belong to each section. With policy `any` a question is
    in scope when answered at least once (`all`: on every row); in `overall`
    a question whose answers are all integers is a placeholder and left out."""
    kept = long_form.join(classified.select("survey_id", "row_no", "kind"), ["survey_id", "row_no"])
    answered = F.col("answer").isNotNull()
    groups = (kept.groupBy("survey_id", "kind", "question_idx")
              .agg(F.min("question").alias("question"),
                   F.count("answer").alias("n_answers"),
                   F.count(F.lit(1)).alias("n_rows"),
                   F.count_if(answered & ~F.col("answer").rlike(INTEGER_RE)).alias("n_text")))
    answered_enough = (F.col("n_answers") > 0) if policy == "any" else \
        (F.col("n_answers") == F.col("n_rows"))
    in_scope = answered_enough & ~((F.col("kind") == "overall") & (F.col("n_text") == 0))
    return groups.select("survey_id", "kind", "question_idx", "question", "n_answers",
                         in_scope.alias("in_scope"))


def peer_answers(long_form: DataFrame, classified: DataFrame, scopes: DataFrame) -> DataFrame:
    """Answers of kept peer reviews to questions in scope for `peer`."""
    peer_rows = classified.filter(F.col("kind") == "peer").select("survey_id", "row_no")
    in_scope = scopes.filter((F.col("kind") == "peer") & F.col("in_scope")) \
        .select("survey_id", "question_idx")
    return (long_form.join(peer_rows, ["survey_id", "row_no"], "left_semi")
            .join(in_scope, ["survey_id", "question_idx"], "left_semi")
            .select("survey_id", "rater", "ratee", "question_idx", "answer"))


def reciprocal_reviews(answers: DataFrame) -> DataFrame:
    """Per person, teammate and peer question: the answer the person gave
    beside the one received. A one-way review leaves one side null."""
    given = answers.select("survey_id", F.col("rater").alias("person"),
                           F.col("ratee").alias("teammate"), "question_idx",
                           F.col("answer").alias("given"))
    received = answers.select("survey_id", F.col("ratee").alias("person"),
                              F.col("rater").alias("teammate"), "question_idx",
                              F.col("answer").alias("received"))
    return given.join(received, ["survey_id", "person", "teammate", "question_idx"], "full_outer")


def peer_rating_summary(long_form: DataFrame, classified: DataFrame) -> DataFrame:
    """Per person and rating question: how many teammates rated the person and the mean,
    the same for the ratings the person gave, and the self-rating.

    A rating question has peer answers and all of them are whole numbers. Everyone who
    gave or got a peer review has a row for each, with null means where nothing was answered.
    """
    rows = long_form.select("survey_id", "row_no", "question_idx", "question", "answer").join(
        classified.filter(F.col("kind") != "overall").select("survey_id", "row_no", "rater", "ratee", "kind"),
        ["survey_id", "row_no"])
    is_peer, whole = F.col("kind") == "peer", F.col("answer").rlike(INTEGER_RE)
    ratings = (rows.filter(is_peer).groupBy("survey_id", "question_idx")
               .agg(F.count("answer").alias("n"), F.count_if(whole).alias("n_whole"))
               .where((F.col("n") > 0) & (F.col("n") == F.col("n_whole"))))
    given = F.struct(F.col("rater").alias("person"), F.lit("given").alias("role"))
    received = F.struct(F.col("ratee").alias("person"), F.lit("received").alias("role"))
    own = F.struct(F.col("rater").alias("person"), F.lit("self").alias("role"))
    parts = (rows.join(ratings, ["survey_id", "question_idx"], "left_semi")
             .withColumn("part", F.explode(F.when(is_peer, F.array(given, received)).otherwise(F.array(own))))
             .select("survey_id", "question_idx", "question", "part.*",
                     F.when(whole, F.col("answer").cast("double")).alias("rating")))

    def rating(role: str) -> F.Column:
        return F.when(F.col("role") == role, F.col("rating"))

    return (parts.groupBy("survey_id", "person", "question_idx")
            .agg(F.min("question").alias("question"),
                 F.count(rating("received")).alias("n_received"), F.avg(rating("received")).alias("mean_received"),
                 F.count(rating("given")).alias("n_given"), F.avg(rating("given")).alias("mean_given"),
                 F.max(rating("self")).alias("self_rating"),
                 F.count_if(F.col("role") != "self").alias("n_reviews"))
            .where("n_reviews > 0").drop("n_reviews"))


def participant_reports(long_form: DataFrame, classified: DataFrame, scopes: DataFrame,
                        names: DataFrame) -> DataFrame:
    """Nested report rows per participant: in-scope overall answers, then per
    in-scope peer question the reviews received and given (by teammate name)
    and the participant's self review."""
    kinds = classified.select("survey_id", "row_no", "kind")
    rows = long_form.join(kinds, ["survey_id", "row_no"])
    scoped = scopes.filter("in_scope").select("survey_id", "kind", "question_idx")
    overall = (rows.filter(F.col("kind") == "overall")
               .join(scoped, ["survey_id", "kind", "question_idx"], "left_semi")
               .groupBy("survey_id", F.col("rater").alias("username"))
               .agg(F.array_sort(F.collect_list(
                   F.struct("question_idx", "question", "answer"))).alias("overall")))
    self_answers = (rows.filter(F.col("kind") == "self")
                    .select("survey_id", F.col("rater").alias("username"), "question_idx",
                            F.col("answer").alias("self_answer")))
    recip = reciprocal_reviews(peer_answers(long_form, classified, scopes))
    teammates = names.select("survey_id", F.col("username").alias("teammate"),
                             F.col("short_name").alias("teammate_name"))
    reviews = (recip.join(teammates, ["survey_id", "teammate"], "left")
               .withColumn("teammate_name", F.coalesce("teammate_name", "teammate"))
               .groupBy("survey_id", F.col("person").alias("username"), "question_idx")
               .agg(F.array_sort(F.collect_list(F.struct(
                   "teammate_name", "teammate", "received", "given"))).alias("reviews")))
    peer_questions = (scopes.filter((F.col("kind") == "peer") & F.col("in_scope"))
                      .select("survey_id", "question_idx", "question"))
    people = names.select("survey_id", "username", "short_name")
    per_question = (spread_join(people, peer_questions, ["survey_id"], "username")
                    .join(reviews, ["survey_id", "username", "question_idx"], "left")
                    .join(self_answers, ["survey_id", "username", "question_idx"], "left")
                    .groupBy("survey_id", "username")
                    .agg(F.array_sort(F.collect_list(F.struct(
                        "question_idx", "question", "self_answer",
                        F.coalesce("reviews", F.array().cast(
                            "array<struct<teammate_name:string,teammate:string,"
                            "received:string,given:string>>")).alias("reviews"))))
                         .alias("peer_questions")))
    return (people.join(overall, ["survey_id", "username"], "left")
            .join(per_question, ["survey_id", "username"], "left")
            .select("survey_id", "username", "short_name", "overall", "peer_questions"))


def render_reports(reports: DataFrame) -> DataFrame:
    """A page part per participant, to be read from top to bottom: what they said about the
    project, then for each question about teammates what they wrote about themselves, what
    each teammate wrote about them, and what they wrote in return. Values are escaped."""
    def said(label: F.Column, answer: F.Column) -> F.Column:
        return F.when(F.coalesce(answer, F.lit("")) != "", F.concat(
            F.lit("<li><b>"), html_escape(label), F.lit("</b> "), html_escape(answer), F.lit("</li>\n")))

    def together(items: F.Column) -> F.Column:
        return F.coalesce(F.array_join(items, ""), F.lit(""))

    def question(q: F.Column) -> F.Column:
        about_me = F.transform(q["reviews"], lambda r: said(F.concat(F.lit("From "), r["teammate_name"]), r["received"]))
        by_me = F.transform(q["reviews"], lambda r: said(F.concat(F.lit("To "), r["teammate_name"]), r["given"]))
        return F.concat(F.lit("<h3>"), html_escape(q["question"]), F.lit("</h3>\n<ul>\n"),
                        F.coalesce(said(F.lit("My own view"), q["self_answer"]), F.lit("")),
                        together(about_me), together(by_me), F.lit("</ul>\n"))

    project = together(F.transform("overall", lambda o: said(o["question"], o["answer"])))
    html = F.concat(F.lit("<article>\n<h2>"), html_escape(F.col("short_name")), F.lit("</h2>\n<ul>\n"), project,
                    F.lit("</ul>\n"), together(F.transform("peer_questions", question)), F.lit("</article>\n"))
    return reports.select("survey_id", "username", "short_name", html.alias("html"))
