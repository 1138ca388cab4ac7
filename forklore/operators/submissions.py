"""Find, filter and rank student submissions, and label their lateness.

An assignment is collected in one of three modes: students fork the starter
repository (`fork`), or the organisation holds repositories named
`<assignment>-<login>` (`prefix`) or generated from the starter as a template
(`template`). Everything is keyed by (course, assignment), so one job covers
every assignment of every course.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forklore.functions.ranks import number_rows
from forklore.functions.text import strip

A = ["course", "assignment"]
SUBMISSION_COLUMNS = [*A, "repo_id", "owner", "login"]
STAFF_TEAMS = ("instructors", "faculty", "ninjas")


def _common_prefix_length(a: F.Column, b: F.Column) -> F.Column:
    """Length in characters of the common prefix of two strings."""
    n = F.least(F.length(a), F.length(b))
    mismatches = F.filter(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                          lambda i: F.substring(a, i, 1) != F.substring(b, i, 1))
    first_mismatch = F.array_min(mismatches)
    return F.when(n == 0, F.lit(0)).otherwise(F.coalesce(first_mismatch - 1, n))


def infer_logins(repos: DataFrame, specs: DataFrame, prefix: str | None = None) -> DataFrame:
    """Logins of template-generated repositories: the repository name minus the
    longest common prefix of the names of all repositories from that template,
    or minus an explicit `prefix` when one is given (names without it keep
    their whole name).

    The common prefix of a set of strings is the common prefix of its least and
    greatest member, so one aggregate per assignment finds it.
    """
    template = specs.filter(F.col("mode") == "template").select(*A, "origin_repo")
    generated = (repos.select("repo_id", "name", "template_of")
                 .join(template, F.col("template_of") == F.col("origin_repo"))
                 .select(*A, "repo_id", "name"))
    if prefix is not None:
        login = F.when(F.col("name").startswith(prefix),
                       F.expr(f"substr(name, {len(prefix) + 1})")).otherwise(F.col("name"))
        return generated.select(*A, "repo_id", login.alias("login"))
    bounds = generated.groupBy(*A).agg(F.min("name").alias("lo"), F.max("name").alias("hi"))
    prefix = bounds.select(*A, _common_prefix_length(F.col("lo"), F.col("hi")).alias("plen"))
    return (generated.join(prefix, A)
            .select(*A, "repo_id",
                    F.expr("substr(name, plen + 1)").alias("login")))


def find_submissions(repos: DataFrame, specs: DataFrame) -> DataFrame:
    """Each assignment's student repositories, by the assignment's mode."""
    s = specs.select(*A, "mode", "origin_repo")
    r = repos.select("repo_id", "owner", "name", "fork_of")
    forks = (r.join(s.filter(F.col("mode") == "fork"), F.col("fork_of") == F.col("origin_repo"))
             .select(*A, "repo_id", "owner", F.col("owner").alias("login")))
    origin_owner = F.substring_index("origin_repo", "/", 1)
    stem = F.concat(F.expr("substr(origin_repo, instr(origin_repo, '/') + 1)"), F.lit("-"))
    prefixed = (s.filter(F.col("mode") == "prefix")
                .select(*A, origin_owner.alias("org"), stem.alias("stem"))
                .join(r, F.col("org") == F.col("owner"))
                .where(F.col("name").startswith(F.col("stem")))
                .select(*A, "repo_id", "owner",
                        F.expr("substr(name, length(stem) + 1)").alias("login")))
    templated = (infer_logins(repos, specs)
                 .join(r.select("repo_id", "owner"), "repo_id")
                 .select(*SUBMISSION_COLUMNS))
    return forks.unionByName(prefixed).unionByName(templated)


def excluded_logins(team_members: DataFrame, exclusions: DataFrame,
                    staff_teams: tuple[str, ...] = STAFF_TEAMS) -> DataFrame:
    """Per course, the normalised logins of staff teams and listed exclusions."""
    staff = (team_members.filter(F.lower(strip(F.col("team"))).isin(*staff_teams))
             .select("course", "login"))
    listed = exclusions.select("course", "login")
    return (staff.unionByName(listed)
            .select("course", F.lower(strip(F.col("login"))).alias("key"))
            .distinct())


def exclude_non_students(submissions: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop submissions whose owner or login is an excluded login of the course
    (surrounding white space removed, case ignored)."""
    by_owner = submissions.withColumn("key", F.lower(strip(F.col("owner"))))
    kept = by_owner.join(excluded, ["course", "key"], "left_anti").drop("key")
    by_login = kept.withColumn("key", F.lower(strip(F.col("login"))))
    return by_login.join(excluded, ["course", "key"], "left_anti").drop("key")


def rank_by_login(submissions: DataFrame, limit: int | None = None,
                  match: str | None = None, ignore_case: bool = False) -> DataFrame:
    """Position of each submission within its assignment, by login (binary
    text, or ignoring case first with `ignore_case`) then repo_id; keep logins
    containing `match` (case-sensitive) and the first `limit` (0: no limit)."""
    df = submissions
    if match:
        df = df.filter(F.col("login").contains(match))
    df = df.select(*A, "repo_id", "login", (F.lower("login") if ignore_case else F.lit("")).alias("_folded"))
    order = ["_folded", "login", "repo_id"]
    if limit:
        # Spark drops rows past the limit before it gathers an assignment.
        place = F.row_number().over(Window.partitionBy(*A).orderBy(*order))
        ranked = df.withColumn("position", place).filter(F.col("position") <= limit)
    else:
        ranked = number_rows(df, A, order, "position")
    return ranked.select(*A, "repo_id", "login", F.col("position").cast("int"))


def drop_repeated_commits(commits: DataFrame) -> DataFrame:
    """One row per commit of a submission; repeated listings are copies. Other
    repositories' and authors' commits should be gone before, as this moves all rows."""
    return commits.dropDuplicates([*A, "repo_id", "sha"])


def student_commits(commits: DataFrame, submissions: DataFrame, rule: str = "owner",
                    specs: DataFrame | None = None) -> DataFrame:
    """Commits a submission's student wrote.

    `owner`: commits whose author login is the submission login (ignoring
    case) with at most one parent, merges excluded. `not_staff`: commits whose
    author email differs from the assignment's staff email (needs `specs`).
    """
    c = commits.select("repo_id", "sha", "seq", "parents", "author_login",
                       "author_email", "authored_at", "committed_at", "files")
    subs = submissions.select(*A, "repo_id", "login")
    if rule == "owner":
        keep = ((F.lower(F.col("author_login")) == F.lower(F.col("login")))
                & (F.size("parents") <= 1))
    elif rule == "not_staff":
        subs = subs.join(specs.select(*A, "staff_email"), A)
        keep = F.col("author_email") != F.col("staff_email")
    else:
        raise ValueError(f"unknown rule {rule!r}")
    return drop_repeated_commits(
        c.join(subs, "repo_id").where(keep)
        .select(*A, "login", "repo_id", "sha", "seq", "authored_at", "committed_at", "files"))


def submission_lateness(submissions: DataFrame, commits: DataFrame, specs: DataFrame) -> DataFrame:
    """Label each submission `no_commits`, `late` (all commits late), `some_late`
    or `on_time`. Commits by the assignment's staff email do not count; late
    means authored strictly after the deadline."""
    s = submissions.join(specs.select(*A, "deadline", "staff_email"), A)
    c = commits.select("repo_id", "sha", "author_email", "authored_at")
    students = (s.select(*A, "repo_id", "staff_email", "deadline")
                .join(c, "repo_id")
                .where(F.col("author_email") != F.col("staff_email")))
    counted = (drop_repeated_commits(students)
               .groupBy(*A, "repo_id")
               .agg(F.count(F.lit(1)).alias("n_commits"),
                    F.count_if(F.col("authored_at") > F.col("deadline")).alias("n_late")))
    return label_lateness(s.select(*A, "repo_id", "login").join(counted, [*A, "repo_id"], "left"))


def lateness_label(n_commits: F.Column, n_late: F.Column) -> F.Column:
    return (F.when(n_commits == 0, F.lit("no_commits"))
            .when(n_late == n_commits, F.lit("late"))
            .when(n_late > 0, F.lit("some_late"))
            .otherwise(F.lit("on_time")))


def label_lateness(counts: DataFrame) -> DataFrame:
    n = F.coalesce(F.col("n_commits"), F.lit(0))
    late = F.coalesce(F.col("n_late"), F.lit(0))
    return counts.select(*A, "repo_id", "login", n.cast("long").alias("n_commits"),
                         late.cast("long").alias("n_late"), lateness_label(n, late).alias("label"))


def local_time(instant: F.Column, zone: F.Column) -> F.Column:
    """The wall-clock time of an instant in `zone`, as a timestamp without
    zone, whatever the session's time zone."""
    return F.convert_timezone(F.current_timezone(), zone, instant.cast("timestamp_ntz"))


def late_commit_times(submissions: DataFrame, commits: DataFrame, specs: DataFrame) -> DataFrame:
    """Each submission's distinct late authoring instants, shown in the
    assignment's display zone as `HH:mm EEE, MMM d`."""
    s = submissions.join(specs.select(*A, "deadline", "staff_email", "display_tz"), A)
    c = commits.select("repo_id", "author_email", F.col("authored_at").alias("late_at"))
    late = (s.join(c, "repo_id")
            .where((F.col("author_email") != F.col("staff_email"))
                   & (F.col("late_at") > F.col("deadline")))
            .select(*A, "repo_id", "late_at", "login", "display_tz")
            .dropDuplicates([*A, "repo_id", "late_at"]))
    shown = F.date_format(local_time(F.col("late_at"), F.col("display_tz")), "HH:mm EEE, MMM d")
    return late.select(*A, "repo_id", "late_at", "login", shown.alias("shown"))


def roster_names(rosters: DataFrame) -> DataFrame:
    """Login to display name per course, from either roster layout.

    `full_name`: the nickname (or the first word of the full name) and the last
    word; a one-word name stays whole. `split`: the first of the columns
    preferred, english, first that holds any value in the course, and last.
    The latest row wins for a repeated login; rows with a missing part drop.
    """
    def token(col: F.Column, pattern: str) -> F.Column:
        return F.nullif(F.regexp_extract(col, pattern, 1), F.lit(""))

    first_word = token(F.col("full_name"), r"(?U)^\s*(\S+)")
    last_word = token(F.col("full_name"), r"(?U)(\S+)\s*\z")
    n_words = F.size(F.filter(F.split(F.col("full_name"), r"(?U)\s+"), lambda w: w != ""))
    nickname = F.when(F.coalesce(F.col("nickname"), F.lit("")) != "", F.col("nickname"))
    first = F.coalesce(nickname, first_word)
    by_full = F.when(n_words == 1, first).otherwise(F.concat(first, F.lit(" "), last_word))

    has = rosters.groupBy("course").agg(
        F.max(F.col("preferred").isNotNull()).alias("has_preferred"),
        F.max(F.col("english").isNotNull()).alias("has_english"),
        F.max(F.col("first").isNotNull()).alias("has_first"))
    chosen = (F.when(F.col("has_preferred"), F.col("preferred"))
              .when(F.col("has_english"), F.col("english"))
              .when(F.col("has_first"), F.col("first")))
    by_split = F.concat(chosen, F.lit(" "), F.col("last"))
    display = F.when(F.col("layout") == "full_name", by_full).otherwise(by_split)
    named = (rosters.join(has, "course", "left")
             .select("course", strip(F.col("github")).alias("login"), "row_no",
                     display.alias("display_name"))
             .filter(F.col("login").isNotNull() & F.col("display_name").isNotNull()))
    return (named.groupBy("course", "login")
            .agg(F.max_by("display_name", "row_no").alias("display_name")))


def enrolled_logins(rosters: DataFrame, excluded: DataFrame) -> DataFrame:
    """The students of each course's roster: logins trimmed and in lower case, without
    the course's `excluded_logins`."""
    key = F.lower(strip(F.col("github")))
    return (rosters.select("course", key.alias("key")).filter("key <> ''").distinct()
            .join(excluded, ["course", "key"], "left_anti").select("course", F.col("key").alias("login")))


def with_roster_names(df: DataFrame, names: DataFrame) -> DataFrame:
    """Add `roster_name`: the course roster's name for `login`, matched ignoring case.
    Of roster logins that differ in case only, the lowest gives the name."""
    roster = (names.groupBy("course", F.lower("login").alias("_key"))
              .agg(F.min_by("display_name", "login").alias("roster_name")))
    return (df.withColumn("_key", F.lower("login"))
            .join(roster, ["course", "_key"], "left").drop("_key"))


def attach_names(submissions: DataFrame, names: DataFrame, repos: DataFrame) -> DataFrame:
    """Display name per submission: the roster name (login matched ignoring
    case), else the owner's non-empty profile name, else the login."""
    profile = repos.select("repo_id", F.nullif(F.col("owner_name"), F.lit("")).alias("profile_name"))
    return (with_roster_names(submissions, names)
            .join(profile, "repo_id", "left")
            .select(*A, "repo_id", "login",
                    F.coalesce("roster_name", "profile_name", "login").alias("display_name")))


def late_commit_report(lateness: DataFrame, late_times: DataFrame, names: DataFrame) -> DataFrame:
    """One text per assignment: the logins without commits, late and partly late, then
    each late submission's commit times, by display name. Empty when all work is on time."""
    headings = F.create_map(*[F.lit(x) for x in (
        "no_commits", "No commits: ", "late", "Late: ", "some_late", "Some late commits: ")])
    order = F.array_position(F.array(*[F.lit(x) for x in ("no_commits", "late", "some_late")]), F.col("label"))
    nothing = F.lit(None).cast("string")
    overview = (lateness.groupBy(*A, "label")
                .agg(F.expr("listagg(login, ', ') within group (order by login)").alias("logins"))
                .select(*A, order.alias("section"), nothing.alias("name"), nothing.alias("login"),
                        nothing.alias("repo_id"),
                        F.coalesce(F.concat(F.try_element_at(headings, "label"), "logins", F.lit("\n")),
                                   F.lit("")).alias("part")))
    line = F.concat(F.lit("    "), F.col("shown"), F.lit("\n"))
    times = (late_times.withColumn("line", line).groupBy(*A, "repo_id", "login")
             .agg(F.expr("listagg(line, '') within group (order by late_at)").alias("lines")))
    students = (with_roster_names(times, names)
                .select(*A, F.lit(4).cast("long").alias("section"),
                        F.coalesce("roster_name", "login").alias("name"), "login", "repo_id",
                        F.concat(F.lit("  "), "login", F.lit(":\n"), "lines").alias("part")))
    report = F.expr("listagg(part, '') within group (order by section, name, login, repo_id)")
    return overview.unionByName(students).groupBy(*A).agg(report.alias("report"))
