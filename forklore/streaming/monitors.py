"""Incremental versions of the lateness and modification-time reports.

Commit listings and notebooks arrive as a stream, in any order and any split into
batches, and may repeat. The commit monitors

* join the stream with the static submissions (a stream-static join) and keep
  the commits that count, so that state holds no others;
* drop repeated commits with a streaming `dropDuplicates`, whose state lives in
  the query's checkpoint, so a commit is counted once even if it arrives again
  after a restart;
* keep running counts in a streaming aggregation.

The current report is that aggregation's own state, read back from the checkpoint. It
holds one row per submission, file or notebook, however many batches there were, and
Spark cleans up its older versions. Answer statuses are worked out per batch, so their
monitor appends what it finds to a changes table through `foreachBatch`, tagged with the
batch id, and the report is the latest change per notebook.

A stream of files reads each file once, so it would miss what is added to a file it
knows. `current_state` therefore starts new state whenever a known file has changed or
gone. Checkpoints and the changes table live below the session's `spark.checkpoint.dir`,
which must name storage shared by the cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forklore.operators.submissions import drop_repeated_commits, label_lateness
from forklore.session import checkpoint_dir
from forklore.sources.notebooks import notebook_files, unreadable_reason

A = ["course", "assignment"]


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table read as a stream. A table stored as a single file is
    streamed from its folder, filtered to that file name."""
    static = spark.read.parquet(path)
    reader = spark.readStream.schema(static.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    name = path.rstrip("/").rsplit("/", 1)[-1]
    files = static.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        folder = path.rstrip("/").rsplit("/", 1)[0]
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _stored_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet rows at `path`, none when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def current_state(spark: SparkSession, path: str, state_dir: str) -> str:
    """The folder below `state_dir` for state about the table at `path`: the last one
    while the table only gained files, a new one once a file has changed or gone.
    Files must not be rewritten while a monitor runs."""
    seen_path = f"{state_dir}/inputs"
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
             .select("path", "modificationTime", "length"))
    seen = _stored_rows(spark, seen_path, "path string, modificationTime timestamp, length long, state int")
    state = seen.agg(F.max("state")).first()[0] or 0
    seen = seen.where(F.col("state") == state).drop("state")
    if not seen.join(files, files.columns, "left_anti").isEmpty():
        state, seen = state + 1, seen.limit(0)
    (files.join(seen, files.columns, "left_anti").withColumn("state", F.lit(state))
     .write.mode("append").parquet(seen_path))
    return f"{state_dir}/{state}"


def _run(updates: DataFrame, state_dir: str, name: str,
         per_batch: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> str:
    """Process all available input of a stream, appending what `per_batch` makes of each
    batch's new or updated rows to `<state_dir>/<name>/changes`."""
    changes = f"{state_dir}/{name}/changes"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        per_batch(batch).withColumn("batch_id", F.lit(batch_id).cast("long")) \
            .write.mode("append").parquet(changes)

    query = (updates.writeStream.outputMode("update")
             .option("checkpointLocation", f"{state_dir}/{name}/checkpoint")
             .foreachBatch(write_batch)
             .trigger(availableNow=True)
             .queryName(name)
             .start())
    query.awaitTermination()
    return changes


def _run_totals(updates: DataFrame, state_dir: str, name: str, values: str) -> DataFrame:
    """Process all available input of a streaming aggregation and return its current groups: their
    keys, and the aggregates with the names and types of `values`, in the same order."""
    spark, checkpoint = updates.sparkSession, f"{state_dir}/{name}/checkpoint"
    query = (updates.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).queryName(name).start())
    query.awaitTermination()
    operator = (spark.read.format("state-metadata").load(checkpoint)
                .where("operatorName = 'stateStoreSave'").select("operatorId").first()[0])
    state = spark.read.format("statestore").option("operatorId", operator).load(checkpoint)
    return state.select("key.*", F.col("value").cast(f"struct<{values}>").alias("v")).select("*", "v.*").drop("v")


def lateness_counts(commits: DataFrame, submissions: DataFrame, specs: DataFrame) -> DataFrame:
    """Streaming commit and late-commit counts per submission."""
    subs = (submissions.join(specs.select(*A, "deadline", "staff_email"), A)
            .select(*A, "repo_id", "deadline", "staff_email"))
    students = (commits.select("repo_id", "sha", "author_email", "authored_at")
                .join(subs, "repo_id")
                .where(F.col("author_email") != F.col("staff_email"))
                .select(*A, "repo_id", "sha", "authored_at", "deadline"))
    return (drop_repeated_commits(students)
            .groupBy(*A, "repo_id")
            .agg(F.count(F.lit(1)).alias("n_commits"),
                 F.count_if(F.col("authored_at") > F.col("deadline")).alias("n_late")))


def lateness_monitor(commits: DataFrame, submissions: DataFrame, specs: DataFrame,
                     state_dir: str) -> DataFrame:
    """Process the available commit stream and return every submission's
    current lateness label; submissions never seen are `no_commits`."""
    counts = _run_totals(lateness_counts(commits, submissions, specs), state_dir, "lateness_monitor",
                         "n_commits: long, n_late: long")
    return label_lateness(submissions.select(*A, "repo_id", "login")
                          .join(counts, [*A, "repo_id"], "left"))


def mod_time_counts(commits: DataFrame, submissions: DataFrame) -> DataFrame:
    """Streaming last commit time and commit count per student and path."""
    own = (commits.select("repo_id", "sha", "parents", "author_login", "committed_at", "files")
           .where(F.size("parents") <= 1)
           .join(submissions.select(*A, "repo_id", "login"), "repo_id")
           .where(F.lower(F.col("author_login")) == F.lower(F.col("login")))
           .select(*A, "login", "repo_id", "sha", "committed_at", "files"))
    return (drop_repeated_commits(own)
            .select(*A, "login", "committed_at", F.explode(F.array_distinct("files")).alias("path"))
            .groupBy(*A, "login", "path")
            .agg(F.max("committed_at").alias("modified_at"), F.count(F.lit(1)).alias("n_commits")))


def mod_times_monitor(commits: DataFrame, submissions: DataFrame, state_dir: str) -> DataFrame:
    """Process the available commit stream and return the current last
    modification time of every student's files."""
    return _run_totals(mod_time_counts(commits, submissions), state_dir, "mod_times",
                       "modified_at: timestamp, n_commits: long")


def notebook_rejects_monitor(copies: DataFrame, state_dir: str) -> DataFrame:
    """Process the available stream of notebook copies and return the notebooks whose current copy,
    the latest by collected_at and then copy_id, cannot be read. A copy that arrives late or
    twice changes nothing."""
    notebook = [*A, "login", "notebook"]
    read = notebook_files(copies).select(*notebook, "collected_at", "copy_id", unreadable_reason().alias("reason"))
    latest = read.groupBy(*notebook).agg(F.max(F.struct("collected_at", "copy_id", "reason")).alias("latest"))
    current = _run_totals(latest, state_dir, "notebook_rejects",
                          "latest: struct<collected_at: timestamp, copy_id: long, reason: string>")
    return current.where("latest.reason is not null").select(*notebook, "latest.copy_id", "latest.collected_at", "latest.reason")


def answer_status_monitor(files: DataFrame, judge: Callable[[DataFrame], DataFrame], state_dir: str) -> DataFrame:
    """Process the available stream of collected files and return the current answer statuses.

    `judge` takes a batch of notebook files, one row per file, and returns their statuses
    (notebook key, prompt_idx, login, status). What it finds is kept as one row per notebook,
    so the latest collected version (by modified_at) replaces all statuses of an earlier one,
    also when it can no longer be read and has none.
    """
    notebook = [*A, "notebook", "login"]

    def judged(batch: DataFrame) -> DataFrame:
        latest = (batch.groupBy(*A, "login", "path")
                  .agg(F.max(F.struct("modified_at", "content")).alias("f"))
                  .select(*A, "login", "path", "f.*"))
        found = judge(latest).groupBy(*notebook).agg(
            F.collect_list(F.struct("prompt_idx", "status")).alias("statuses"))
        return (latest.select(*A, F.col("path").alias("notebook"), "login", "modified_at")
                .join(found, notebook, "left"))

    notebooks = files.select(*A, "login", "path", "modified_at", "content").where(F.col("path").endswith(".ipynb"))
    changes = _run(notebooks, state_dir, "answer_status", judged)
    rows = _stored_rows(files.sparkSession, changes,
                        "course string, assignment string, notebook string, login string, modified_at timestamp, "
                        "statuses array<struct<prompt_idx:int,status:string>>, batch_id long")
    # In a struct, as an aggregate skips a notebook's null statuses when they stand alone.
    latest = F.max_by(F.struct("statuses"), F.struct("modified_at", "batch_id")).alias("v")
    return (rows.groupBy(*notebook).agg(latest)
            .select(*notebook, F.inline("v.statuses"))
            .select(*A, "notebook", "prompt_idx", "login", "status"))


def default_state_dir(spark: SparkSession, root: str, name: str) -> str:
    """State folder for a monitor over the tables under `root`: below the
    session's checkpoint folder, one per input folder."""
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{tag}"
