"""README collation and site manifest jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forklore.operators import readmes as O
from forklore.operators import sites
from forklore.operators.submissions import attach_names, roster_names
from forklore.plans import submissions
from forklore.plans.submissions import named_submissions
from forklore.sources.repo_export import export_commit_history, repo_readmes
from forklore.tables import Tables


def demote_headings(spark: SparkSession, root: str) -> DataFrame:
    r = repo_readmes(Tables(spark, root).repo_pages).filter(F.col("readme").isNotNull())
    return r.select("repo_id", O.demote_headings(F.col("readme")).alias("text"))


def sections(t: Tables) -> DataFrame:
    return O.readme_sections(named_submissions(t), repo_readmes(t.repo_pages))


def readme_sections(spark: SparkSession, root: str) -> DataFrame:
    return sections(Tables(spark, root)).select("course", "assignment", "repo_id",
                                                "display_name", "section")


def collate_readmes_document(spark: SparkSession, root: str) -> DataFrame:
    """One Markdown document per template assignment from its active students,
    excluded owners among them."""
    t = Tables(spark, root)
    everyone = submissions.submissions(t)
    active = O.active_students(everyone, export_commit_history(t.repo_pages), t.assignment_specs)
    named = attach_names(everyone, roster_names(t.rosters), submissions.repos(t))
    return O.collate_readmes(O.readme_sections(named, repo_readmes(t.repo_pages)), active)


def site_capture_manifest(spark: SparkSession, root: str) -> DataFrame:
    return sites.site_manifest(sites.sheet_lines(Tables(spark, root).site_sheets))


def site_sheet_errors(spark: SparkSession, root: str) -> DataFrame:
    return sites.sheet_errors(sites.sheet_lines(Tables(spark, root).site_sheets))




# Reference SQL (DuckDB dialect) for heading demotion; the tests compare the
# job with it.
DEMOTED_READMES_SQL = f"""
WITH spaced AS (
  SELECT repo_id, regexp_replace(readme, '(?m)^(#+)[ \t]*', '\\1 ', 'g') AS t
  FROM ({submissions.REPOS_SQL}) r WHERE readme IS NOT NULL)
SELECT repo_id, CASE WHEN regexp_matches(t, '(?m)^# ') THEN regexp_replace(t, '(?m)^#', '##', 'g')
                     ELSE t END AS text
FROM spaced
"""
