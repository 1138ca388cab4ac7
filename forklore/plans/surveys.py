"""Survey jobs over a folder of tables.

Each job parses the survey exports once: the records are written as a table
below the session's checkpoint folder and every branch (long form, review
kinds, question scopes, names) reads them from there.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from forklore.operators import surveys as O
from forklore.session import stored_table
from forklore.tables import Tables


@dataclass
class SurveyPipeline:
    responses: DataFrame   # one row per record, with its fields
    long_form: DataFrame
    classified: DataFrame
    scopes: DataFrame
    names: DataFrame


def build_pipeline(exports: DataFrame, cut_lineage: bool = True) -> SurveyPipeline:
    responses = O.response_rows(O.survey_rows(exports))
    if cut_lineage:
        responses = stored_table(responses, "survey_records")
    long_form = O.survey_responses(responses)
    classified = O.classify_reviews(responses)
    return SurveyPipeline(responses, long_form, classified,
                          O.question_scopes(long_form, classified), O.short_names(responses))


def pipeline(spark: SparkSession, root: str) -> SurveyPipeline:
    return build_pipeline(Tables(spark, root).survey_exports)


def survey_responses(spark: SparkSession, root: str) -> DataFrame:
    return O.survey_responses(O.response_rows(O.survey_rows(Tables(spark, root).survey_exports)))


def short_names(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root).names


def classify_reviews(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root).classified


def question_scopes(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root).scopes


def reciprocal_reviews(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    return O.reciprocal_reviews(O.peer_answers(p.long_form, p.classified, p.scopes))


def participant_reports(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    return O.participant_reports(p.long_form, p.classified, p.scopes, p.names)


def peer_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    return O.peer_rating_summary(p.long_form, p.classified)


def summarize_peer_survey(spark: SparkSession, root: str) -> DataFrame:
    """One HTML report section per participant of every survey."""
    return O.render_reports(participant_reports(spark, root))
