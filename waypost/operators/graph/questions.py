"""Validate questions and join results back to them. A question is a graph query with a start and a goal.

Work is deduplicated across questions: ancestors are searched once per distinct task, and results are
computed once per distinct *pair* of start and goal.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions.text import trim_padding
from waypost.operators.graph.loading import TaskGraph
from waypost.runtime.checkpoints import checkpoint
from waypost.runtime.skew import Lookup, lookup_join

PAIR_KEY = ["start", "goal"]


def filter_valid_questions(graph: TaskGraph, questions: DataFrame) -> DataFrame:
    """Checkpoint and return ``question_id`` with ``start`` and ``goal`` nodes where both trimmed ids are listed tasks."""
    trimmed_questions = questions.select(
        "question_id",
        *(trim_padding(f"{endpoint}_id").alias(endpoint) for endpoint in PAIR_KEY),
    )
    return checkpoint(
        graph.tasks.few_numbered(trimmed_questions, start="start", goal="goal")
    )


def count_questions_per_pair(valid_questions: DataFrame) -> DataFrame:
    """Count the questions for each pair of start and goal."""
    return valid_questions.groupBy(*PAIR_KEY).agg(F.count("*").alias("n_questions"))


def join_pair_results(valid_questions: DataFrame, pair_results: DataFrame) -> DataFrame:
    """Join each pair's result rows to every question with that start and goal."""
    return (
        Lookup(pair_results)
        .fan_out(valid_questions, PAIR_KEY)
        .drop(*PAIR_KEY, "n_questions")
    )


def with_status(
    questions: DataFrame, valid_questions: DataFrame, pair_results: DataFrame
) -> DataFrame:
    """Left join every question to its pair's single result row and add a ``status`` based on validity and ``hops``."""
    answers = questions.select("question_id").join(
        lookup_join(valid_questions, pair_results, PAIR_KEY, "left"),
        "question_id",
        "left",
    )
    status = (
        F.when(F.col("goal").isNull(), "invalid")
        .when(F.col("hops").isNull(), "unreachable")
        .otherwise("ok")
    )
    return answers.select(
        "question_id", status.alias("status"), *pair_results.drop(*PAIR_KEY).columns
    )
