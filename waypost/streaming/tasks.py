"""Streaming jobs over task graph questions and relations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.operators.graph.loading import EDGE_COLUMNS, TaskGraph, TaskIndex
from waypost.operators.graph.requirements import answer_questions
from waypost.operators.graph.traversal import reach, reverse_edges
from waypost.runtime.checkpoints import checkpoint
from waypost.runtime.skew import Lookup
from waypost.sources.store import Append, Change, TableStore, Upsert
from waypost.streaming.runner import StreamJob

_COUNT_COLUMNS = ("n_ancestors", "n_descendants")


def answers(questions: DataFrame, graph: TaskGraph) -> StreamJob:
    """Append one row per question to ``answers``."""
    return StreamJob(
        questions,
        lambda batch, store: {
            "answers": Append(answer_questions(graph, checkpoint(batch, store.spark)))
        },
    )


def task_impact(relation_lines: DataFrame, tasks: TaskIndex) -> StreamJob:
    """Upsert each task's ancestor and descendant counts into ``impact``.

    The store also holds the accumulated ``edges`` by node id, but no transitive closure. Only tasks downstream
    of a new edge can gain ancestors, so only their ancestors are traversed, with and without the new edges.
    """

    def process_batch(batch: DataFrame, store: TableStore) -> dict[str, Change]:
        batch_edges = tasks.edges_in(batch)
        old_edges = store.read("edges", like=batch_edges)
        new_edges = checkpoint(
            batch_edges.join(old_edges, EDGE_COLUMNS, "anti"), store.spark
        )
        counts = _apply_count_deltas(
            store, tasks, _compute_count_deltas(old_edges, new_edges)
        )
        return {"edges": Append(new_edges), "impact": Upsert(counts, ["task_id"])}

    return StreamJob(relation_lines, process_batch)


def _compute_count_deltas(old_edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Return the increase in ancestor and descendant counts for each node that the new edges affect."""
    flagged_edges = new_edges.withColumn("is_old", F.lit(False)).unionByName(
        old_edges.withColumn("is_old", F.lit(True))
    )
    edges = Lookup(flagged_edges, is_stored=True)
    affected = reach(
        new_edges.select(F.col("dst").alias("node")).distinct(),
        edges,
        allowed=F.col("is_old"),
    )
    seeds = affected.select(
        "node", F.col("node").alias("heir"), F.explode(F.lit([1, -1])).alias("sign")
    )
    ancestor_pairs = reach(
        seeds, reverse_edges(edges), allowed=F.col("is_old") | (F.col("sign") == 1)
    ).filter(F.col("hops") > 0)
    endpoints = ancestor_pairs.select(
        "sign", F.posexplode(F.array("heir", "node")).alias("end", "node")
    )
    deltas = (
        F.sum(F.when(F.col("end") == i, F.col("sign")).otherwise(0)).alias(name)
        for i, name in enumerate(_COUNT_COLUMNS)
    )
    return (
        endpoints.groupBy("node").agg(*deltas).filter(F.greatest(*_COUNT_COLUMNS) > 0)
    )


def _apply_count_deltas(
    store: TableStore, tasks: TaskIndex, deltas: DataFrame
) -> DataFrame:
    """Return updated counts for the tasks in ``deltas``, or for all tasks in the first batch."""
    if not store.has_table("impact"):
        return tasks.table.join(deltas, "node", "left").drop("node").fillna(0)
    stored_counts = store.read("impact").select(
        "task_id", F.struct(*_COUNT_COLUMNS).alias("before")
    )
    joined = tasks.named(checkpoint(deltas), task_id="node").join(
        stored_counts, "task_id"
    )
    return joined.select(
        "task_id",
        *((F.col(name) + F.col("before")[name]).alias(name) for name in _COUNT_COLUMNS)
    )
