"""Build a graph from task lists and ``src->dst`` lines. An edge means that ``src`` must run before ``dst``."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waypost.functions.text import is_blank, trim_padding
from waypost.operators.reshape import with_columns_no_pushdown
from waypost.runtime.checkpoints import checkpoint
from waypost.runtime.skew import HotKeys, Lookup, lookup_join

EDGE_SEPARATOR = "->"
EDGE_COLUMNS = ["src", "dst"]
_IDS_PER_SLOT = 256

OnMalformed = Literal["drop", "fail"]


def explode_task_lists(task_lists: DataFrame) -> DataFrame:
    """Split each list on commas and return ``list_id, task_id`` for every trimmed, non-blank token."""
    tokens = task_lists.select(
        "list_id", F.explode(F.split("raw_text", ",")).alias("token")
    )
    return tokens.select("list_id", trim_padding("token").alias("task_id")).filter(
        F.col("task_id") != ""
    )


def count_mentions(task_lists: DataFrame) -> DataFrame:
    """Count each task's total occurrences and the distinct lists that contain it."""
    counts = F.count("*").alias("n_mentions"), F.count_distinct("list_id").alias(
        "n_lists"
    )
    return explode_task_lists(task_lists).groupBy("task_id").agg(*counts)


def get_distinct_task_ids(task_lists: DataFrame) -> DataFrame:
    """Return the distinct ``task_id`` values across all lists."""
    return explode_task_lists(task_lists).select("task_id").distinct()


def parse_relations(lines: DataFrame, on_malformed: OnMalformed = "drop") -> DataFrame:
    """Parse non-blank lines into ``src`` and ``dst``, both null if the line is malformed.

    With ``on_malformed="fail"``, a malformed line raises ``ValueError`` instead.
    """
    if on_malformed not in ("drop", "fail"):
        raise ValueError(f"on_malformed must be 'drop' or 'fail', not {on_malformed!r}")
    endpoint_exprs = {
        endpoint: trim_padding(F.substring_index("raw_line", EDGE_SEPARATOR, index))
        for endpoint, index in zip(EDGE_COLUMNS, (1, -1))
    }
    has_one_separator = F.octet_length("raw_line") - F.octet_length(
        F.replace("raw_line", F.lit(EDGE_SEPARATOR))
    ) == len(EDGE_SEPARATOR)
    is_edge = has_one_separator & (F.col("src") != "") & (F.col("dst") != "")
    split_lines = with_columns_no_pushdown(
        lines.filter(~is_blank("raw_line")), endpoint_exprs
    )
    parsed = split_lines.withColumns(
        {endpoint: F.when(is_edge, F.col(endpoint)) for endpoint in EDGE_COLUMNS}
    )
    if on_malformed == "fail" and (
        malformed_row := parsed.filter(F.col("src").isNull()).first()
    ):
        raise ValueError(
            f"not a relation of the form src{EDGE_SEPARATOR}dst: {malformed_row.raw_line!r}"
        )
    return parsed


def build_edges(
    task_ids: DataFrame, lines: DataFrame, on_malformed: OnMalformed = "drop"
) -> DataFrame:
    """Return the distinct edges between listed tasks, with the number of input lines for each."""
    task_lookup = Lookup(task_ids)
    edges = (
        parse_relations(lines, on_malformed)
        .groupBy(*EDGE_COLUMNS)
        .agg(F.count("*").alias("n_lines"))
    )
    for endpoint in EDGE_COLUMNS:
        edges = task_lookup.renamed(task_id=endpoint).join_to(edges, [endpoint], "semi")
    return edges.select(*EDGE_COLUMNS, "n_lines")


def find_rejected_relations(
    task_ids: DataFrame, lines: DataFrame, on_malformed: OnMalformed = "drop"
) -> DataFrame:
    """Return the non-blank lines that add no edge, each with its rejection ``reason``."""
    parsed = checkpoint(parse_relations(lines, on_malformed))
    edges = parsed.groupBy(*EDGE_COLUMNS).agg(F.min("line_id").alias("first_line_id"))
    task_lookup = Lookup(task_ids.withColumn("is_listed", F.lit(True)))
    for endpoint in EDGE_COLUMNS:
        edges = task_lookup.renamed(
            task_id=endpoint, is_listed=f"{endpoint}_listed"
        ).join_to(edges, [endpoint], "left")
    is_unknown_src = F.col("src_listed").isNull()
    is_unknown_dst = F.col("dst_listed").isNull()
    reason = (
        F.when(F.col("src").isNull(), "malformed")
        .when(is_unknown_src & is_unknown_dst, "unknown_both")
        .when(is_unknown_src, "unknown_src")
        .when(is_unknown_dst, "unknown_dst")
        .when(F.col("line_id") > F.col("first_line_id"), "duplicate")
    )
    classified_lines = lookup_join(parsed, edges, EDGE_COLUMNS, "left").select(
        "line_id", "raw_line", reason.alias("reason")
    )
    return classified_lines.filter(F.col("reason").isNotNull())


class TaskIndex:
    """A checkpointed mapping from each listed task id to a numeric surrogate key, ``node``.

    Graph operators join and group on nodes, which is several times cheaper than on strings, and map back
    to task ids at the end. A node is the id's hash with the last byte replaced by the id's rank among those
    that share the remaining bytes, so it is unique and independent of input order and partitioning.
    """

    def __init__(self, task_lists: DataFrame):
        hash_prefix = F.xxhash64("task_id").bitwiseAND(-_IDS_PER_SLOT)
        collision_rank = (
            F.row_number().over(Window.partitionBy(hash_prefix).orderBy("task_id")) - 1
        )
        node = F.when(
            collision_rank < _IDS_PER_SLOT, hash_prefix + collision_rank
        ).otherwise(F.raise_error("too many task ids share a hash"))
        self._numbers = Lookup(
            get_distinct_task_ids(task_lists).withColumn("node", node)
        )
        self.table = self._numbers.table

    def numbered(self, df: DataFrame, **column_mapping: str) -> DataFrame:
        """Replace task id columns with nodes, e.g. ``start="start_id"``. Rows with unlisted tasks are dropped."""
        return self._translate(
            df, column_mapping, self._numbers.renamed(task_id="_from", node="_to")
        )

    def named(self, df: DataFrame, **column_mapping: str) -> DataFrame:
        """Replace node columns with task ids, e.g. ``task_id="node"``."""
        return self._translate(
            df, column_mapping, self._numbers.renamed(node="_from", task_id="_to")
        )

    def few_numbered(self, df: DataFrame, **column_mapping: str) -> DataFrame:
        """Like ``numbered``, for rows that reference only a subset of tasks. Avoids shuffling the other tasks."""
        return self._translate_few(
            df, column_mapping, self._numbers.renamed(task_id="_from", node="_to")
        )

    def few_named(self, df: DataFrame, **column_mapping: str) -> DataFrame:
        """Like ``named``, for rows that reference only a subset of tasks. Avoids shuffling the other tasks."""
        return self._translate_few(
            df, column_mapping, self._numbers.renamed(node="_from", task_id="_to")
        )

    @classmethod
    def _translate_few(
        cls, df: DataFrame, column_mapping: dict[str, str], lookup: Lookup
    ) -> DataFrame:
        df = df if lookup.is_small else checkpoint(df)
        referenced_keys = df.select(
            F.explode(F.array(*column_mapping.values())).alias("_from")
        )
        return cls._translate(df, column_mapping, lookup.narrowed_to(referenced_keys))

    @staticmethod
    def _translate(
        df: DataFrame, column_mapping: dict[str, str], lookup: Lookup
    ) -> DataFrame:
        # Detect hot keys on the original input, since sampling a join's result would recompute that join.
        input_df = df
        for output_col, input_col in column_mapping.items():
            column_lookup = lookup.renamed(_from=input_col)
            joined = (
                column_lookup.join_to(df, [input_col])
                if column_lookup.is_small
                else HotKeys(input_df, [input_col]).join(df, column_lookup.table)
            )
            df = joined.select(
                *(
                    F.col("_to").alias(output_col) if name == input_col else name
                    for name in df.columns
                )
            )
        return df

    def edges_in(
        self, lines: DataFrame, on_malformed: OnMalformed = "drop"
    ) -> DataFrame:
        """Parse relation lines into distinct ``src, dst`` node pairs."""
        relations = parse_relations(lines, on_malformed).select(*EDGE_COLUMNS)
        if self._numbers.is_small:
            return self.numbered(relations, src="src", dst="dst").distinct()
        dst_nodes = self._numbers.renamed(task_id="dst", node="_to").table
        edges = HotKeys(relations, ["dst"]).join(
            self.numbered(relations, src="src"), dst_nodes
        )
        # Deduplicate while the rows still contain the join key to avoid another shuffle.
        return edges.distinct().select("src", F.col("_to").alias("dst"))


@dataclass(frozen=True)
class TaskGraph:
    """The listed ``tasks`` and the checkpointed, distinct ``edges`` (``src, dst``) between their nodes."""

    tasks: TaskIndex
    edges: Lookup

    @classmethod
    def load(
        cls, task_lists: DataFrame, lines: DataFrame, on_malformed: OnMalformed = "drop"
    ) -> "TaskGraph":
        tasks = TaskIndex(task_lists)
        return cls(tasks, Lookup(tasks.edges_in(lines, on_malformed)))

    def prerequisite_counts(self) -> DataFrame:
        """Return ``dst, n_prerequisites`` for each node with at least one prerequisite."""
        return self.edges.table.groupBy("dst").agg(
            F.count("*").alias("n_prerequisites")
        )


def summarise_neighbours(task_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each task's direct prerequisites as a sorted, comma-separated string, with its in- and out-degree."""
    endpoints = edges.select(
        "src", F.posexplode(F.array(*EDGE_COLUMNS)).alias("end", "task_id")
    )
    is_dst = F.col("end") == EDGE_COLUMNS.index("dst")
    return (
        endpoints.unionByName(task_ids, allowMissingColumns=True)
        .groupBy("task_id")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.when(is_dst, F.col("src")))), ","
            ).alias("prerequisites"),
            F.count_if(is_dst).alias("n_prerequisites"),
            F.count_if(~is_dst).alias("n_dependents"),
        )
    )
