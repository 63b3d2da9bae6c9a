"""Rendering chat logs for training, without the snapshots that a longer log already contains.

A service that logs the whole history at every request stores each conversation many times, each time one
exchange longer. A rolling hash over the turns names every prefix of every conversation, and an anti-join keeps
the conversations whose own hash is no proper prefix. Everything here runs on built-in functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypost.operators.windows import with_rank
from waypost.runtime.checkpoints import checkpoint
from waypost.runtime.skew import lookup_join

TURNS_PER_PART = 1024
_PART_KEY = ["conv_id", "part"]
_TURN_SORT_COLUMNS = ["turn", "role", "digest"]
_HASH_COLUMNS = ["lane_0", "lane_1", "lane_2"]
_MAX_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``before_role``, the role, ``before_text``, the text and ``after_text``. The default is ChatML."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def _head(self, turn: Column) -> Column:
        return F.concat(F.lit(self.before_role), turn["role"], F.lit(self.before_text))

    def _body(self, turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(self.after_text))

    def text(self, turns: Column) -> Column:
        """An array of ``role, text`` as one text."""
        return F.array_join(
            F.transform(
                turns, lambda turn: F.concat(self._head(turn), self._body(turn))
            ),
            "",
        )

    def trained_spans(self, turns: Column) -> Column:
        """Where ``text`` has what the trained role says and what closes it, in code points, the end excluded."""

        def add_turn(so_far: Column, turn: Column) -> Column:
            start = so_far["end"] + F.length(self._head(turn))
            end = start + F.length(self._body(turn))
            extended = F.array_append(
                so_far["spans"], F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(turn["role"] == self.trained_role, extended).otherwise(
                so_far["spans"]
            )
            return F.struct(end.alias("end"), spans.alias("spans"))

        none = F.array().cast("ARRAY<STRUCT<start: INT, end: INT>>")
        return F.aggregate(
            turns, F.struct(F.lit(0).alias("end"), none.alias("spans")), add_turn
        )["spans"]


def _prepare_turns(conversations: DataFrame) -> DataFrame:
    turns = conversations.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return turns.withColumn("digest", F.unhex(F.sha2("text", 256)))


def _hash_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Each distinct turn's ``part``, and 180 bits of SHA-256 of its position, role and text. A prefix is their sum."""
    placed = with_rank(
        checkpoint(turns.drop("text").distinct()),
        ["conv_id"],
        _TURN_SORT_COLUMNS,
        "position",
    )
    hashed = placed.withColumn(
        "term", F.sha2(F.concat_ws(":", "position", F.hex("digest"), "role"), 256)
    )
    lanes = (
        F.conv(F.substring("term", start, 15), 16, 10).cast("decimal(19,0)")
        for start in (1, 16, 31)
    )
    part = F.floor((F.col("position") - 1) / turns_per_part).alias("part")
    return checkpoint(
        hashed.select(
            "conv_id",
            part,
            *_TURN_SORT_COLUMNS,
            *(lane.alias(name) for lane, name in zip(lanes, _HASH_COLUMNS)),
        )
    )


def _compute_prefix_hashes(terms: DataFrame) -> DataFrame:
    """The rolling hash before each turn. It runs within one part, and on from the totals of the earlier parts."""
    before = Window.unboundedPreceding, -1
    earlier_parts = Window.partitionBy("conv_id").orderBy("part").rowsBetween(*before)
    earlier_turns = (
        Window.partitionBy(*_PART_KEY).orderBy(*_TURN_SORT_COLUMNS).rowsBetween(*before)
    )
    totals = terms.groupBy(*_PART_KEY).agg(
        *(F.sum(name).alias(name) for name in _HASH_COLUMNS)
    )
    carried = totals.select(
        *_PART_KEY,
        *(
            F.sum(name).over(earlier_parts).alias(f"carried_{name}")
            for name in _HASH_COLUMNS
        ),
    )
    rolled = (
        F.zeroifnull(F.sum(name).over(earlier_turns)) + F.zeroifnull(f"carried_{name}")
        for name in _HASH_COLUMNS
    )
    return (
        terms.join(carried.filter(F.col("part") > 0), _PART_KEY, "left")
        .select(*rolled)
        .toDF(*_HASH_COLUMNS)
        .distinct()
    )


def _select_maximal(terms: DataFrame) -> DataFrame:
    wholes = terms.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in _HASH_COLUMNS)
    )
    distinct = wholes.groupBy(*_HASH_COLUMNS).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    return distinct.join(
        _compute_prefix_hashes(terms), _HASH_COLUMNS, "left_anti"
    ).drop(*_HASH_COLUMNS)


def deduplicate_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id, n_copies`` of the conversations that ``render_conversations`` keeps."""
    return _select_maximal(_hash_turns(_prepare_turns(conversations), TURNS_PER_PART))


def render_conversations(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the conversations among rows of ``conv_id, turn, role, text`` that no longer one begins with.

    Returns ``conv_id, part, n_copies, n_turns, text, trained_spans``. Conversations are compared by the roles
    and texts of their turns in order, whatever the turn numbers; of ``n_copies`` equal ones the smallest id
    stays. A conversation is one row, with ``part`` 0, unless it has over ``turns_per_part`` turns. It then
    comes whole in consecutive parts, so that no task has to hold all of it. Texts are never cut.

    A null role is ``unknown``, a null text is empty, and a null turn number comes last. Repeated rows count
    once. Different rows with one turn number all stay, ordered by role and then by the text's SHA-256. Rows
    without a ``conv_id`` belong to no conversation and are left out. Other columns are ignored, and an empty
    table gives no rows.
    """
    turns = _prepare_turns(conversations)
    terms = _hash_turns(turns, turns_per_part)
    turn_key = ["conv_id", *_TURN_SORT_COLUMNS]
    turns = lookup_join(
        turns,
        terms.filter(F.col("part") > 0).select(*turn_key, "part"),
        turn_key,
        "left",
    )
    in_order = F.sort_array(F.collect_set(F.struct(*_TURN_SORT_COLUMNS, "text")))
    parts = turns.fillna(0, ["part"]).groupBy(*_PART_KEY).agg(in_order.alias("turns"))
    # Joining on both columns reuses the one shuffle of the texts.
    kept = parts.join(
        terms.select(*_PART_KEY).distinct().join(_select_maximal(terms), "conv_id"),
        _PART_KEY,
    )
    return kept.select(
        *_PART_KEY,
        "n_copies",
        F.size("turns").alias("n_turns"),
        template.text(F.col("turns")).alias("text"),
        template.trained_spans(F.col("turns")).alias("trained_spans"),
    )
