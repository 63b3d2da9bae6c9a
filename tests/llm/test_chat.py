import hashlib
import random
from collections import defaultdict

from tests.llm.corpus import get_executed_plan, read_sample_rows, table
from tests.support import assert_same_rows
from waypost.llm import queries
from waypost.llm.chat import (
    ChatTemplate,
    deduplicate_conversations,
    render_conversations,
)

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def make_conversation(conv_id, texts, first_turn=0):
    """Build the rows of a synthetic conversation with alternating user and assistant turns."""
    return [
        (conv_id, first_turn + n, ("user", "assistant")[n % 2], text)
        for n, text in enumerate(texts)
    ]


def brute_force(rows):
    distinct_turns = defaultdict(set)
    for conv_id, turn, role, text in rows:
        sort_key = turn is None, turn or 0, "unknown" if role is None else role
        distinct_turns[conv_id].add(
            (*sort_key, hashlib.sha256((text or "").encode()).digest(), text or "")
        )
    chats = {
        chat_id: [(turn[2], turn[4]) for turn in sorted(turns)]
        for chat_id, turns in distinct_turns.items()
        if chat_id is not None
    }
    for conv_id, turns in chats.items():
        duplicate_ids = [
            other_id for other_id, other_turns in chats.items() if other_turns == turns
        ]
        if conv_id == min(duplicate_ids) and not any(
            other_turns[: len(turns)] == turns and other_turns != turns
            for other_turns in chats.values()
        ):
            text = "".join(
                f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
            )
            responses = [
                f"{text}<|im_end|>\n" for role, text in turns if role == "assistant"
            ]
            yield conv_id, len(duplicate_ids), len(turns), text, responses


def merge_rendered_parts(rendered):
    parts = defaultdict(list)
    for row in sorted(rendered.collect(), key=lambda row: row.part):
        parts[row.conv_id, row.n_copies].append(row)
    for key, rows in parts.items():
        assert [row.part for row in rows] == list(range(len(rows)))
        responses = [
            row.text[span.start : span.end]
            for row in rows
            for span in row.trained_spans
        ]
        yield *key, sum(row.n_turns for row in rows), "".join(
            row.text for row in rows
        ), responses


def test_dedup_removes_duplicates_and_prefixes_but_keeps_branches(spark):
    rows = [
        *make_conversation(1, "ab"),
        *make_conversation(2, "abcd", 1),
        *make_conversation(3, "abcd"),
        *make_conversation(4, "abx"),
        *make_conversation(5, "bc"),
        *make_conversation(6, "cdab"),
    ]
    assert_same_rows(
        deduplicate_conversations(table(spark, SCHEMA, rows)),
        [(2, 2), (4, 1), (5, 1), (6, 1)],
    )


def test_renders_edge_cases_and_splits_long_conversations(spark):
    rng = random.Random(0)
    rows = [
        turn
        for n in range(150)
        for turn in make_conversation(
            n, rng.choices("aaab", k=rng.randint(1, 11)), n % 7 - 3
        )
    ]
    rows += (
        make_conversation(200, ["🙂" * 200_000, None, ""]) * 2
        + make_conversation(201, ["🙂" * 200_000, ""])
        + make_conversation(None, "ab")
    )
    rows += [
        (202, None, None, "last"),
        (202, 0, "user", "tie"),
        (202, 0, "user", "tied"),
        (202, 0, "assistant", "é"),
    ]
    rows += [(203, n % 2, "user", f"{n % 90}") for n in range(400)]
    rendered = render_conversations(table(spark, SCHEMA, rows), turns_per_part=4)
    assert_same_rows(merge_rendered_parts(rendered), brute_force(rows))
    assert rendered.where("n_turns > 4").isEmpty()


def test_custom_template(spark):
    template = ChatTemplate(
        before_role="[", before_text="] ", after_text="\n", trained_role="user"
    )
    [row] = render_conversations(
        table(spark, SCHEMA, make_conversation(1, ["hi", "hello"])), template
    ).collect()
    assert (row.text, row.trained_spans) == (
        "[user] hi\n[assistant] hello\n",
        [(7, 10)],
    )


def test_empty_table(spark):
    assert render_conversations(table(spark, SCHEMA, [])).collect() == []


def test_query_matches_brute_force_without_python_udfs(spark, sample_dir):
    rendered = queries.rendered_chats(spark, sample_dir)
    rows = read_sample_rows(
        sample_dir, "conversations", ("conv_id", "turn", "role", "text")
    )
    assert_same_rows(merge_rendered_parts(rendered), brute_force(rows))
    assert not any(
        name in get_executed_plan(rendered) for name in ("Python", "Arrow", "Pandas")
    )
