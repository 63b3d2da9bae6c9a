import random
from collections import defaultdict
from itertools import takewhile

import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    table,
)
from tests.support import assert_same_rows, to_rows
from waypost.llm import queries, suffix_array
from waypost.llm.line_dedup import MIN_CHARS, dedup_lines, drop_repeated_lines


def common_prefix_length(left, right):
    return sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(left, right)))


def brute_force(rows, min_lines=1, min_chars=MIN_CHARS):
    """Deduplicate lines by comparing each suffix with every earlier suffix that starts with the same line."""
    seen_suffixes, results = defaultdict(list), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, removed_positions = [] if text is None else text.split("\n"), set()
        for start, line in enumerate(lines):
            length = max(
                (
                    common_prefix_length(lines[start:], suffix)
                    for suffix in seen_suffixes[line]
                ),
                default=0,
            )
            if (
                length >= min_lines
                and sum(
                    len(run_line.strip()) for run_line in lines[start : start + length]
                )
                >= min_chars
            ):
                removed_positions.update(range(start, start + length))
            seen_suffixes[line].append(lines[start:])
        cleaned_text = text and "\n".join(
            line
            for position, line in enumerate(lines)
            if position not in removed_positions
        )
        results[doc_id, text] = doc_id, cleaned_text, len(lines), len(removed_positions)
    return [results[row] for row in rows]


@pytest.fixture
def tiny_blocks(monkeypatch):
    monkeypatch.setattr(suffix_array, "SUFFIXES_PER_BLOCK", 7)
    monkeypatch.setattr(suffix_array, "BLOCKS_PER_MERGE", 12)


def test_suffix_array_is_sorted_with_exact_lcp_lengths(spark):
    rng = random.Random(1)
    sequences = [
        rng.choices([0, 1, 2, None], [30, 4, 1, 1], k=rng.randint(1, 30))
        for _ in range(25)
    ]
    positions = [
        (doc, pos)
        for doc, symbols in enumerate(sequences)
        for pos, symbol in enumerate(symbols)
        if symbol is not None
    ]
    suffixes = sorted(
        (
            list(takewhile(lambda symbol: symbol is not None, sequences[doc][pos:])),
            doc,
            pos,
        )
        for doc, pos in positions
    )
    expected = [
        (
            index,
            doc,
            0,
            pos,
            common_prefix_length(suffix, suffixes[index - 1][0]) if index else 0,
        )
        for index, (suffix, doc, pos) in enumerate(suffixes)
    ]
    rows = [(doc, 0, pos, sequences[doc][pos]) for doc, pos in positions]
    symbols = table(
        spark, "doc BIGINT, variant BIGINT, position INT, symbol BIGINT", rows
    )
    assert sorted(to_rows(suffix_array.build_suffix_array(symbols))) == expected


def test_handles_random_lines_and_edge_cases_across_many_blocks(spark, tiny_blocks):
    rng = random.Random(2)
    lines = ["Home", "About us", "", " é ", "Contact\r"]
    texts = [
        "\n".join(rng.choices(lines, [6, 3, 1, 1, 1], k=rng.randint(1, 16)))
        for _ in range(60)
    ]
    rows = [(n * 37 % 101, text) for n, text in enumerate(texts)]
    rows += [
        *EDGE_CASE_ROWS,
        *[(200, "Home\nAbout us\nHome\nHome\nnew")] * 3,
        (None, rows[0][1]),
    ]
    rows += [
        (300 + n, "the very same\nthree lines\nin a third of all documents")
        for n in range(40)
    ]
    result = dedup_lines(documents(spark, rows), min_lines=3, min_chars=18)
    assert_same_rows(result.drop("removed_runs"), brute_force(rows, 3, 18))


def test_removes_later_duplicates_and_preserves_schema(spark):
    passage = generate_text(0, 60)
    menu = "Home\nProducts\nAbout\nContact"
    rows = [
        (1, f"{menu}\nYes.\n{passage}"),
        (2, f"first\n{passage}\nYes.\nsecond\n{menu}"),
        (3, f"{menu}\nYes.\n{passage}"),
        (4, "again and again\n" * 4 + "end"),
        (5, None),
    ]
    expected = [
        rows[0],
        (2, "first\nYes.\nsecond"),
        (3, ""),
        (4, "again and again\nend"),
        (5, None),
    ]
    df = documents(spark, rows)
    cleaned = drop_repeated_lines(df)
    assert cleaned.dtypes == df.dtypes
    assert_same_rows(cleaned, [(*row, *CONFLICTING_COLUMNS) for row in expected])


def test_empty_table(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    result = queries.deduplicated_lines(spark, sample_dir).collect()
    assert_same_rows(
        [row[:4] for row in result], brute_force(read_sample_rows(sample_dir))
    )
    for row in result:
        removed_positions = {
            position
            for run in row.removed_runs
            for position in range(run.position, run.position + run.length)
        }
        assert len(removed_positions) == row.n_removed_lines
