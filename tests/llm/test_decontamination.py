import random
import re

import numpy as np
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    assert_query_matches_sql,
    documents,
    generate_text,
    table,
)
from tests.support import assert_same_rows
from waypost.llm import queries, queries_sql
from waypost.llm.decontamination import drop_contaminated, find_contamination, winnow
from waypost.runtime import skew


def benchmark(spark, items):
    return table(spark, "item_id BIGINT, text STRING", items)


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(rows, items, window):
    ngram_index = {}
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index.setdefault(words[start : start + window], set()).add(item_id)
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows):
        matched_positions, matched_item_ids = set(), set()
        for width in set(map(len, ngram_index)):
            for start in (
                start
                for start in range(len(words) - width + 1)
                if words[start : start + width] in ngram_index
            ):
                matched_positions.update(range(start, start + width))
                matched_item_ids |= ngram_index[words[start : start + width]]
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_positions
        ), sorted(matched_item_ids - {None})


def expand_spans(result):
    for row in result.collect():
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.spans, row.spans[1:])
        )
        yield *row[:3], [
            position for span in row.spans for position in range(*span)
        ], row.item_ids


def test_winnowing_selects_under_a_third_of_hashes_and_covers_every_window():
    hashes = np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64)
    positions, _ = winnow(hashes, np.ones(len(hashes) - 9, bool), 10)
    assert len(positions) < len(hashes) / 3 and np.diff(positions).max() <= 6


@pytest.mark.parametrize(
    "window, broadcast_bytes", [(10, skew.BROADCAST_BYTES), (5, -1)]
)
def test_finds_all_shared_ngrams_including_edge_cases(
    spark, monkeypatch, window, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(window)

    def random_text(n_words):
        return "".join(
            rng.choice(["a", "A", "b", "é"]) + rng.choice([" ", "_", ".\n"])
            for _ in range(n_words)
        )

    passage = EDGE_CASE_ROWS[5][1].split()[-12:]
    items = [(n, random_text(rng.randint(6, 30))) for n in range(40)] + [
        (41, "b " * 30),
        (42, "ONE"),
        (42, "é é é"),
    ]
    items += [
        (43, " ".join(passage)),
        (43, " ".join(passage)),
        (None, EDGE_CASE_ROWS[7][1]),
        (44, None),
        (45, "?!"),
    ]
    rows = (
        [(n, random_text(rng.randint(0, 150))) for n in range(120)]
        + EDGE_CASE_ROWS
        + [(200, "B-" * 500)]
    )
    rows += [
        (201, " ".join(passage[: window - 1])),
        (202, " ".join(passage[window - 1 :])),
    ]
    result = find_contamination(documents(spark, rows), benchmark(spark, items), window)
    assert_same_rows(expand_spans(result), brute_force(rows, items, window))


def test_only_contaminated_rows_are_dropped(spark):
    leaked_text = generate_text(1, 10)
    clean_rows = [
        (1, generate_text(2, 50)),
        (2, None),
        (None, leaked_text.rpartition(" ")[0]),
        (3, ""),
        (3, ""),
    ]
    rows = [*clean_rows, (1, f"Before. {leaked_text}, after"), (None, leaked_text)]
    result = drop_contaminated(
        documents(spark, rows), benchmark(spark, [(1, f"Question: {leaked_text}?")])
    )
    assert_same_rows(result, [(*row, *CONFLICTING_COLUMNS) for row in clean_rows])


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, "a b")])
        ).collect()
        == []
    )
    assert find_contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    ).collect() == [(1, 2, 0, [], [])]


def test_query_matches_reference_sql(spark, sample_dir):
    assert_query_matches_sql(
        queries.benchmark_overlap(spark, sample_dir),
        sample_dir,
        queries_sql.BENCHMARK_OVERLAP,
    )
