import pytest
from hypothesis import HealthCheck, given, settings

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    ids_of,
    read_sample_rows,
    get_tokenizer_path,
)
from tests.llm.test_words import TEXTS, make_chunks
from tests.support import assert_same_rows
from waypost.llm import token_counts
from waypost.llm.__main__ import main
from waypost.llm.byte_pairs import count_merges
from waypost.llm.subwords import Vocabulary
from waypost.llm.token_counts import TokenCounter, count_tokens


@pytest.fixture(scope="module")
def counter(spark):
    return TokenCounter(Vocabulary(spark))


def expected(rows):
    return [
        (doc_id, len((text or "").encode()), len(ids_of(text))) for doc_id, text in rows
    ]


def test_bpe_merges_lowest_rank_first_then_leftmost():
    assert count_merges("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    assert count_merges("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges("", {}) == count_merges("a", {}) == 0


@given(texts=TEXTS)
@settings(deadline=None, suppress_health_check=[HealthCheck.too_slow], max_examples=400)
def test_counts_match_reference_tokenizer(counter, texts):
    counts = [
        count for chunk in make_chunks(texts) for count in counter(chunk).to_pylist()
    ]
    assert counts == [len(ids_of(text)) for text in texts]


def test_cache_eviction_does_not_change_counts(counter, monkeypatch):
    monkeypatch.setattr(token_counts, "_REMEMBERED_WORDS", 0)
    [chunk] = make_chunks(["one two two three"])
    assert counter(chunk).to_pylist() == counter(chunk).to_pylist() == [4]


def test_counts_edge_case_rows_without_shuffle(spark):
    counts_df = count_tokens(documents(spark, EDGE_CASE_ROWS))
    assert_same_rows(counts_df, expected(EDGE_CASE_ROWS))
    assert "Exchange" not in get_executed_plan(counts_df)


def test_empty_table(spark):
    assert count_tokens(documents(spark, [])).collect() == []


def test_rejects_non_byte_level_tokenizers(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), get_tokenizer_path("word_bpe_49k.json"))


def test_cli_query_matches_reference_on_sample_data(spark, sample_dir, tmp_path):
    main(
        [
            "document_token_counts",
            "--data-dir",
            sample_dir,
            "--output",
            str(tmp_path / "counts"),
        ]
    )
    expected_rows = [
        (*row, row[-1] > 512) for row in expected(read_sample_rows(sample_dir))
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "counts")), expected_rows)
