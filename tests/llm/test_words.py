import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import ids_of, library_tokenizer, get_tokenizer_path
from waypost.llm.bloom import BloomFilter
from waypost.llm.subwords import Encoder, Vocabulary
from waypost.llm.words import (
    NOT_ALPHANUMERIC,
    WHITESPACE,
    Words,
    hash_phrase,
    iter_chunks,
    hash_ngrams,
)

FRAGMENTS = [*"aZ9.,'s  \n\n\t\r\x1c\x85  é×ß́ж漢🙂<|>", "'ll", " the", "<|endoftext|>"]
TEXTS = st.lists(
    st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
    min_size=1,
    max_size=6,
)


@pytest.fixture(scope="module")
def encode(spark):
    return Encoder(Vocabulary(spark), "<u2")


def make_chunks(texts):
    return iter_chunks(
        [pa.array(["left out by the slice", *texts], pa.string())[1:]], chunk_bytes=3000
    )


@pytest.mark.parametrize(
    "separators, word",
    [
        (WHITESPACE, rb"[^\x20\x09-\x0D]+"),
        (NOT_ALPHANUMERIC, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
)
@given(texts=TEXTS)
@settings(deadline=None, suppress_health_check=[HealthCheck.too_slow])
def test_word_splitting_matches_reference_regex(separators, word, texts):
    actual = []
    for chunk in make_chunks(texts):
        words = Words.split(chunk, separators)
        actual += (
            words.distinct.take(codes).to_pylist()
            for codes in np.split(words.codes, words.offsets[1:-1])
        )
    assert actual == [re.findall(word, (text or "").encode().lower()) for text in texts]


def test_phrase_hash_matches_ngram_hash():
    [chunk] = make_chunks(["So, CALL me on"])
    assert hash_ngrams(Words.split(chunk, NOT_ALPHANUMERIC).hashes(), 2)[
        1
    ] == hash_phrase([b"call", b"me"])


@given(texts=TEXTS)
@settings(deadline=None, suppress_health_check=[HealthCheck.too_slow], max_examples=400)
def test_token_ids_match_reference_tokenizer(encode, texts):
    encoded = [ids for chunk in make_chunks(texts) for ids in encode(chunk).to_pylist()]
    assert [np.frombuffer(ids, "<u2").tolist() for ids in encoded] == list(
        map(ids_of, texts)
    )


def test_characters_at_split_boundaries_match_reference_tokenizer(encode, monkeypatch):
    monkeypatch.setattr("waypost.llm.subwords._REMEMBERED_BYTES", 0)
    text = "".join(
        f" a{char}1{char}.{char} \n{char}\t{char}s" for char in map(chr, range(0x900))
    )
    [ids] = encode(pa.array([text.encode()], pa.large_binary())).to_pylist()
    assert np.frombuffer(ids, "<u2").tolist() == ids_of(text)


@pytest.mark.parametrize("character", " \na")
def test_run_of_over_a_million_characters_matches_reference_tokenizer(
    encode, character
):
    text = f"before {character * 1_100_000} after"
    [ids] = encode(next(make_chunks([text]))).to_pylist()
    assert np.array_equal(np.frombuffer(ids, "<u2"), ids_of(text))


def test_non_byte_level_tokenizers_encode_unsplit_text(spark):
    tokenizer_name = "word_bpe_49k.json"
    text = "A  Lower-case tokenizer, with word ends."
    [ids] = Encoder(Vocabulary(spark, get_tokenizer_path(tokenizer_name)), "<u4")(
        next(make_chunks([text]))
    ).to_pylist()
    assert (
        np.frombuffer(ids, "<u4").tolist()
        == library_tokenizer(tokenizer_name).encode(text, add_special_tokens=False).ids
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    members, non_members = np.random.default_rng(0).integers(
        -(2**63), 2**63, (2, 50_000)
    )
    bloom_filter = BloomFilter(
        spark.createDataFrame(pa.table({"hash": members})), "hash"
    )
    assert len(bloom_filter.positions_in(members)) == len(members)
    assert len(bloom_filter.positions_in(non_members)) < 10
