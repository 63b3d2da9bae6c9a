"""All addresses, numbers and names in these tests are synthetic."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    table,
)
from tests.support import assert_same_rows
from waypost.llm import queries
from waypost.llm.identifiers import PII_KINDS, find_candidate_spans, find_rule_spans
from waypost.llm.pii import BootstrapConfig, find_pii, mask_pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_@@..  --+()1007é🙂",
    "255",
    "256",
    "0001",
    "1.2.3",
    "@b.c",
    "4111 1111 1111 1111",
    "+1 555 010 0199",
]


def reference_spans(text):
    def is_valid(kind, value):
        digits = [int(char) for char in reversed(value) if char in "0123456789"]
        if kind == "card":
            doubled = [2 * digit - 9 * (digit > 4) for digit in digits[1::2]]
            return 14 <= len(digits) <= 19 and sum(digits[::2] + doubled) % 10 == 0
        return (
            max(map(int, value.split("."))) <= 255
            if kind == "ip"
            else kind == "email" or 10 <= len(digits) <= 15
        )

    spans = [
        (kind, *match.span())
        for kind in PII_KINDS
        for match in re.finditer(PATTERNS[kind], text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def make_templated_documents(*groups):
    """Build one document per value by filling in its template and surrounding it with unique filler text."""
    sentences = [
        template.format(value) for template, values in groups for value in values
    ]
    return [
        (n, f"{generate_text(n, 20)}. {sentence} {generate_text(-n - 1, 20)}")
        for n, sentence in enumerate(sentences)
    ]


def get_learned_values(pii_result, rows):
    texts = dict(rows)
    spans = [
        (row.doc_id, span)
        for row in pii_result.documents.collect()
        for span in row.spans
        if not span.by_rule
    ]
    return {texts[doc_id][span.start : span.end]: span.kind for doc_id, span in spans}


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
@settings(deadline=None, max_examples=1500)
def test_rule_spans_match_reference_regexes(text):
    assert find_rule_spans(text) == reference_spans(text)


def test_very_long_runs_are_searched_in_linear_time():
    for fragment in "a", "1", "1 ", "1.", "a.", "+1":
        text = f"{fragment * 100_000} @ x@example.org"
        spans = find_rule_spans(text)
        assert spans[-1] == ("email", len(text) - 13, len(text))
        assert all(
            span.end - span.start <= 200 for span in find_candidate_spans(text, spans)
        )


def test_bootstrapping_learns_identifiers_and_patterns_iteratively(spark):
    seeds = [f"+1 202 555 01{n:02}" for n in range(30)]
    local_numbers = [f"555-01{n:02}" for n in range(9)]
    rows = make_templated_documents(
        ("Call me on {}", seeds + local_numbers),
        ("The extension is {}", [*local_numbers, "x77-4410"]),
        (
            "We saw the {}",
            [*seeds[:4], "2024-05-17", *(generate_text(n, 1) for n in range(40))],
        ),
        ("Order number {}", [*[seeds[0]] * 50, "88-1234-9"]),
        ("Somewhere else {}", [local_numbers[0], "josé.m@example.org"]),
    )
    df = documents(spark, rows)
    first_iteration_values = {
        **dict.fromkeys(local_numbers, "phone"),
        "josé.m@example.org": "email",
    }
    first_result = find_pii(df, bootstrap=BootstrapConfig(max_iterations=1))
    final_result = find_pii(df)
    assert get_learned_values(first_result, rows) == first_iteration_values
    assert get_learned_values(final_result, rows) == {
        **first_iteration_values,
        "x77-4410": "phone",
    }
    first_confidence, final_confidence = (
        {row.pattern: row.confidence for row in result.patterns.collect()}
        for result in (first_result, final_result)
    )
    assert (
        first_confidence["call me on _"] == 30 / 40
        and "extension is _" not in first_confidence
    )
    assert (
        final_confidence["call me on _"] > final_confidence["extension is _"] > 30 / 40
        and "the _" not in final_confidence
    )


def test_custom_seeds_bootstrap_new_pii_kind_with_edge_case_rows(spark):
    accounts = [f"AC{n}X901" for n in range(7)]
    rows = (
        make_templated_documents(("Paid from account {}", accounts))
        + EDGE_CASE_ROWS
        + [(None, "🙂 10.0.0.1"), (None, "🙂 10.0.0.1")]
    )
    seeds = [("account", value) for value in accounts[:5]] + [
        (None, "x"),
        ("account", None),
    ]
    pii_result = find_pii(
        documents(spark, rows), table(spark, "kind STRING, value STRING", seeds)
    )
    assert get_learned_values(pii_result, rows) == dict.fromkeys(accounts, "account")
    result_rows = pii_result.documents.collect()
    assert len(result_rows) == len(rows)
    assert [row.spans for row in result_rows if row.doc_id is None and row.spans] == [
        [("ip", 2, 10, True, 1.0)]
    ] * 2


def test_masking_replaces_learned_and_overlapping_spans_and_preserves_other_data(spark):
    phones = [f"+1 202 555 01{n:02}" for n in range(6)] + ["555-0142"]
    rows = make_templated_documents(("Call me on {}", phones)) + EDGE_CASE_ROWS
    expected = (
        make_templated_documents(("Call me on {}", ["[PHONE]"] * len(phones)))
        + EDGE_CASE_ROWS
    )
    masked_by_text = {
        "🙂 10.0.0.1@example.org!": "🙂 [EMAIL]!",
        "josé.m@example.org, 10.0.0.2": "[EMAIL], [IP]",
    }
    for doc_id in None, None, 9008:
        rows += [(doc_id, text) for text in masked_by_text]
        expected += [(doc_id, text) for text in masked_by_text.values()]
    masked_df = mask_pii(documents(spark, rows))
    assert masked_df.dtypes == documents(spark, []).dtypes
    assert_same_rows(masked_df, documents(spark, expected))


def test_empty_table(spark):
    assert [df.collect() for df in find_pii(documents(spark, []))] == [[], []]
    assert mask_pii(documents(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    expected = {}
    result = queries.personal_data(spark, sample_dir).collect()
    for doc_id, text in read_sample_rows(sample_dir):
        spans = reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_KINDS]
        expected[doc_id] = (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
    assert_same_rows(
        [row[:-1] for row in result], [row[:-1] for row in expected.values()]
    )
    assert all(
        set(expected[row.doc_id][-1].split(",")) <= set(row.spans.split(","))
        for row in result
    )
