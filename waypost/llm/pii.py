"""Detect personally identifiable information (PII) by bootstrapping from rule-based matches.

Rule matches are the seeds. The words immediately before or after them form context patterns, such as
``call me on _``. Patterns and the identifier-like values that fill them form a bipartite graph over which scores
are propagated (Agichtein and Gravano, "Snowball", 2000): a pattern is scored from its values, and a value takes
the score of its best pattern. This detects identifiers that match no rule but share contexts with known ones.
"""

import re
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.llm.bloom import BloomFilter
from waypost.llm.documents import document_key, join_decisions
from waypost.llm.identifiers import (
    PII_KINDS,
    Span,
    find_candidate_spans,
    find_rule_spans,
)
from waypost.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    chunk_udf,
    hash_phrase,
    map_chunks,
    hash_ngrams,
    is_within_one_text,
)
from waypost.runtime.checkpoints import (
    checkpoint,
    checkpoint_and_aggregate,
    release_checkpoints,
)
from waypost.runtime.skew import Lookup, lookup_join

_WORDS_BEFORE, _WORDS_AFTER = (1, 2, 3), (2, 3)
_CONTEXT_CHARS = 120
_WORD_PATTERN = re.compile(b"[^" + re.escape(NOT_ALPHANUMERIC) + b"]+")

_CONTEXT_PATTERN_TYPE = pa.struct({"pattern": pa.string(), "phrase": pa.int64()})
_MENTION_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_rule": pa.bool_(),
        "value": pa.string(),
        "patterns": pa.list_(_CONTEXT_PATTERN_TYPE),
    }
)
_MENTIONS_DDL = (
    "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, by_rule: BOOLEAN, value: STRING, "
    "patterns: ARRAY<STRUCT<pattern: STRING, phrase: BIGINT>>>>"
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and iteration limit for pattern bootstrapping.

    A pattern is trusted if it matches at least ``min_support`` distinct known values and reaches ``min_confidence``.
    Confidence is the sum of those values' scores divided by one plus the pattern's filler count in the corpus, which
    includes each distinct identifier once and every occurrence next to ordinary words. Seeds have a score of 1.
    """

    min_support: int = 3
    min_confidence: float = 0.5
    max_iterations: int = 5


class PiiResult(NamedTuple):
    """Detected spans in ``documents`` (``doc_id, spans``) and trusted ``patterns`` (``pattern, kind, confidence``)."""

    documents: DataFrame
    patterns: DataFrame


def _build_mention(text: str, span: Span, by_rule: bool) -> dict:
    words_before = _WORD_PATTERN.findall(
        text[max(span.start - _CONTEXT_CHARS, 0) : span.start].encode().lower()
    )
    words_after = _WORD_PATTERN.findall(
        text[span.end : span.end + _CONTEXT_CHARS].encode().lower()
    )
    contexts = [
        (b"%s _", words_before[-n:]) for n in _WORDS_BEFORE if n <= len(words_before)
    ]
    contexts += [
        (b"_ %s", words_after[:n]) for n in _WORDS_AFTER if n <= len(words_after)
    ]
    patterns = [
        {"pattern": template % b" ".join(words), "phrase": hash_phrase(words)}
        for template, words in contexts
    ]
    return {
        **span._asdict(),
        "by_rule": by_rule,
        "value": text[span.start : span.end],
        "patterns": patterns,
    }


def _find_mentions(texts: pa.LargeBinaryArray) -> pa.Array:
    mentions = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(pc.match_substring_regex(texts, "[0-9@]")):
        text = texts[row].as_py().decode(errors="replace")
        rule_spans = find_rule_spans(text)
        mentions[row] += (_build_mention(text, span, True) for span in rule_spans)
        mentions[row] += (
            _build_mention(text, span, False)
            for span in find_candidate_spans(text, rule_spans)
        )
    return pa.array(mentions, pa.list_(_MENTION_TYPE))


def _count_phrases(wanted: BloomFilter, texts: pa.LargeBinaryArray) -> pa.RecordBatch:
    words = Words.split(texts, NOT_ALPHANUMERIC)
    hashes = words.hashes()
    text_indices = words.owners()
    matches = []
    for n_words in {*_WORDS_BEFORE, *_WORDS_AFTER}:
        phrases = hash_ngrams(hashes, n_words)[
            is_within_one_text(text_indices, n_words)
        ]
        matches.append(phrases[wanted.positions_in(phrases)])
    unique_phrases, counts = np.unique(np.concatenate(matches), return_counts=True)
    return pa.record_batch({"phrase": unique_phrases, "n_anywhere": counts})


def _build_pattern_graph(mentions: DataFrame, min_support: int) -> DataFrame:
    """Return the ``pattern, value`` edges for patterns with at least ``min_support`` distinct values.

    Each edge includes its pattern's ``phrase``, distinct value count (``n_fillers``) and mention count (``n_filled``).
    """
    edges = checkpoint(
        mentions.select("value", F.inline("patterns"))
        .groupBy("pattern", "phrase", "value")
        .count()
    )
    patterns = edges.groupBy("pattern").agg(
        F.count("*").alias("n_fillers"), F.sum("count").alias("n_filled")
    )
    return checkpoint(
        lookup_join(
            edges.drop("count"),
            patterns.filter(F.col("n_fillers") >= min_support),
            ["pattern"],
        )
    )


def _add_background_counts(graph: DataFrame, documents: DataFrame) -> DataFrame:
    """Add to ``n_fillers`` the corpus occurrences of each pattern's phrase that are not adjacent to an identifier."""
    count_graph_phrases = partial(_count_phrases, BloomFilter(graph, "phrase"))
    phrase_counts = map_chunks(
        documents, count_graph_phrases, "phrase BIGINT, n_anywhere BIGINT"
    )
    totals = phrase_counts.groupBy("phrase").agg(
        F.sum("n_anywhere").alias("n_anywhere")
    )
    n_fillers = F.col("n_fillers") + F.greatest(
        F.col("n_anywhere") - F.col("n_filled"), F.lit(0)
    )
    return checkpoint(
        lookup_join(graph, totals, ["phrase"], "left").select(
            "pattern", "value", n_fillers.alias("n_fillers")
        )
    )


def _select_best_kind(scored: DataFrame, key: str) -> DataFrame:
    best = F.max(F.struct("score", "kind")).alias("best")
    return scored.groupBy(key).agg(best).select(key, "best.kind", "best.score")


def _propagate_scores(
    graph: DataFrame, seeds: DataFrame, bootstrap: BootstrapConfig
) -> tuple[DataFrame, Lookup]:
    """Iterate to convergence or ``max_iterations``. Return known values and trusted patterns with kinds and scores."""
    # Sum as decimals so that the totals, and therefore the threshold checks, do not depend on row order.
    total_score = F.sum(F.col("score").cast("decimal(10,9)"))
    confidence = total_score.cast("double") / (F.col("n_fillers") + 1)
    is_trusted = (F.col("support") >= bootstrap.min_support) & (
        F.col("score") >= bootstrap.min_confidence
    )
    known_values = seeds
    previous_stats = seeds.agg(total_score.alias("total")).first().asDict()
    stale_checkpoints = []
    for _ in range(bootstrap.max_iterations):
        evidence = graph.join(known_values, "value").groupBy(
            "pattern", "n_fillers", "kind"
        )
        evidence = evidence.agg(
            confidence.alias("score"), F.count("*").alias("support")
        )
        trusted_patterns = Lookup(
            _select_best_kind(evidence.filter(is_trusted), "pattern")
        )
        candidates = trusted_patterns.join_to(graph, ["pattern"]).select(*seeds.columns)
        known_values, stats = checkpoint_and_aggregate(
            _select_best_kind(seeds.union(candidates), "value"), total=total_score
        )
        release_checkpoints(*stale_checkpoints)
        if stats == previous_stats:
            break
        previous_stats = stats
        stale_checkpoints = [known_values, trusted_patterns.table]
    return known_values, trusted_patterns


def _prune_patterns(
    graph: DataFrame, seeds: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Keep the edges of patterns that would be trusted with background counts ignored and all kinds merged.

    Both relaxations can only raise scores, so no pruned pattern could have been trusted. In a large corpus, most
    contexts surround dates and amounts; pruning them avoids saturating the Bloom filter used to count phrases.
    """
    _, trusted_patterns = _propagate_scores(
        graph, seeds.withColumn("kind", F.lit("any")), bootstrap
    )
    return checkpoint(trusted_patterns.join_to(graph, ["pattern"], "semi"))


def find_pii(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> PiiResult:
    """Return the PII spans for each row, along with the learned context patterns.

    Each span has ``kind, start, end, by_rule, score``. Offsets are in code points and ``end`` is exclusive. Spans
    are sorted by start, then by kind in ``PII_KINDS`` order. They cover every rule match and every other mention
    of a known value, whether seeded or learned. ``seeds`` can supply extra ``kind, value`` rows, such as known
    account numbers; rows containing a null are ignored. Duplicate documents add no evidence, and ties between
    kinds resolve to the one that sorts last by name.

    Texts are searched in full. Null and empty texts have no spans, and rows with a null or duplicate id each get
    their own spans. The texts are scanned twice and never shuffled.
    """
    if bootstrap.max_iterations < 1:
        raise ValueError("bootstrapping takes at least one iteration")
    document_mentions = documents.select(
        "doc_id", chunk_udf(_find_mentions, _MENTIONS_DDL)("text").alias("mentions")
    )
    rows = checkpoint(
        document_mentions.withColumn("row", F.monotonically_increasing_id())
    )
    mentions = rows.select("row", F.inline("mentions"))
    all_seeds = mentions.select("value", "kind")
    if seeds is not None:
        all_seeds = all_seeds.union(seeds.select("value", "kind"))
    all_seeds = checkpoint(
        _select_best_kind(all_seeds.dropna().withColumn("score", F.lit(1.0)), "value")
    )
    graph = _prune_patterns(
        _build_pattern_graph(mentions, bootstrap.min_support), all_seeds, bootstrap
    )
    known_values, patterns = _propagate_scores(
        _add_background_counts(graph, documents), all_seeds, bootstrap
    )

    rule_matches = (
        mentions.filter("by_rule").drop("patterns").withColumn("score", F.lit(1.0))
    )
    learned_matches = lookup_join(
        mentions.filter("NOT by_rule").drop("kind", "patterns"), known_values, ["value"]
    )
    kind_order = F.array_position(
        F.array_append(F.lit(list(PII_KINDS)), F.col("kind")), F.col("kind")
    )
    span = F.struct("kind", "start", "end", "by_rule", "score").alias("span")
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", kind_order, span)))[
        "span"
    ]
    spans = (
        rule_matches.unionByName(learned_matches)
        .groupBy("row")
        .agg(sorted_spans.alias("spans"))
    )
    result = rows.join(spans, "row", "left").select(
        "doc_id", F.coalesce("spans", F.array()).alias("spans")
    )
    return PiiResult(result, patterns.table.withColumnRenamed("score", "confidence"))


def _mask_spans(text: bytes | None, spans: list[dict] | None) -> str | None:
    if text is None:
        return None
    decoded = text.decode(errors="replace")
    parts = []
    end = 0
    for span in spans:
        if span["start"] >= end:
            parts += decoded[end : span["start"]], f"[{span['kind'].upper()}]"
        end = max(end, span["end"])
    return "".join([*parts, decoded[end:]])


def mask_pii(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace each span from ``find_pii`` with a placeholder such as ``[EMAIL]``, preserving all rows and columns.

    Overlapping spans are merged into one placeholder with the first span's kind. Texts without spans, including
    null and empty ones, are unchanged. Each row is masked using its own spans, even if its id is null or duplicated.
    """

    @F.arrow_udf("STRING")
    def mask_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    keyed = documents.select(F.struct(*document_key()).alias("doc_id"), "text")
    detections = find_pii(keyed, seeds, bootstrap).documents.filter(F.size("spans") > 0)
    with_spans = join_decisions(
        documents, detections.select("doc_id.*", "spans").distinct(), "left"
    )
    text_to_mask = F.when(F.col("spans").isNotNull(), F.col("row.text").cast("binary"))
    text = F.coalesce(mask_udf(text_to_mask, "spans"), "row.text")
    return with_spans.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
        ",",
    )
