"""Predefined corpus queries. Each takes a SparkSession and a directory of Parquet tables and processes its full input."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.llm.chat import render_conversations
from waypost.llm.decontamination import find_contamination
from waypost.llm.embedding_dedup import group_similar_vectors
from waypost.llm.identifiers import PII_KINDS
from waypost.llm.line_dedup import dedup_lines
from waypost.llm.lm_scoring import score_documents
from waypost.llm.packing import SequenceCapacity, split_into_pieces, assign_to_sequences
from waypost.llm.pii import find_pii, format_spans
from waypost.llm.quality import QualityModel
from waypost.llm.simhash import group_near_duplicates
from waypost.llm.token_counts import count_tokens

SEQUENCE_CAPACITY = SequenceCapacity(tokens=2048)
MIN_QUALITY = 0.3
TOKEN_LIMIT = 512
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
BENCHMARK_WINDOW = 10
MIN_COSINE = 0.93


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with all its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership by the CRC32 of the id, so other tools can reproduce the split. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _is_label_held_out() -> Column:
    return _in_fold(0, 5)


def fit_quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Fit a quality model on ``labels.quality``, holding out one of five folds."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels").filter(
        ~_is_label_held_out()
    )
    return QualityModel(
        documents, labels.select("doc_id", F.col("quality").alias("label"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = split_into_pieces(
        read_corpus_table(spark, data_dir, "documents"), SEQUENCE_CAPACITY
    )
    return assign_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"),
        SEQUENCE_CAPACITY,
    )


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML, dropping any that are a prefix of a longer conversation."""
    return render_conversations(read_corpus_table(spark, data_dir, "conversations"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's k-NN quality score, its predicted label, and whether its own label was held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    score = fit_quality_model(documents, data_dir).score("text")
    scored = documents.select(
        "doc_id", _is_label_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen runs of lines removed."""
    return dedup_lines(read_corpus_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the word-count and attention models, holding out 1 of 7 folds."""
    return score_documents(
        read_corpus_table(spark, data_dir, "documents"), held_out=_in_fold(2, 7)
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    token_counts = count_tokens(read_corpus_table(spark, data_dir, "documents"))
    return token_counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        SHINGLE_WORDS,
        MAX_HAMMING_DISTANCE,
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, with a digest of the matching item ids."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_list = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return find_contamination(documents, benchmark, BENCHMARK_WINDOW).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_list, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its group, and whether deduplication keeps it."""
    groups = group_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), MIN_COSINE
    )
    return groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule match counts by kind, a digest of those matches, and all rule and learned spans."""
    rule_spans = F.filter("spans", lambda span: span["by_rule"])

    def count_rule_matches(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_pii(read_corpus_table(spark, data_dir, "documents")).documents.select(
        "doc_id",
        *map(count_rule_matches, PII_KINDS),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
