"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the documents output by the previous stage, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns, regardless of their
names. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.llm import queries
from waypost.llm.decontamination import drop_contaminated
from waypost.llm.line_dedup import drop_repeated_lines
from waypost.llm.packing import pack_documents
from waypost.llm.simhash import drop_near_duplicates
from waypost.runtime.checkpoints import checkpoint_result, release_checkpoints


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass the nearest-neighbour quality classifier. Only text is scored; null is treated as empty."""
    return docs.filter(
        queries.fit_quality_model(docs, sf_dir).score("text") >= queries.MIN_QUALITY
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and recompute ``n_chars``. Preserves all rows and null texts."""
    cleaned = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each SimHash group. Texts with no words form a single group."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark passage, regardless of id. Null and empty texts are kept."""
    return drop_contaminated(
        docs,
        queries.read_corpus_table(spark, sf_dir, "benchmark"),
        queries.BENCHMARK_WINDOW,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its token ids, checksum and position. Null or empty text yields one end token."""
    packed = pack_documents(docs, queries.SEQUENCE_CAPACITY).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, storing what each hands on as Parquet under ``spark.checkpoint.dir``.

    A cleaning stage's working tables and stored input are freed once its result is stored, so the shared folder
    never holds more than two copies of the corpus.
    """
    *cleaning_stages, (_, final_stage) = STAGES
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in cleaning_stages:
        previous_docs = docs
        docs = checkpoint_result(spark, partial(stage, spark, docs, sf_dir))
        release_checkpoints(previous_docs)
    return final_stage(spark, docs, sf_dir)
