"""Join decisions computed on narrow tables back to the full documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.runtime.skew import Lookup

# Identifies and orders documents even if ids are null or duplicated: by id (nulls last), then by a hash of the text.
DOCUMENT_KEY_COLUMNS = ("doc", "variant")
NULL_ID_SENTINEL = 2**63 - 1


def document_key() -> tuple[Column, Column]:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL)).alias(
        "doc"
    ), F.xxhash64("text").alias("variant")


def join_decisions(documents: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join on ``DOCUMENT_KEY_COLUMNS``, nesting the document columns in a ``row`` struct to avoid name collisions."""
    keyed_documents = documents.select(*document_key(), F.struct("*").alias("row"))
    return keyed_documents.join(
        Lookup(decisions).hinted, list(DOCUMENT_KEY_COLUMNS), how
    )
