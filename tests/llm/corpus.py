"""Small test corpora and shared helpers. All texts in this directory are synthetic."""

import os
import random
from collections.abc import Iterable
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tests.support import assert_same_rows, to_rows
from waypost.llm.subwords import DEFAULT_TOKENIZER

# Output and intermediate column names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "doc",
        "variant",
        "score",
        "label",
        "fingerprint",
        "component",
        "leader",
        "count",
        "runs",
        "edit",
    ),
    *(
        "piece",
        "start",
        "end",
        "length",
        "offset",
        "sequence_id",
        "token_ids",
        "n_tokens",
        "spans",
        "digest",
    ),
    *(
        "position",
        "pos",
        "col",
        "block",
        "part",
        "held_out",
        "tally",
        "node",
        "space",
        "item_id",
        "with.dot",
    ),
)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with up to three partitions, adding any ``CONFLICTING_COLUMNS`` not already in the schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
    return df.coalesce(3).select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in arrow_schema.names
        ),
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "doc_id BIGINT, text STRING", rows)


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi né ru ta ve zo Th an".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\v\f\r"),
    (9004, "One"),
    (9005, "ÉCOLE İstanbul ǅ 漢字 🙂 a b a b a\x1cb \0 it's  <|endoftext|> end \n"),
    (9006, generate_text(9006, 60_000)),
    (9007, "x" * 50_000),
    (9008, generate_text(9008, 40)),
    (9008, generate_text(9008, 40)),
    (9008, generate_text(9009, 40)),
    (None, generate_text(9010, 40)),
    (None, None),
    (-(2**63), generate_text(9011, 40)),
]


@cache
def library_tokenizer(name: str = DEFAULT_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ids_of(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def read_sample_rows(
    data_dir: str,
    name: str = "documents",
    columns: tuple[str, ...] = ("doc_id", "text"),
) -> list[tuple]:
    return to_rows(pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns)))


def find_components(n_rows: int, edges: Iterable[tuple[int, int]]) -> list[set[int]]:
    """Return each row's connected component as a set of row indices, including its own."""
    components = [{row_index} for row_index in range(n_rows)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for row_index in merged:
                components[row_index] = merged
    return components


def min_group_id(rows: list[tuple], group: Iterable[int]) -> int | None:
    return min(
        (rows[row_index][0] for row_index in group if rows[row_index][0] is not None),
        default=None,
    )


def assert_query_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "embeddings"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    actual = result.toArrow()
    expected = pa.table(connection.sql(sql))
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(to_rows(actual), to_rows(expected))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
