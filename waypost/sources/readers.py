"""Read inputs by path: ``.parquet`` paths as Parquet, anything else as a CSV or text file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waypost.operators.reshape import trim_headers
from waypost.sources.csv_files import (
    CsvOptions,
    read_csv,
    read_poi_csv,
    read_request_csv,
)
from waypost.sources.tables import SCHEMAS
from waypost.sources.text_files import read_lines, read_relation_lines, read_task_lists

_CSV_READERS = {"requests": read_request_csv, "pois": read_poi_csv}
_TEXT_READERS = {
    "request_lines": read_lines,
    "task_lists": read_task_lists,
    "relation_lines": read_relation_lines,
}


def is_parquet_path(path: str) -> bool:
    """Return whether the path refers to a Parquet file or directory."""
    return path.rstrip("/").endswith(".parquet")


def read_input(
    spark: SparkSession, path: str, table_name: str, options: CsvOptions = CsvOptions()
) -> DataFrame:
    """Read ``path`` with the schema of the named input table. Raises if the path or a required column is missing."""
    if not is_parquet_path(path) and table_name in _CSV_READERS:
        return _CSV_READERS[table_name](spark, path, options)
    if not is_parquet_path(path) and table_name in _TEXT_READERS:
        return _TEXT_READERS[table_name](spark, path)
    df = (
        trim_headers(spark.read.parquet(path))
        if is_parquet_path(path)
        else read_csv(spark, path, options)
    )
    schema = StructType.fromDDL(SCHEMAS[table_name])
    if missing := [name for name in schema.names if name not in df.columns]:
        raise ValueError(f"{path} lacks the columns {missing}; it has {df.columns}")
    column_types = {
        field.name: (
            "string"
            if options.text_ids and field.name == "request_id"
            else field.dataType
        )
        for field in schema
    }
    return df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in column_types.items()}
    )
