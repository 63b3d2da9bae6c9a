"""Publish labelled requests as a plain Parquet table partitioned by day."""

import datetime
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waypost.functions.clock import calendar_date
from waypost.runtime.checkpoints import checkpoint
from waypost.runtime.folders import HadoopPath

Days = Collection[datetime.date | None]

# Spark's partition directory prefix, and its partition value for null dates.
_DAY_PREFIX = "request_date="
_NO_DAY = "__HIVE_DEFAULT_PARTITION__"
_WITHDRAWN = "_WITHDRAWN"


def _is_in_days(days: Days) -> Column:
    request_date = F.col("request_date")
    return F.when(request_date.isNull(), None in days).otherwise(
        request_date.isin(*filter(None, days))
    )


def _list_day_partitions(
    spark: SparkSession, path: str
) -> dict[datetime.date | None, HadoopPath]:
    days = [
        name.removeprefix(_DAY_PREFIX)
        for name in HadoopPath(spark, path).names()
        if name.startswith(_DAY_PREFIX)
    ]
    return {
        None if day == _NO_DAY else datetime.date.fromisoformat(day): HadoopPath(
            spark, f"{path}/{_DAY_PREFIX}{day}"
        )
        for day in days
    }


def publish_days(
    labelled_df: DataFrame, path: str, days: Days | None = None
) -> DataFrame:
    """Write all day partitions in ``labelled_df``, or only ``days``, and return the table via ``read_published``.

    Dynamic partition overwrite leaves all other partitions untouched. An existing partition in ``days`` that no
    longer has rows is soft-deleted with a tombstone marker until it is rewritten. Requests with a null timestamp
    belong to the day ``None``. The rebalance hint writes many files for large partitions and few for small ones.
    """
    spark, output_df, empty_days = (
        labelled_df.sparkSession,
        labelled_df.withColumn("request_date", calendar_date("ts")),
        set(),
    )
    if days is not None:
        output_df = checkpoint(output_df.filter(_is_in_days(days)))
        empty_days = set(days) - {
            day for (day,) in output_df.select("request_date").distinct().collect()
        }
    writer = output_df.hint("rebalance", "request_date").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy="request_date")
    for day, partition_dir in _list_day_partitions(spark, path).items():
        if day in empty_days and _WITHDRAWN not in partition_dir.names():
            partition_dir.publish_text(
                _WITHDRAWN, "This day was published again without rows.\n"
            )
    return read_published(spark, path, output_df.schema)


def read_published(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the published table, excluding soft-deleted partitions. Their files are left to your retention policy."""
    deleted_days = [
        day
        for day, partition_dir in _list_day_partitions(spark, path).items()
        if _WITHDRAWN in partition_dir.names()
    ]
    return (
        (spark.read.schema(schema) if schema else spark.read)
        .parquet(path)
        .filter(~_is_in_days(deleted_days))
    )


def summarize_by_day(published_df: DataFrame) -> DataFrame:
    """Count rows, distinct requests, unlabelled rows and distinct POIs per day."""
    return published_df.groupBy("request_date").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("request_id").alias("n_requests"),
        F.count_if(F.col("poi_id").isNull()).alias("n_unlabelled"),
        F.count_distinct("poi_id").alias("n_pois"),
    )
