"""Test data movement when merging into, writing or reading a large table."""

from pyspark.sql import functions as F

from tests.support import assert_same_rows, spark_setting
from waypost.operators.dedup import deduplicate_requests
from waypost.runtime.sieve import BloomFilter
from waypost.sources.csv_files import CsvOptions, read_csv, write_csv
from waypost.sources.store import Replace, TableStore, Upsert
from waypost.sources.tables import read_table


def test_rows_unaffected_by_upsert_are_not_shuffled(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("waypost.runtime.skew.BROADCAST_BYTES", -1)
    store = TableStore(spark, str(tmp_path))
    df = spark.range(1000, numPartitions=1).selectExpr("nullif(id, 0) key", "id")
    store.commit("first", rows=Replace(df))
    store.commit(
        "second",
        rows=Upsert(df.filter("id < 50").withColumn("id", -F.col("id") - 1), ["key"]),
    )
    with (
        spark_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        spark_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        stored_df = store.read("rows")
        assert_same_rows(
            stored_df, [(i or None, -i - 1 if i < 50 else i) for i in range(1000)]
        )
        assert (
            max(
                partition["count"]
                for partition in stored_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
            == 950
        )


def test_saturated_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr("waypost.runtime.sieve._N_SLOTS", 4)
    bloom_filter = BloomFilter(spark.range(100), ["id"])
    for df in spark.range(1000), spark.range(1000).selectExpr("int(id) AS id"):
        assert_same_rows(
            bloom_filter.possible(df).union(bloom_filter.impossible(df)), df
        )
        assert bloom_filter.impossible(df).filter("id < 100").isEmpty()


def test_bloom_prefilter_does_not_change_deduplication_result(spark, data_dir):
    requests_df = read_table(spark, data_dir, "requests")
    assert_same_rows(
        deduplicate_requests(requests_df, sift=True), deduplicate_requests(requests_df)
    )


def test_large_partition_is_written_as_multiple_csv_files(spark, tmp_path):
    write_csv(
        spark.range(450_000, numPartitions=1).withColumn("note", F.lit("two\nlines")),
        f"{tmp_path}/out",
    )
    df = read_csv(spark, f"{tmp_path}/out", CsvOptions(multi_line=True))
    assert len(df.inputFiles()) == 3
    assert_same_rows(
        df.groupBy("note").agg(F.count_distinct("id")), [("two\nlines", 450_000)]
    )
