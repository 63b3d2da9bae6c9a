"""Sessionization of requests into visits: a device's requests near one POI, split by an inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waypost.functions.clock import epoch_hour

VISITOR_KEY = ("device_id", "poi_id")


def preaggregate_visits(
    labelled: DataFrame, max_distance: float, gap_minutes: int
) -> DataFrame:
    """Aggregate requests into one visit per device, POI and time bucket of ``gap_minutes``.

    No gap within a bucket can exceed the limit. This reduces skew: even a gateway that sends a third of all
    requests has only one row per bucket and POI.
    """
    time_bucket = F.floor((epoch_hour("ts") * 60 + F.minute("ts")) / gap_minutes)
    return (
        labelled.filter(F.col("distance") <= max_distance)
        .dropna(subset=["device_id", "ts"])
        .groupBy(*VISITOR_KEY, time_bucket.alias("slot"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("n_requests"),
        )
        .drop("slot")
    )


def merge_visits(visits: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge the visits of a device and POI that overlap or are at most ``gap_minutes`` apart."""
    visitor_window = Window.partitionBy(*VISITOR_KEY).orderBy("first_ts")
    previous_end_ts = F.max("last_ts").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        visits.withColumn(
            "is_new",
            F.col("first_ts")
            > previous_end_ts + F.make_dt_interval(mins=F.lit(gap_minutes)),
        )
        .withColumn("visit_no", F.count_if("is_new").over(visitor_window))
        .groupBy(*VISITOR_KEY, "visit_no")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n_requests").alias("n_requests"),
        )
        .drop("visit_no")
    )
