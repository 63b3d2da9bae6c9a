"""Pairwise POI metrics derived from device activity: trip flows and audience similarity."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions.clock import seconds_between
from waypost.operators.dedup import fingerprint_agg
from waypost.operators.windows import top_n_per_group, with_next_value
from waypost.runtime.checkpoints import (
    checkpoint,
    checkpoint_and_count,
    checkpoint_and_aggregate,
)
from waypost.runtime.skew import Lookup, lookup_join, get_partition_count

# A gateway is a device seen at more POIs than this, and at so many that its POI pairs would outnumber all
# distinct (POI, device) rows. Its POI pairs are never enumerated.
GATEWAY_POIS = 64
_PAIRS_PER_TASK = 1_000_000
# Shuffling the POI lists takes far less memory than counting the pairs in them.
_LIST_ENTRIES_PER_TASK = 4_000_000
# To limit skew, a POI's pairs are split into one hash bucket (``lane``) per this many of its devices.
_DEVICES_PER_LANE = 50_000
# Column order defines the sort order: ascending audience size, then id.
_POI_COLUMNS = ("size", "poi", "kind")


def compute_trip_flows(
    labelled: DataFrame, max_distance: float, max_hours: float
) -> DataFrame:
    """Return the trip count, device count, mean seconds and share of the origin's trips per origin-destination pair.

    Only requests within ``max_distance`` of their single assigned POI count. A trip is two consecutive such
    requests from one device, at different POIs and at most ``max_hours`` apart. To handle skew, a high-volume
    device's requests are sorted across multiple tasks.
    """
    nearby_requests = labelled.filter(F.col("distance") <= max_distance).dropna(
        subset=["device_id", "ts"]
    )
    stops = checkpoint(
        nearby_requests.select(
            "device_id", F.struct("ts", "request_id", "poi_id").alias("stop")
        )
    )
    origin = F.col("stop.poi_id")
    destination = F.col("next.poi_id")
    seconds = seconds_between(F.col("stop.ts"), F.col("next.ts"))
    flows = checkpoint(
        with_next_value(stops, ["device_id"], "stop", "next")
        .filter((origin != destination) & (seconds <= max_hours * 3600))
        .groupBy(origin.alias("from_poi_id"), destination.alias("to_poi_id"))
        .agg(
            F.count("*").alias("n_trips"),
            F.count_distinct("device_id").alias("n_devices"),
            F.avg(seconds).alias("avg_seconds"),
        )
    )
    totals = flows.groupBy("from_poi_id").agg(F.sum("n_trips").alias("n_leaving"))
    share = (F.col("n_trips") / F.col("n_leaving")).alias("trip_share")
    return lookup_join(flows, totals, ["from_poi_id"]).select(*flows.columns, share)


def _encode_pois(members: DataFrame) -> Lookup:
    """Map each ``poi_id`` to an order-preserving surrogate key ``poi``, its audience ``size`` and its ``kind``.

    ``kind`` is the smallest ``poi`` with the same set of gateways, or null if the POI has no gateways.
    """
    gateway_fingerprint = fingerprint_agg(
        F.when(F.col("is_gateway"), F.col("device_id").cast("string"))
    )
    pois = checkpoint(
        members.groupBy("poi_id").agg(
            F.count("*").alias("size"), gateway_fingerprint.alias("gateways")
        )
    )
    sorted_pois = pois.repartitionByRange("poi_id").sortWithinPartitions("poi_id")
    pois = checkpoint(sorted_pois.withColumn("poi", F.monotonically_increasing_id()))
    kinds = (
        pois.filter(F.col("gateways") != "")
        .groupBy("gateways")
        .agg(F.min("poi").alias("kind"))
    )
    return Lookup(lookup_join(pois, kinds, ["gateways"], "left").drop("gateways"))


def _count_shared_gateways(members: DataFrame, pois: Lookup) -> Lookup:
    """Return ``kind, other_kind, n_gateways`` for every pair of kinds that share a gateway, including self-pairs."""
    representatives = pois.table.filter(F.col("poi") == F.col("kind"))
    kind_gateways = Lookup(
        members.filter("is_gateway")
        .join(representatives, "poi_id")
        .select("kind", "device_id")
    )
    pairs = kind_gateways.renamed(kind="other_kind").fan_out(
        kind_gateways.table, ["device_id"]
    )
    return Lookup(
        pairs.groupBy("kind", "other_kind").agg(F.count("*").alias("n_gateways"))
    )


def _find_gateway_candidates(
    pois: Lookup, shared_gateways: Lookup, k: int
) -> DataFrame:
    """For each POI with gateways, list as ``others`` the candidates for its top ``k`` by shared gateways alone."""
    smallest_per_kind = top_n_per_group(
        pois.table.dropna(subset="kind"), ["kind"], _POI_COLUMNS, k + 1, "place"
    )
    candidates = shared_gateways.table.join(
        smallest_per_kind.select("kind", F.struct(*_POI_COLUMNS)).toDF(
            "other_kind", "other"
        ),
        "other_kind",
    )
    candidates = top_n_per_group(
        candidates, ["kind", "n_gateways"], ["other"], k + 1, "place"
    )
    candidate_lists = candidates.groupBy("kind").agg(
        F.collect_list("other").alias("others")
    )
    return lookup_join(pois.table, candidate_lists, ["kind"]).select(
        "others", *_POI_COLUMNS
    )


def _count_pairs(candidate_lists: DataFrame, k: int, n_partitions: int) -> DataFrame:
    """Pair each POI with the ``others`` that could rank in its top ``k``, summing ``n_ordinary`` per pair.

    Only the lists are shuffled. Pairs are exploded and counted within the partition for each ``(poi, lane)``.
    """
    n_buckets = F.ceil(F.col("size") / _DEVICES_PER_LANE)
    bucket = F.col("lane")
    others_in_bucket = F.filter(
        "others", lambda other: F.pmod(F.hash(other["poi"]), n_buckets) == bucket
    )
    partitioned = (
        candidate_lists.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), n_buckets - 1))
        )
        .withColumn(
            "others",
            F.when(n_buckets == 1, F.col("others")).otherwise(others_in_bucket),
        )
        .select(
            *_POI_COLUMNS,
            "lane",
            "n_ordinary",
            *(F.col("others")[name].alias(f"{name}s") for name in _POI_COLUMNS),
        )
        .repartition(n_partitions, "poi", "lane")
    )
    pairs = (
        partitioned.select("*", F.posexplode("pois").alias("place", "other_poi"))
        .withColumns(
            {
                "other_size": F.get("sizes", "place"),
                "other_kind": F.get("kinds", "place"),
            }
        )
        .filter(F.col("poi") != F.col("other_poi"))
        .groupBy(*_POI_COLUMNS, "lane", *(f"other_{name}" for name in _POI_COLUMNS))
        .agg(F.sum("n_ordinary").alias("n_ordinary"), F.min("place").alias("place"))
    )
    # A candidate that shares only one device ranks below every POI before it in that device's list.
    shares_one_device = (F.col("n_ordinary") == 1) & (
        F.col("kind").isNull() | F.col("other_kind").isNull()
    )
    return pairs.filter(~shares_one_device | (F.col("place") <= k))


def find_similar_audiences(labelled: DataFrame, k: int) -> DataFrame:
    """Return each POI's exact top ``k`` other POIs by the Jaccard ``similarity`` of their device sets.

    Ties are broken by most shared devices, then by smallest id. Each non-gateway device emits its POI list once per
    POI. A gateway would generate nearly all pairs, so POIs with the same gateways are grouped into a ``kind``, and
    only kinds are paired. Among candidates with the same number of shared gateways, only the few with the smallest
    audiences can reach the top ``k`` on gateways alone.
    """
    audiences, n_members = checkpoint_and_count(
        labelled.select("poi_id", "device_id").dropna().distinct()
    )
    is_gateway = F.col("count") > max(GATEWAY_POIS, math.isqrt(n_members))
    n_pairs = F.zeroifnull(F.sum(F.when(~is_gateway, F.pow("count", 2))))
    devices, metrics = checkpoint_and_aggregate(
        audiences.groupBy("device_id").count(), n_pairs=n_pairs
    )
    n_list_partitions, n_pair_partitions = (
        max(
            labelled.sparkSession.sparkContext.defaultParallelism,
            get_partition_count(metrics["n_pairs"], per_task),
        )
        for per_task in (_LIST_ENTRIES_PER_TASK, _PAIRS_PER_TASK)
    )
    gateways = devices.filter(is_gateway).select(
        "device_id", F.lit(True).alias("is_gateway")
    )
    members = lookup_join(audiences, gateways, ["device_id"], "left")
    pois = _encode_pois(members)
    shared_gateways = _count_shared_gateways(members, pois)

    device_candidates = (
        pois.join_to(members.filter(F.col("is_gateway").isNull()), ["poi_id"])
        .repartition(n_list_partitions, "device_id")
        .groupBy("device_id")
        .agg(F.sort_array(F.collect_list(F.struct(*_POI_COLUMNS))).alias("others"))
        .select("others", F.inline("others"), F.lit(1).alias("n_ordinary"))
    )
    gateway_candidates = _find_gateway_candidates(pois, shared_gateways, k).withColumn(
        "n_ordinary", F.lit(0)
    )
    candidates = _count_pairs(
        device_candidates.unionByName(gateway_candidates), k, n_pair_partitions
    )
    n_shared = F.col("n_ordinary") + F.zeroifnull("n_gateways")
    scored = shared_gateways.join_to(
        candidates, ["kind", "other_kind"], "left"
    ).withColumns(
        {
            "n_shared": n_shared,
            "similarity": n_shared / (F.col("size") + F.col("other_size") - n_shared),
        }
    )
    rank_order = [F.desc("similarity"), F.desc("n_shared"), "other_poi"]
    top_per_bucket = top_n_per_group(scored, ["poi", "lane"], rank_order, k, "place")
    ranked = top_n_per_group(top_per_bucket, ["poi"], rank_order, k, "poi_rank")
    ranked = checkpoint(
        ranked.select("poi", "poi_rank", "other_poi", "n_shared", "similarity")
    )
    id_lookup = Lookup(pois.table.select("poi", "poi_id"), is_stored=True)
    decoded = id_lookup.renamed(poi="other_poi", poi_id="other_poi_id").join_to(
        id_lookup.join_to(ranked, ["poi"]), ["other_poi"]
    )
    return decoded.select(
        "poi_id", "poi_rank", "other_poi_id", "n_shared", "similarity"
    )
