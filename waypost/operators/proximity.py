"""Distance joins, implemented as equi-joins on grid cells so that only nearby rows are compared."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.functions.geo import (
    CELL_COLUMNS,
    POSITION_COLUMNS,
    cell_key,
    grid_cell,
    has_coordinates,
    parse_position,
    planar_distance,
)
from waypost.operators.dedup import fingerprint_agg
from waypost.operators.graph.components import label_components, with_components
from waypost.operators.labelling import deduplicate_by_position, label_nearest
from waypost.operators.nearest import Search, index_sites
from waypost.runtime.checkpoints import checkpoint, checkpoint_and_aggregate
from waypost.runtime.skew import Lookup, lookup_join

# A position with at least this many devices is hot: its devices are counted by cohort, not individually.
CROWD_SIZE = 100
# Degrees added to a search box, so that floating-point error cannot exclude a point on its border.
_BOX_MARGIN = 1e-9
# Circles smaller than this many degrees share the finest grid.
_MIN_CELL_SIZE = 2.0**-30


def explode_cell_offsets(cells: DataFrame, offsets: list[tuple[int, int]]) -> DataFrame:
    """Replicate each row once per offset, shifting its cell by that offset."""
    offset_array = F.array(
        *(F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy, dx in offsets)
    )
    shifted_cell = {
        "cell_y": F.col("cell_y") + F.col("dy"),
        "cell_x": F.col("cell_x") + F.col("dx"),
    }
    return (
        cells.select("*", F.inline(offset_array))
        .withColumns(shifted_cell)
        .drop("dy", "dx")
    )


def _explode_nearby_cells(
    df: DataFrame, max_distance: Column | float, cells_per_degree: Column | float
) -> DataFrame:
    """Replicate each row for every cell within ``max_distance`` of its position on both axes."""
    for cell, axis in zip(CELL_COLUMNS, POSITION_COLUMNS):
        first, last = (
            F.floor(
                (F.col(axis) + sign * (max_distance + _BOX_MARGIN)) * cells_per_degree
            )
            for sign in (-1, 1)
        )
        df = df.withColumn(cell, F.explode(F.sequence(first, last)))
    return df


def count_within_radius(
    points: DataFrame, sites: DataFrame, radius: float
) -> DataFrame:
    """Compute each site's point count, distinct device count and mean distance within ``radius``.

    Both sides are first reduced to distinct positions, per device for the points. A *hot* position
    would still join each of its devices to every nearby site, so devices that share the same set of
    hot positions are counted as one cohort (the ``crowd`` column). A device's other points add to the
    device count only for the sites that its cohort does not match.
    """
    sites = checkpoint(
        sites.select("poi_id", F.struct(*POSITION_COLUMNS).alias("site"))
    )
    site_cells = Lookup(
        _explode_nearby_cells(
            sites.select("site", "site.*").distinct(), radius, 1 / radius
        ).drop(*POSITION_COLUMNS)
    )
    point_counts, cohort_positions = _split_hot_positions(points)
    site_cohorts = Lookup(
        _join_within_radius(cohort_positions, site_cells, radius)
        .select("site", "crowd", "n_members")
        .distinct()
    )

    totals = (
        _join_within_radius(point_counts, site_cells, radius)
        .join(site_cohorts.hinted, ["site", "crowd"], "left")
        .groupBy("site")
        .agg(
            F.sum("count").alias("n_requests"),
            F.count_distinct(
                F.when(F.col("n_members").isNull(), F.col("device_id"))
            ).alias("n_single"),
            (F.sum(F.col("count") * F.col("distance")) / F.sum("count")).alias(
                "avg_distance"
            ),
        )
    )
    cohort_totals = site_cohorts.table.groupBy("site").agg(
        F.sum("n_members").alias("n_grouped")
    )
    return (
        sites.join(totals, "site", "left")
        .join(cohort_totals, "site", "left")
        .fillna(0, ["n_requests", "n_single", "n_grouped"])
        .select(
            "poi_id",
            "n_requests",
            (F.col("n_single") + F.col("n_grouped")).alias("n_devices"),
            "avg_distance",
        )
    )


def _join_within_radius(df: DataFrame, site_cells: Lookup, radius: float) -> DataFrame:
    """Join each row to every ``site`` within ``radius`` of its position, and add the ``distance`` to it."""
    candidates = site_cells.join_to(df.withColumns(grid_cell(1 / radius)), CELL_COLUMNS)
    return candidates.withColumn("distance", planar_distance(F.col("site"))).filter(
        F.col("distance") <= radius
    )


def _split_hot_positions(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return point counts per position and device (one row per hot position), and each cohort's hot positions.

    A cohort's ``crowd`` id is its smallest device id. That device's hot positions represent all ``n_members``.
    """
    point_counts = checkpoint(
        points.filter(has_coordinates()).groupBy(*POSITION_COLUMNS, "device_id").count()
    )
    position_totals = point_counts.groupBy(*POSITION_COLUMNS).agg(
        F.count("*").alias("n_devices"), F.sum("count").alias("count")
    )
    hot_positions = Lookup(
        position_totals.filter(F.col("n_devices") >= CROWD_SIZE).drop("n_devices")
    )
    hot_counts = hot_positions.join_to(
        point_counts.filter(F.col("device_id").isNotNull()), POSITION_COLUMNS, "semi"
    )
    fingerprints = checkpoint(
        hot_counts.groupBy("device_id").agg(
            fingerprint_agg(F.concat_ws(" ", *POSITION_COLUMNS)).alias("habit")
        )
    )
    cohorts = Lookup(
        fingerprints.groupBy("habit").agg(
            F.min("device_id").alias("crowd"), F.count("*").alias("n_members")
        )
    )
    device_cohorts = Lookup(
        cohorts.join_to(fingerprints, ["habit"]).select("device_id", "crowd")
    )
    cold_counts = device_cohorts.join_to(
        hot_positions.join_to(point_counts, POSITION_COLUMNS, "anti"),
        ["device_id"],
        "left",
    )
    cohort_positions = cohorts.join_to(
        hot_counts.withColumnRenamed("device_id", "crowd"), ["crowd"]
    )
    return (
        cold_counts.unionByName(hot_positions.table, allowMissingColumns=True),
        cohort_positions,
    )


def find_overlapping_circles(circles: DataFrame) -> DataFrame:
    """Return the pairs of circles (``poi_id``, position, ``radius``) that overlap, smaller id first.

    No single cell size suits radii that differ by orders of magnitude, so there is a grid level for every
    power of four. Each pair is found exactly once, at the level of its larger circle: that circle is
    replicated to the cells within twice its radius, and the smaller one joins on the cell of its centre.
    """
    level = F.ceil(F.log(4.0, F.greatest("radius", F.lit(_MIN_CELL_SIZE)))).cast("int")
    circles, metrics = checkpoint_and_aggregate(
        circles.withColumn("level", level), levels=F.collect_set("level")
    )
    # A cell is as wide as the largest circle of its level, so a circle is replicated to two or three cells per axis.
    cells_per_degree = F.pow(4.0, -F.col("level")) / 2
    larger = _explode_nearby_cells(
        circles.filter(F.col("radius") > 0), 2 * F.col("radius"), cells_per_degree
    )
    larger = larger.select(
        "level",
        *CELL_COLUMNS,
        F.struct("poi_id", "radius", *POSITION_COLUMNS).alias("other"),
    )
    levels = F.lit(sorted(metrics["levels"])).cast("array<int>")
    smaller = circles.withColumn(
        "level",
        F.explode(F.filter(levels, lambda grid_level: grid_level >= F.col("level"))),
    )

    other = F.col("other")
    pair = F.sort_array(
        F.array(F.struct("poi_id", "radius"), other.dropFields(*POSITION_COLUMNS))
    )
    return (
        lookup_join(
            smaller.withColumns(grid_cell(cells_per_degree)),
            larger,
            ["level", *CELL_COLUMNS],
        )
        .filter(
            F.struct("radius", "poi_id") < F.struct(other["radius"], other["poi_id"])
        )
        .withColumn("distance", planar_distance(other))
        .filter(F.col("distance") < F.col("radius") + other["radius"])
        .select(
            pair[0]["poi_id"],
            pair[1]["poi_id"],
            pair[0]["radius"],
            pair[1]["radius"],
            "distance",
        )
        .toDF("poi_a", "poi_b", "radius_a", "radius_b", "distance")
    )


def cluster_nearby(pois: DataFrame, max_gap: float) -> DataFrame:
    """Cluster raw POIs by single linkage within ``max_gap`` degrees, without materializing all close pairs.

    Cells are small enough that all POIs in a cell are linked. Two cells are linked if any POI in one is
    within ``max_gap`` of its nearest POI in the other, which takes one lookup per POI and nearby occupied cell.
    """
    # A cell's diagonal is just under max_gap, and max_gap spans less than two cells along an axis.
    cell = grid_cell(1.5 / max_gap)
    pois = checkpoint(pois.withColumns(parse_position()).withColumns(cell))
    sites = checkpoint(
        deduplicate_by_position(pois.filter(has_coordinates())).withColumns(cell)
    )
    forward_offsets = [
        offset for offset in product(range(-2, 3), repeat=2) if offset > (0, 0)
    ]
    probes = explode_cell_offsets(
        sites.drop("poi_id").withColumn("src", cell_key()), forward_offsets
    )
    probes = lookup_join(
        probes, sites.select(*CELL_COLUMNS).distinct(), CELL_COLUMNS, "semi"
    )
    # Two extra axes separate the cells far enough that a probe's nearest site is always in its target cell.
    separation_axes = {
        f"{axis}_apart": F.col(axis) * (100.0 * max_gap) for axis in CELL_COLUMNS
    }
    index = index_sites(
        sites.withColumns(separation_axes),
        Search(axes=(*POSITION_COLUMNS, *separation_axes)),
    )
    matches = label_nearest(probes.withColumns(separation_axes), index).filter(
        F.col("distance") <= max_gap
    )

    edges = matches.select("src", cell_key().alias("dst")).distinct()
    components = with_components(
        pois.filter(has_coordinates()).withColumn("cell", cell_key()), "cell", edges
    )
    clusters = label_components(components, "poi_id", "cluster_poi_id", "cluster_size")
    unlocated = pois.filter(~has_coordinates()).withColumns(
        {"cluster_poi_id": F.col("poi_id"), "cluster_size": F.lit(1)}
    )
    return clusters.unionByName(unlocated.select(*clusters.columns))
