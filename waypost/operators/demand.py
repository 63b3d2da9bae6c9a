"""Spatial demand analysis: hotspot detection and site selection for new POIs."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions.geo import (
    CELL_COLUMNS,
    POSITION_COLUMNS,
    cell_key,
    grid_cell,
    has_valid_coordinates,
)
from waypost.operators.graph.components import with_components
from waypost.operators.labelling import label_nearest
from waypost.operators.nearest import SiteIndex
from waypost.operators.proximity import explode_cell_offsets
from waypost.runtime.checkpoints import checkpoint

_NEIGHBOUR_OFFSETS = list(product((-1, 0, 1), repeat=2))
# A site's 3x3 block can only overlap the blocks of sites in its 5x5 neighbourhood.
_CANDIDATES_PER_SITE = 25


def find_hotspots(
    points: DataFrame, cells_per_degree: int = 64, min_requests: int = 10
) -> DataFrame:
    """Cluster dense cells that share a side or corner into hotspots, each identified by its smallest cell."""
    coordinate_sums = [F.sum(axis).alias(axis) for axis in POSITION_COLUMNS]
    cells = (
        points.filter(has_valid_coordinates())
        .withColumns(grid_cell(cells_per_degree))
        .groupBy(*CELL_COLUMNS)
    )
    cells = cells.agg(F.count("*").alias("n_requests"), *coordinate_sums)
    dense_cells = checkpoint(
        cells.filter(F.col("n_requests") >= min_requests).withColumn("cell", cell_key())
    )

    neighbours = explode_cell_offsets(
        dense_cells, [offset for offset in _NEIGHBOUR_OFFSETS if offset > (0, 0)]
    )
    edges = neighbours.select(F.col("cell").alias("src"), cell_key().alias("dst"))
    edges = edges.join(dense_cells.select(F.col("cell").alias("dst")), "dst", "semi")
    min_cell = F.min(F.struct(*CELL_COLUMNS))
    return (
        with_components(dense_cells, "cell", edges)
        .groupBy("component")
        .agg(
            *(min_cell[axis].cast("int").alias(axis) for axis in CELL_COLUMNS),
            F.count("*").alias("n_cells"),
            F.sum("n_requests").alias("n_requests"),
            *(
                (F.sum(axis) / F.sum("n_requests")).alias(axis)
                for axis in POSITION_COLUMNS
            ),
        )
        .drop("component")
    )


def choose_sites(
    points: DataFrame,
    index: SiteIndex,
    n_sites: int = 10,
    service_radius: float = 0.5,
    cells_per_degree: int = 8,
) -> DataFrame:
    """Greedily select the cells whose 3x3 blocks cover the most remaining unserved requests.

    Each selection lowers the gain of at most 25 cells. At least one of the initial top ``25 * n_sites``
    cells is therefore always unaffected and outranks every cell outside that set, so selecting from these
    candidates gives the same result as selecting from all cells. Only they are collected to the driver.
    """
    labelled = label_nearest(points.filter(has_valid_coordinates()), index)
    unserved = labelled.filter(
        F.col("distance").isNull() | (F.col("distance") > service_radius)
    )
    cells = (
        unserved.withColumns(grid_cell(cells_per_degree))
        .groupBy(*CELL_COLUMNS)
        .count()
        .withColumn("cell", cell_key())
    )
    candidates = (
        explode_cell_offsets(cells, _NEIGHBOUR_OFFSETS)
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.sum("count").alias("gain"),
            F.map_from_entries(F.collect_list(F.struct("cell", "count"))).alias(
                "block"
            ),
        )
        .filter(F.map_contains_key("block", cell_key()))
        .orderBy(F.desc("gain"), *CELL_COLUMNS)
        .take(_CANDIDATES_PER_SITE * n_sites)
    )
    selected = _pick_greedily(
        {(site.cell_y, site.cell_x): site.block for site in candidates}, n_sites
    )
    return points.sparkSession.createDataFrame(
        selected, "pick_no INT, cell_y INT, cell_x INT, n_gained BIGINT"
    )


def _pick_greedily(
    blocks: dict[tuple[int, int], dict[int, int]], n_sites: int
) -> list[tuple[int, int, int, int]]:
    selected, covered = [], set()
    while len(selected) < n_sites:
        gains = {
            site: sum(n for cell, n in block.items() if cell not in covered)
            for site, block in blocks.items()
        }
        if not any(gains.values()):
            break
        best_site = max(sorted(gains), key=gains.get)
        selected.append((len(selected) + 1, *best_site, gains[best_site]))
        covered.update(blocks[best_site])
    return selected
