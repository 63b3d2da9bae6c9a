"""Predict a request's province from its position.

Provinces are geographic regions, so the model is a lookup table of grid cells at several zoom levels,
each labelled with the most common province in its training rows. Prediction uses the finest cell with
enough rows. Coarse cells cover sparse areas, fine cells resolve borders, and majority voting
tolerates a few mislabelled rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.functions.geo import CELL_COLUMNS, grid_cell, has_valid_coordinates
from waypost.runtime.checkpoints import checkpoint
from waypost.runtime.skew import Lookup

# Each zoom level has 2^zoom cells per degree. At the coarsest level, a single cell covers the globe.
ZOOMS = (5, 3, 0, -2, -9)
BASELINE_ZOOMS = (0, -9)
# Cells smaller than one degree need this many agreeing rows to override coarser cells.
_MIN_VOTES = 3
_HOLDOUT_MODULUS = 5


def _cell_id_at_zoom(zoom: int) -> Column:
    """Return the id of the cell at ``zoom`` that contains the row's finest cell. Ids are unique across zoom levels."""
    max_zoom = max(ZOOMS)
    y, x = (
        F.shiftright(F.col(axis) + (256 << max_zoom), max_zoom - zoom)
        for axis in CELL_COLUMNS
    )
    return (y * (1 << 20) + x) * 32 + (max_zoom - zoom)


def fit_province_map(training: DataFrame) -> DataFrame:
    """Build the ``cell, province`` table from points with valid coordinates and a province. Ties break lexicographically."""
    votes = (
        training.withColumns(grid_cell(1 << max(ZOOMS)))
        .groupBy(*CELL_COLUMNS, "province")
        .count()
    )
    cell_id_by_zoom = F.create_map(
        *(expr for zoom in ZOOMS for expr in (F.lit(zoom), _cell_id_at_zoom(zoom)))
    )
    return (
        votes.select(
            F.explode(cell_id_by_zoom).alias("zoom", "cell"), "province", "count"
        )
        .groupBy("zoom", "cell", "province")
        .agg(F.sum("count").alias("votes"))
        .filter((F.col("zoom") <= 0) | (F.col("votes") >= _MIN_VOTES))
        .groupBy("cell")
        .agg(F.min(F.struct(-F.col("votes"), "province"))["province"].alias("province"))
    )


def predict_province(
    points: DataFrame,
    model: Lookup,
    output_col: str = "predicted_province",
    zooms: Sequence[int] = ZOOMS,
) -> DataFrame:
    """Add ``output_col`` with the province of each point's finest cell in the model. Expects valid coordinates."""
    df = points.withColumns(
        {**grid_cell(1 << max(ZOOMS)), output_col: F.lit(None).cast("string")}
    )
    for zoom in sorted(zooms, reverse=True):
        df = model.renamed(province="_guess").join_to(
            df.withColumn("cell", _cell_id_at_zoom(zoom)), ["cell"], "left"
        )
        df = df.withColumn(output_col, F.coalesce(output_col, "_guess")).drop("_guess")
    return df.select(*points.columns, output_col)


@dataclass(frozen=True)
class ProvinceEvaluation:
    """The fitted ``model``, its ``predictions``, and its ``accuracy`` compared with a one-degree grid baseline."""

    model: DataFrame
    predictions: DataFrame
    accuracy: DataFrame


def train_and_evaluate_province_model(points: DataFrame) -> ProvinceEvaluation:
    """Train on 80% of the requests with a province, then predict the 20% holdout and the requests without one."""
    is_held_out = F.col("province").isNotNull() & (
        F.col("request_id") % _HOLDOUT_MODULUS == 0
    )
    valid_points = checkpoint(
        points.filter(has_valid_coordinates())
        .drop("ts", "device_id")
        .withColumn("held_out", is_held_out)
    )
    is_training = F.col("province").isNotNull() & ~F.col("held_out")
    model = Lookup(fit_province_map(valid_points.filter(is_training)))

    predicted = predict_province(valid_points.filter(~is_training), model)
    predicted = checkpoint(
        predict_province(predicted, model, "baseline_province", BASELINE_ZOOMS)
    )
    accuracy = predicted.filter("held_out").agg(
        F.count("*").alias("n_held_out"),
        F.avg((F.col("predicted_province") == F.col("province")).cast("int")).alias(
            "accuracy"
        ),
        F.avg((F.col("baseline_province") == F.col("province")).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    return ProvinceEvaluation(
        model.table,
        predicted.select("request_id", "held_out", "predicted_province"),
        accuracy,
    )
