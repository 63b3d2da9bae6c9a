"""Streaming alerts for requests that are unusually far from their nearest POI."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.operators.labelling import filter_matched
from waypost.runtime.checkpoints import checkpoint
from waypost.runtime.skew import Lookup
from waypost.sources.request_files import (
    LINE_KEY,
    accepted_requests,
    validate_lines,
    rejected_lines,
)
from waypost.sources.store import Append, TableStore
from waypost.sources.text_files import number_lines
from waypost.streaming.requests import make_labeller
from waypost.streaming.runner import StreamJob


def outlier_alerts(
    scanned_lines: DataFrame, pois: DataFrame, thresholds: DataFrame
) -> StreamJob:
    """Append to ``alerts`` each request that exceeds its POI's distance threshold, or whose POI has none.

    ``scanned_lines`` is a streaming ``scan_lines`` over a directory of CSV files. Rejected lines are
    appended to ``quarantine``.
    """
    label_requests = make_labeller(pois)
    threshold_lookup = Lookup(thresholds.select("poi_id", "threshold"))

    def process_batch(batch: DataFrame, _: TableStore) -> dict[str, Append]:
        validated = checkpoint(validate_lines(number_lines(batch)))
        labelled = threshold_lookup.join_to(
            filter_matched(label_requests(accepted_requests(validated))),
            ["poi_id"],
            "left",
        )
        alerts = labelled.filter(
            F.col("threshold").isNull() | (F.col("distance") > F.col("threshold"))
        )
        return {
            "alerts": Append(
                alerts.select(
                    *LINE_KEY, "request_id", "poi_id", "distance", "threshold"
                )
            ),
            "quarantine": Append(rejected_lines(validated)),
        }

    return StreamJob(scanned_lines, process_batch)
