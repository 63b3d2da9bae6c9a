"""Test queries on small synthetic tables against results computed by hand from each query's specification."""

import math
from datetime import datetime, timedelta
from functools import partial

import pytest

from tests.awkward import write_tables
from tests.support import assert_same_rows, to_rows, run_concurrently
from waypost.plans.listing import discover_queries

MONDAY = datetime(2025, 3, 3)
KM_PER_DEGREE = 6371 * math.pi / 180


def request(latitude, longitude, hour=0, device=None, country=None, city=None):
    ts = None if hour is None else MONDAY + timedelta(hours=hour)
    return ts, device, country, None, city, str(latitude), str(longitude)


def log(*requests):
    """Build request rows with IDs starting at 1 and unique user agents, so that none are duplicates."""
    return [
        (request_id, *fields, f"agent {request_id}")
        for request_id, fields in enumerate(requests, 1)
    ]


def places(**positions):
    return [
        (poi_id, str(latitude), str(longitude))
        for poi_id, (latitude, longitude) in positions.items()
    ]


# s branches into a and b, which merge at m. m reaches g both directly and via n. n depends on x, and s depends on r.
# In a separate component, c1 and c2 form a cycle that blocks z.
RELATIONS = "r->s s->a s->b a->m b->m m->g m->n n->g x->n c1->c2 c2->c1 c2->z c1->z s->a".split()
WORKFLOW = {
    "task_lists": [(1, "r,s,a,b,m,n,g,x,c1,c2,z,lone")],
    "relation_lines": list(enumerate(RELATIONS)),
    "questions": [(1, "s", "g"), (2, "g", "lone"), (3, "ghost", "g"), (4, "lone", "z")],
}
COORDINATE_FORMAT_VARIANTS = log(
    *map(request, [" 4.50", "4.5", "4.5", "N/A", ""], [1] * 5, [0, 0, 1, None, None])
)
CITIES = [(3, "Zoé"), (3, " ZOÉ"), (0.5, "Zoe\u0301"), (2, "zoé"), (2, " ")]
AUDIENCES = [(1, 2, 2), (1, 2, 3), (3,), (4, None)]
CSV_LINES = [
    "_ID,Latitude,Longitude",
    ",3,4",
    "7,3,4",
    "007,3,4",
    "a1,x,0",
    ",0,1",
    "cut",
]

EXAMPLES = {
    "path_vertices": (
        WORKFLOW,
        [
            (1, f"s,{fork},m,g", stop_no, task)
            for fork in "ab"
            for stop_no, task in enumerate([fork, "m", "g"], 1)
        ],
    ),
    "prerequisite_orderings": (
        WORKFLOW,
        [
            ("a", "s"),
            ("b", "s"),
            ("m", "a,b"),
            ("m", "b,a"),
            ("g", "m,n"),
            ("g", "n,m"),
        ],
    ),
    "direct_prerequisites": (
        {
            "task_lists": [(1, "P9,P10,t,lone")],
            "relation_lines": list(enumerate(["P9->t", "P10->t", "t->t", "P9->t"])),
        },
        [
            ("t", "P10,P9,t", 3, 1),
            ("P9", "", 0, 1),
            ("P10", "", 0, 1),
            ("lone", "", 0, 0),
        ],
    ),
    "unavoidable_tasks": (WORKFLOW, [(1, "m", 2)]),
    "critical_tasks": (
        WORKFLOW,
        [
            (1, task, level, level, 0)
            for task, level in zip("sabmng", (0, 1, 1, 2, 3, 4))
        ]
        + [(1, "x", 0, 2, 2), (2, "lone", 0, 0, 0)],
    ),
    "redundant_relations": (WORKFLOW, [("m", "g", 2), ("c1", "z", 2), ("c2", "z", 2)]),
    "graph_task_levels": (
        WORKFLOW,
        [
            (task, "ok", level)
            for task, level in zip("rxsabmng", (0, 0, 1, 2, 2, 3, 4, 5))
        ]
        + [
            ("lone", "ok", 0),
            ("c1", "on_cycle", None),
            ("c2", "on_cycle", None),
            ("z", "blocked", None),
        ],
    ),
    "dedup_geo_time": (
        {"requests": COORDINATE_FORMAT_VARIANTS},
        [
            (*COORDINATE_FORMAT_VARIANTS[0], 2),
            (*COORDINATE_FORMAT_VARIANTS[2], 1),
            (*COORDINATE_FORMAT_VARIANTS[3], 2),
        ],
    ),
    "min_distance_by_location": (
        {
            "requests": [*COORDINATE_FORMAT_VARIANTS, (6, *request(0, 2), None)],
            "pois": places(A=(1.5, 5), B=(7.5, -3), C=(0, -9)),
        },
        [(4.5, 1.0, 3, 5.0, 2), (0.0, 2.0, 1, math.hypot(1.5, 3), 1)],
    ),
    "label_great_circle": (
        {
            "requests": log(request(0, 179), request(0, 170), request(95, 0)),
            "pois": places(W=(0, -179), E=(0, 170)),
        },
        [
            (1, "W", 2 * KM_PER_DEGREE, True),
            (2, "E", 0.0, False),
            (3, None, None, None),
        ],
    ),
    "label_as_of_request_time": (
        {
            "requests": log(*(request(0, 0, hour) for hour in (0, 1, 2, None))),
            "poi_catalog": places(A=(0, 1), B=(0, 5)),
            "poi_changes": [
                (1, MONDAY + timedelta(hours=1), "A", "upsert", "0", "2"),
                (3, MONDAY + timedelta(hours=2), "A", "delete", None, None),
                (2, MONDAY + timedelta(hours=2), "A", "upsert", "0", "3"),
            ],
        },
        [(1, "A", 1.0), (2, "A", 2.0), (3, "B", 5.0), (4, None, None)],
    ),
    # The circles of A and B overlap; those of B and C are only tangent.
    "poi_circle_overlaps": (
        {
            "requests": log(request(3, 0), request(2, 4), request(1, 7)),
            "poi_catalog": places(A=(0, 0), B=(0, 4), C=(0, 7), idle=(-9, 1)),
        },
        [("A", "B", 3.0, 2.0, 4.0)],
    ),
    "requests_within_radius": (
        {
            "requests": log(
                *(
                    request(0, x, device=device)
                    for x, device in [(0, 1), (0.002, 1), (0.001, None), (0.0021, 2)]
                )
            ),
            "poi_catalog": places(A=(0, 0), B=(0, 0.0035), far=(1, 1)),
        },
        [("A", 3, 1, 0.001), ("B", 2, 2, 0.00145), ("far", 0, 0, None)],
    ),
    "near_duplicate_pois": (
        {
            "poi_catalog": places(
                P9=(0, 0),
                P10=(0, 0.00009),
                P11=(0, 0.00018),
                P12=(0, 0.0003),
                junk=("N/A", 0),
            )
        },
        [
            ("P9", "P10", 3),
            ("P10", "P10", 3),
            ("P11", "P10", 3),
            ("P12", "P12", 1),
            ("junk", "junk", 1),
        ],
    ),
    # Two dense cells are diagonally adjacent. The cell with nine requests is too sparse to connect them to the third.
    "request_hotspots": (
        {
            "requests": log(
                *(
                    request(x / 64, x / 64)
                    for x, n in enumerate((10, 30, 9, 10), -1)
                    for _ in range(n)
                )
            )
        },
        [(-1, -1, 2, 40, -1 / 256, -1 / 256), (2, 2, 1, 10, 2 / 64, 2 / 64)],
    ),
    "choose_new_poi_sites": (
        {
            "requests": log(
                request(0, 0.5),
                *(request(1, x / 8) for x in (8, 8, 8, 9, 10, 10, 10, 11, 11)),
            ),
            "pois": places(A=(0, 0)),
        },
        [(1, 8, 9, 7), (2, 8, 10, 2)],
    ),
    # A has one hourly count of 16 and fifteen of 0 (mean 1, stddev 4). B has two hours with one request each.
    "poi_traffic_spikes": (
        {
            "requests": log(
                *[request(0, 0, 7.5)] * 16, request(9, 9, 0), request(9, 9, 15)
            ),
            "pois": places(A=(0, 0), B=(9, 9)),
        },
        [("A", MONDAY + timedelta(hours=7), 16, 1.0, 4.0)],
    ),
    "poi_robust_density": (
        {
            "requests": log(*(request(0, x) for x in (1, 2, 3, 4, 5, 6, 12, 13))),
            "pois": places(A=(0, 0)),
        },
        [("A", 2.0, 4.0, 6.0, 7, 1, 12.0, 7 / (math.pi * 144))],
    ),
    "top_pois_per_city": (
        {
            "requests": log(
                *(request(0, x, city=city) for x, city in CITIES),
                request(0, 2, country="XA", city="Zoé"),
            ),
            "poi_catalog": places(A=(0, 0), B=(0, 1), C=(0, 2), D=(0, 3)),
        },
        [
            (None, "zoé", 1, "D", 2, 0.4),
            (None, "zoé", 2, "A", 1, 0.2),
            (None, "zoé", 3, "B", 1, 0.2),
        ]
        + [("XA", "zoé", 1, "C", 1, 1.0)],
    ),
    # Device 1's second request is too far from any POI to count, and the gap before its last is too long for a trip.
    "poi_trip_flows": (
        {
            "requests": log(
                *(
                    request(0, x, hour, device=1)
                    for x, hour in [(0, 0), (0.4, 1), (1, 2), (0, 27)]
                ),
                *(
                    request(0, x, hour, device=2)
                    for x, hour in [(0, 0), (1, 0), (0, 24), (2, 25)]
                ),
            ),
            "pois": places(A=(0, 0), B=(0, 1), C=(0, 2)),
        },
        [
            ("A", "B", 2, 2, 3600.0, 2 / 3),
            ("A", "C", 1, 1, 3600.0, 1 / 3),
            ("B", "A", 1, 1, 86400.0, 1.0),
        ],
    ),
    "poi_shared_audience": (
        {
            "requests": log(
                *(
                    request(0, x, device=device)
                    for x, devices in enumerate(AUDIENCES)
                    for device in devices
                )
            ),
            "poi_catalog": places(A=(0, 0), B=(0, 1), C=(0, 2), D=(0, 3)),
        },
        [
            ("A", 1, "B", 2, 2 / 3),
            ("B", 1, "A", 2, 2 / 3),
            ("B", 2, "C", 1, 1 / 3),
            ("C", 1, "B", 1, 1 / 3),
        ],
    ),
    "label_request_files": (
        {
            "request_lines": [
                (1, line_no, line) for line_no, line in enumerate(CSV_LINES, 1)
            ],
            "pois": places(A=(0, 0)),
        },
        [
            (1, 4, "007", 3, "A", 5.0),
            (1, 5, "a1", 1, None, None),
            (1, 6, None, 1, "A", 1.0),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_query(name, data_dir):
        return to_rows(discover_queries()[name](spark, data_dir))

    data_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **tables)
        for name, (tables, _) in EXAMPLES.items()
    }
    return run_concurrently(
        {
            name: partial(run_query, name, data_dir)
            for name, data_dir in data_dirs.items()
        }
    )


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][1])
