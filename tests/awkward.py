"""Generate a small set of input tables covering many edge cases.

All data is synthetic, including the malformed lines and invalid values.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from waypost.sources.tables import SCHEMAS

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
INVALID_COORDINATES = [
    None,
    "",
    " ",
    "NaN",
    "Infinity",
    "N/A",
    "47,3051",
    "51.20°N",
    "1000",
    "1e999",
    "1.5f",
    "0x1p3",
    "١٢",
    "1 2",
]
CITY_VARIANTS = [
    "Zoé",
    "ZOÉ",
    "Zoe\u0301",
    " zoé\t",
    "Ulm",
    'Say "hi", Ulm',
    "",
    " ",
    None,
]
START_DATE = datetime(2025, 3, 3)
CSV_HEADER = "_ID,Time,Device,Country,Province,City,Latitude,Longitude,Agent"

POIS = [
    ("P9", "0", "0"),
    ("P10", "0", "0"),
    ("P11", " 0.0", "-0"),
    ("P2", "2", "0"),
    ("P3", "1", "1.5"),
    ("Pé", "-17", "179.875"),
    ("P5", "-17", "-179.5"),
    ("lonely", "60", "60"),
    ("unvisited", "-70", "20"),
    ("off_globe", "95", "200"),
    ("junk", "N/A", "3"),
    ("null", None, None),
]


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every input table to ``folder`` as Parquet. Tables that are not provided are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, ARROW_TYPES[sql_type])
            for column, sql_type in map(str.split, ddl.split(","))
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def _random_position(rng: random.Random) -> tuple[str | None, str | None]:
    draw = rng.random()
    if draw < 0.33:
        return "2.03125", "0"
    if draw < 0.38:
        return rng.choice(
            [
                (rng.choice(INVALID_COORDINATES), "1"),
                ("1", rng.choice(INVALID_COORDINATES)),
            ]
        )
    if draw < 0.42:
        return rng.choice(
            [
                ("-0", "0."),
                ("1", "-1"),
                ("999", "999"),
                ("-17", "-179.99"),
                ("90", "180"),
                ("9", "-30"),
            ]
        )
    stddev = rng.choice([0.0003, 0.01, 0.02, 0.6])
    centre = rng.choice([(0, 0), (2, 0), (1, 1.5)])
    number_format = rng.choice(["{:.6f}", " {:.4f}", "{:+.5f}\t", "{:.5E}"])
    return tuple(number_format.format(rng.gauss(mean, stddev)) for mean in centre)


def _random_timestamp(rng: random.Random) -> datetime | None:
    if rng.random() < 0.03:
        return None
    if rng.random() < 0.3:
        # Ten-minute steps across the North American and European spring daylight saving time transitions.
        return datetime(2025, 3, rng.choice([9, 30])) + timedelta(
            minutes=10 * rng.randrange(30)
        )
    return START_DATE + timedelta(milliseconds=rng.randrange(28 * 86_400_000))


def _generate_requests(rng: random.Random) -> list[tuple]:
    payloads = [
        (
            _random_timestamp(rng),
            rng.choice([None, 1, 1, 1, 2, rng.randrange(40)]),
            rng.choice(["XA", "XB", None]),
            rng.choice(["North", "South", "", None]),
            rng.choice(CITY_VARIANTS),
            *_random_position(rng),
            rng.choice([None, "", 'Tool/1.0 (a, "b")', "x" * 50]),
        )
        for _ in range(1500)
    ]
    payloads += [
        (START_DATE, 5, "XA", None, None, "60", "60", '""' * 4000),
        (START_DATE, 5, "XA", None, None, "1", "1", None),
        (START_DATE, 5, None, "XA", None, "1", "1", None),
    ]
    payloads += rng.choices(payloads, k=100) + payloads[:1] * 200
    rows = [
        (request_id, *payload)
        for request_id, payload in zip(rng.sample(range(9000), len(payloads)), payloads)
    ]
    rows += rng.choices(rows, k=60)
    rng.shuffle(rows)
    return rows


def _format_csv_line(row: tuple) -> str:
    cells = ["" if cell is None else str(cell) for cell in row]
    return ",".join(
        '"' + cell.replace('"', '""') + '"' if set(cell) & set(',"') else cell
        for cell in cells
    )


def _generate_request_lines(rng: random.Random, requests: list[tuple]) -> list[tuple]:
    existing_rows = [
        (rng.choice([row[0], 1, 99_999]), *row[1:]) for row in requests[:150]
    ]
    new_rows = [
        (
            i % 50,
            _random_timestamp(rng),
            7,
            "XA",
            "North",
            rng.choice(CITY_VARIANTS),
            *_random_position(rng),
            "a",
        )
        for i in range(300)
    ]
    timestamps = [
        "0000-01-01 00:00:00",
        "0001-01-01 00:00:00",
        "2025-02-30 10:00:00",
        "2025-03-03 24:00:00",
        "2025-03-03",
    ]
    timestamps += [
        "2025-03-03 23:59:60",
        " 2025-03-09 02:30:00.5 ",
        "2025-03-03 00:00:00.1234567",
        "2025-03-03T01:00:00",
    ]
    malformed_lines = [
        None,
        "",
        " \t\r",
        "1,2",
        ",,,,,,,,",
        "1,,,,,,0,0,a,b",
        CSV_HEADER,
    ]
    malformed_lines += ['1,,,,,a"b,0,0,', '1,,,,,"a"b,0,0,', '1,,,,,,0,0,"open']
    malformed_lines += [
        "-1,,,,,,0,0,",
        "1" * 19 + ",,,,,,0,0,",
        '" 12 ",,1e3,"",,,"0",0,\r',
        "7,,,,,,-70,21,a\rb\r\r",
    ]
    files = {
        1: [
            CSV_HEADER,
            *map(_format_csv_line, existing_rows),
            *malformed_lines,
            *(f"3,{timestamp},4,,,,1,1," for timestamp in timestamps),
        ],
        2: [
            " " + CSV_HEADER.replace(",", " , ") + "\r",
            *(_format_csv_line(row) + "\r" for row in new_rows + existing_rows[:20]),
        ],
        3: [
            'Longitude,Extra," _ID",Latitude,time',
            "0.5,x,8,1.5,2025-03-03 00:00:00",
            "5,x,8,40,",
        ],
        4: ["_ID,Latitude,Longitude,City, City", "1,0,0,a,a", ""],
        5: ["_ID,Lat,Longitude", "1,0,0"],
        6: [None, "1,0,0"],
        7: [CSV_HEADER],
        8: ['_ID,Latitude,Longitude,a"b', "1,0,0,x"],
        -9: ["_ID,Latitude,Longitude,Agent", '2,30,30,"' + 'a"",' * 3000 + '"'],
    }
    lines = [
        (file_id, line_no, line)
        for file_id, file_lines in files.items()
        for line_no, line in enumerate(file_lines, 1)
    ]
    return [
        *lines,
        (10, 2, "_ID,Latitude,Longitude"),
        (10, 3, "1,50,50"),
        (3, 0, "9,x,1,-9,"),
        (3, 10**9, "8,x,1,-8,"),
    ]


def _generate_catalog(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    chained_pois = [(f"C{i}", f"{0.5 + i * 0.00009:.5f}", "0.5") for i in range(30)]
    catalog = (
        [(f"V{i}", *_random_position(rng)) for i in range(700)] + chained_pois + POIS
    )
    operations = ["upsert"] * 6 + ["delete"] * 3 + ["Upsert", None]
    changes = [
        (
            i,
            _random_timestamp(rng),
            rng.choice(["V1", None, *(f"V{rng.randrange(800)}" for _ in range(4))]),
            rng.choice(operations),
        )
        + _random_position(rng)
        for i in range(500)
    ]
    return catalog, changes + rng.choices(changes, k=30)


def _generate_graph(rng: random.Random) -> tuple[list[tuple], list[tuple], list[tuple]]:
    edges, questions = [], []
    for workflow_id in range(24):
        names = [f"{workflow_id}.{i}" for i in rng.sample(range(5, 30), 8)]
        for i, name in enumerate(names[1:], 1):
            edges += [
                (prerequisite, name)
                for prerequisite in rng.sample(
                    names[:i], min(i, rng.choice([1, 1, 2, 3]))
                )
            ]
        edges += [
            (rng.choice(names), rng.choice(names)) for _ in range(workflow_id % 3 * 2)
        ]
        edges += [("root", names[0])] * (workflow_id % 2)
        questions += [
            (names[0], names[-1]),
            (names[0], names[3]),
            *(tuple(rng.choices(names, k=2)) for _ in range(3)),
        ]
    edges += [(f"step {i}", f"step {i + 1}") for i in range(16)]
    edges += [(f"ring{i}", f"ring{(i + 1) % 9}") for i in range(9)]
    edges += [
        ("ring4", "bridge"),
        ("bridge", "0815"),
        ("0815", "815"),
        ("815", "0815"),
        ("self", "self"),
        ("a-", "é"),
    ]
    questions += [
        ("step 0", "step 16"),
        ("ring1", "ring0"),
        ("ring2", "815"),
        ("self", "self"),
        ("lone", "lone"),
    ]
    questions += [
        (" step 3\t", "step 5\n"),
        ("step 3", "step 5"),
        (None, "é"),
        ("", " "),
        ("ghost", "root"),
        ("é", "a-"),
    ]

    tasks = sorted(
        {task for edge in edges for task in edge}
        | {"lone", "e\u0301", "\U0001f600", "\uffee"}
    )
    task_lists = [
        ",".join(tasks[:150]) + "\n",
        " , ".join(tasks[100:]) + ",",
        "root,root",
        None,
        "",
        " ,\r\n",
    ]
    lines = [
        rng.choice(["{}->{}", " {} -> {}\r"]).format(*edge)
        for edge in edges + rng.choices(edges, k=20)
    ]
    lines += [
        None,
        "",
        " \r",
        "root",
        "root->",
        "->",
        "root->é->root",
        "ghost->root",
        "root->ghost",
        "x->y",
        "x->y",
    ]
    lines += ["\U0001f600->\uffee", "\uffee->\U0001f600"]
    rng.shuffle(lines)
    return (
        list(enumerate(task_lists)),
        list(enumerate(lines)),
        [(i, *pair) for i, pair in enumerate(questions)],
    )


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    requests = _generate_requests(rng)
    return {
        "requests": requests,
        "request_lines": _generate_request_lines(rng, requests),
        "pois": POIS,
        **dict(zip(("poi_catalog", "poi_changes"), _generate_catalog(rng))),
        **dict(
            zip(("task_lists", "relation_lines", "questions"), _generate_graph(rng))
        ),
    }
