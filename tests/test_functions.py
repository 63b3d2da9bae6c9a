import math
from datetime import datetime
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tests.awkward import INVALID_COORDINATES
from waypost.functions.clock import epoch_hour, hour_start
from waypost.functions.csv_fields import (
    is_well_formed,
    extract_leading_fields,
    unquoted,
)
from waypost.functions.geo import parse_coordinate
from waypost.functions.normal import normal_cdf
from waypost.functions.orderings import factorial, orderings
from waypost.functions.text import parse_identifier, parse_time, trim_padding

VALUE = "value"


def evaluate(spark, data_type, values, expression):
    df = spark.createDataFrame([(value,) for value in values], f"{VALUE} {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def assert_maps(spark, data_type, expression, expected):
    assert (
        dict(zip(expected, evaluate(spark, data_type, expected, expression)))
        == expected
    )


def test_parse_coordinate_accepts_only_decimals_below_1000(spark):
    valid = {
        "4.5": 4.5,
        " \t4.50\r\n": 4.5,
        "+.5": 0.5,
        "5.": 5.0,
        "-4.5E1": -45.0,
        "999.9": 999.9,
        "1e-999": 0.0,
    }
    assert_maps(
        spark,
        "STRING",
        parse_coordinate(F.col(VALUE)),
        {**valid, **dict.fromkeys([*INVALID_COORDINATES, ".", "\f1"])},
    )


def test_parse_coordinate_normalizes_negative_zero(spark):
    (zero,) = evaluate(spark, "STRING", ["-0.0"], parse_coordinate(F.col(VALUE)))
    assert math.copysign(1, zero) == 1


def test_trim_padding_removes_only_spaces_tabs_and_line_breaks(spark):
    assert_maps(
        spark,
        "STRING",
        trim_padding(VALUE),
        {" \ta b\r\n": "a b", " a\f": " a\f", None: None},
    )


def test_parse_identifier_accepts_up_to_18_digits(spark):
    expected = {
        " 007 ": 7,
        "9" * 18: 10**18 - 1,
        **dict.fromkeys(["1" * 19, "-1", "+1", "1.0", "", "١"]),
    }
    assert_maps(spark, "STRING", parse_identifier(VALUE), expected)


def test_parse_time_returns_null_for_invalid_timestamps(spark):
    valid = {" 2024-02-29 23:59:59.5 ": datetime(2024, 2, 29, 23, 59, 59, 500_000)}
    invalid = [
        "2025-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "2025-03-03 24:00:00",
        "2025-3-3 1:00:00",
        "2025-03-03",
    ]
    assert_maps(spark, "STRING", parse_time(VALUE), {**valid, **dict.fromkeys(invalid)})


def test_hour_truncation_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 11, 2, 1, 59),
        datetime(1969, 12, 31, 23, 1),
    ]
    assert_maps(
        spark,
        "TIMESTAMP_NTZ",
        hour_start(epoch_hour(VALUE)),
        {ts: ts.replace(minute=0) for ts in timestamps},
    )


def test_normal_cdf_matches_erf_reference(spark):
    z_scores = [i / 10 for i in range(-100, 101)] + [1e300, -1e300]
    expected = [(1 + math.erf(z / math.sqrt(2))) / 2 for z in z_scores]
    *actual, null_result = evaluate(
        spark, "DOUBLE", [*z_scores, None], normal_cdf(F.col(VALUE))
    )
    assert actual == pytest.approx(expected, abs=1e-14)
    assert null_result is None


def test_factorial_overflows_to_infinity(spark):
    expected = {
        0: 1.0,
        6: 720.0,
        170: float(math.factorial(170)),
        171: math.inf,
        10**12: math.inf,
    }
    assert_maps(spark, "BIGINT", factorial(F.col(VALUE)), expected)


def test_orderings_lists_each_permutation_once(spark):
    (actual,) = evaluate(
        spark, "ARRAY<STRING>", [list("abcd")], orderings(F.col(VALUE))
    )
    assert sorted(actual) == [",".join(order) for order in permutations("abcd")]


def test_csv_lines_are_parsed_strictly(spark):
    fields = extract_leading_fields(F.col(VALUE))
    parsed = F.when(is_well_formed(F.col(VALUE), fields), F.transform(fields, unquoted))
    valid = {
        "": [""],
        'a,,"b,""c""", d': ["a", "", 'b,"c"', " d"],
        '"' + '""' * 100_000 + '"': ['"' * 100_000],
    }
    assert_maps(
        spark,
        "STRING",
        parsed,
        {**valid, **dict.fromkeys(['a"b', '"a" ,b', ' "a"', 'a,"b', '"'])},
    )
