"""Tests for parsing, money and date column expressions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import at, create_df
from tillhouse.functions.csv_text import field_value, split_fields
from tillhouse.functions.dates import utc_date
from tillhouse.functions.money import money_sum, rounded_mean, rounded_sum
from tillhouse.functions.parsing import parse_date, parse_integer, parse_number
from tillhouse.session import settings

VALID_INTEGERS = {
    "7": 7,
    " +7 ": 7,
    "007": 7,
    "-0": 0,
    "2147483647": 2**31 - 1,
    "-2147483648": -(2**31),
}
INVALID_INTEGERS = [
    "2147483648",
    "2.0",
    "1e2",
    "1,000",
    "7\t",
    "7\n",
    "٧",
    "+",
    " ",
    "1 2",
]
VALID_NUMBERS = {
    "1.50": 1.5,
    ".75": 0.75,
    "3.": 3.0,
    " -1.2E2 ": -120.0,
    "1e-400": 0.0,
    "1e308": 1e308,
}
INVALID_NUMBERS = [
    "NaN",
    "Infinity",
    "inf",
    "1e999",
    "-1e999",
    "1d",
    "1f",
    "0x1p3",
    ".",
    "1e",
    "$1",
    "1,5",
    "\t1",
]
VALID_DATES = {
    "2024-02-29": date(2024, 2, 29),
    " 2024-3-4 ": date(2024, 3, 4),
    "2024-03-04T23:59:59-08:00": date(2024, 3, 4),
    "2024-03-04 at noon": date(2024, 3, 4),
    "2024-03": date(2024, 3, 1),
    "2024 ": date(2024, 1, 1),
    "0001-01-01": date(1, 1, 1),
}
INVALID_DATES = [
    "2023-02-29",
    "2024-13-01",
    "0000-01-01",
    "24-03-04",
    "02024-03-04",
    "+2024-03-04",
    "2024-03 x",
    "2024/3/4",
]


def evaluate(spark, column_func, inputs) -> dict:
    df = create_df(spark, "text string", [(text,) for text in inputs])
    return dict(df.select("text", column_func(F.col("text"))).collect())


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    ("parse", "good", "bad"),
    [
        (parse_integer, VALID_INTEGERS, INVALID_INTEGERS),
        (parse_number, VALID_NUMBERS, INVALID_NUMBERS),
        (parse_date, VALID_DATES, INVALID_DATES),
    ],
)
def test_parses_valid_input_and_returns_null_for_invalid_input(
    spark, ansi, parse, good, bad
):
    expected = good | dict.fromkeys([*bad, None])
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, parse, expected) == expected


def test_splits_csv_lines_into_field_values(spark):
    long_text = 'a"b,' * 20_000
    expected = {
        "a, b ,": ["a", " b ", None],
        '"a,b","",c': ["a,b", None, "c"],
        r'"say \"hi\", ok",x': ['say "hi", ok', "x"],
        r'"ends in \\",a\b,"c\d"': ["ends in \\", r"a\b", r"c\d"],
        '12" pipe,x': ['12" pipe', "x"],
        '"' + long_text.replace('"', '\\"') + '",x': [long_text, "x"],
    }
    assert (
        evaluate(
            spark, lambda line: F.transform(split_fields(line), field_value), expected
        )
        == expected
    )


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_half_cent_rounds_up_regardless_of_partitioning(spark, partitions):
    amounts_df = spark.range(0, 1050, 1, partitions).select(
        F.lit(11.2537).alias("amount")
    )
    assert amounts_df.agg(money_sum("amount"), rounded_sum("amount")).first() == (
        11816.385,
        11816.39,
    )


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([1e300, 1.0], 1e300),
        ([1e-20, 1e-20], 2e-20),
        ([None], None),
        ([0.1, 0.2, None], 0.3),
    ],
)
def test_money_sum_handles_extreme_magnitudes_and_nulls(spark, amounts, total):
    assert (
        create_df(spark, "amount double", zip(amounts))
        .agg(money_sum("amount"))
        .first()[0]
        == total
    )


def test_sum_and_mean_avoid_double_rounding_at_any_magnitude(spark):
    cases = [
        ([6e12], 6e12, 6e12),
        ([2.5e14], 2.5e14, 2.5e14),
        ([100000.0049996], 100000.0, 100000.0),
        ([6e12, 0.0049], 6e12, 3e12),
        ([6e12, 0.005], 6000000000000.01, 3e12),
        ([1.0, 1.01], 2.01, 1.01),
        ([3 * 0.335], 1.01, 1.01),
        ([1e300, 1.0], 1e300, 5e299),
        ([float("inf")], float("inf"), float("inf")),
        ([None], None, None),
    ]
    amounts_df = create_df(
        spark,
        "n int, amount double",
        [(n, amount) for n, case in enumerate(cases) for amount in case[0]],
    )
    rounded_df = amounts_df.groupBy("n").agg(
        rounded_sum("amount"), rounded_mean("amount", F.count("amount"))
    )
    assert sorted(rounded_df.collect()) == [
        (n, *case[1:]) for n, case in enumerate(cases)
    ]


def test_utc_date_ignores_session_time_zone(spark):
    timestamps_df = create_df(
        spark,
        "at timestamp",
        [(at("2025-01-01T00:00:00"),), (at("1969-12-31T23:59:59.5"),)],
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert timestamps_df.select(utc_date("at")).collect() == [
            (date(2025, 1, 1),),
            (date(1969, 12, 31),),
        ]
