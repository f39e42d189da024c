"""Value tests of the column functions on small rows built here, odd ones included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.functions import dates, money, text


def one_column(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def apply(spark, fn, values, type_name="string"):
    df = one_column(spark, values, type_name)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


@pytest.mark.parametrize(
    "raw, expected",
    [
        (" Order ID ", "Order_ID"),
        ("Price (USD)", "Price_USD"),
        ("a  b", "a__b"),
        ("Sub-Category", "Sub-Category"),
        ("{x=1;y,2}", "x1y2"),
        ("Phone\n(Main)", "PhoneMain"),
        ("Email;Work", "EmailWork"),
    ],
)
def test_sanitize_header(spark, raw, expected):
    assert text.sanitize_header(raw) == expected
    assert apply(spark, text.sanitize_header_col, [raw]) == [expected]


def test_clean_text_letters_and_digits(spark):
    values = ["  aNN   lee ", "o'neil-SMITH", "ma9ry 42", "José", "@@!", None]
    assert apply(spark, text.clean_text, values) == ["Ann Lee", "O Neil Smith", "Ma Ry", "Jos", "", None]
    keep = apply(spark, lambda c: text.clean_text(c, keep_digits=True), values)
    assert keep == ["Ann Lee", "O Neil Smith", "Ma9ry 42", "Jos", "", None]


def test_title_case_keeps_punctuation_and_spacing(spark):
    values = ["  aNN   lee ", "o'neil-SMITH", "@@!", None]
    assert apply(spark, text.title_case, values) == ["Ann   Lee", "O'neil-smith", "@@!", None]


def test_clean_phone(spark):
    # Made-up phone numbers covering each validation branch.
    cases = {
        "(212)555-0100": "(212)555-0100",
        " 555-0100 ": " 555-0100 ",
        "555-010": None,
        "555-0100x12": "555-0100x12 x12",
        "555-0100X7": "555-0100X7 x7",
        "123x4567": "123x4567 x4567",
        "555-0100 ext 9": "555-0100 ext 9",
        "#ERROR! 5550100": None,
        "nan": None,
        "": None,
        "   ": None,
        None: None,
    }
    assert apply(spark, text.clean_phone, list(cases)) == list(cases.values())


def test_phone_reasons_and_extension(spark):
    values = ["#ERROR!", "  ", None, "12345", "5550100x12", "555-0100"]
    assert apply(spark, text.phone_reject_reason, values) == [
        "error_marker", "blank", "blank", "too_short", None, None,
    ]
    assert apply(spark, text.phone_extension, values) == [None, None, None, None, "12", None]
    assert apply(spark, text.digit_count, values) == [0, 0, 0, 5, 9, 7]


def test_parse_dmy(spark):
    good = {"21/8/2016": dt.date(2016, 8, 21), "01/02/2017": dt.date(2017, 2, 1), "29/2/2016": dt.date(2016, 2, 29)}
    bad = ["31/2/2017", "8/21/2016", "2017-02-01", "1/2/17", " 1/2/2017", "1/2/2017 ", "1/2/2017 10:00", "", None]
    assert apply(spark, dates.parse_dmy, list(good)) == list(good.values())
    assert apply(spark, dates.parse_dmy, bad) == [None] * len(bad)


def test_round_cents_reads_shortest_text(spark):
    values = [1.005, -1.005, 0.285, 0.125, 7.6049999999999995, float("nan"), None]
    assert apply(spark, money.round_cents, values, "double") == [1.01, -1.01, 0.29, 0.13, 7.6, None, None]


def test_total_cents_is_exact(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (None,), (float("nan"),)], "p double")
    assert df.agg(money.total_cents("p")).first()[0] == 0.3
    empty = spark.createDataFrame([(None,)], "p double")
    assert empty.agg(money.total_cents("p")).first()[0] is None


def test_parse_price(spark):
    values = ["12.50", "$1,234.50", "12.5 USD", " 7 ", "n/a", "1,23.4", "$", None]
    expected = [Decimal("12.50"), Decimal("1234.50"), Decimal("12.50"), Decimal("7.00"), None, None, None, None]
    assert apply(spark, money.parse_price, values) == expected


def test_serial_to_timestamp(spark):
    df = spark.createDataFrame(
        [(1.0, False), (59.0, False), (60.0, False), (61.0, False), (45000.5, False), (45000.0, True), (0.25, False)],
        "s double, f boolean",
    )
    got = [r[0] for r in df.select(dates.serial_to_timestamp("s", "f")).collect()]
    assert got == [
        dt.datetime(1900, 1, 1),
        dt.datetime(1900, 2, 28),
        dt.datetime(1900, 2, 28),
        dt.datetime(1900, 3, 1),
        dt.datetime(2023, 3, 15, 12, 0),
        dt.datetime(2027, 3, 16),
        dt.datetime(1899, 12, 30, 6, 0),
    ]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    assert df.select(dates.utc_date("t")).first()[0] == dt.date(2024, 1, 1)


def test_exact_medians_match_brute_force(spark):
    import random
    import statistics

    from salesmart.operators.quantiles import exact_medians

    rng = random.Random(5)
    # Made-up groups: an odd count, an even count, a single value, many repeats, a NULL group and NaN/NULL values.
    rows = [("a", float(v)) for v in [5, 1, 3]]
    rows += [("b", float(v)) for v in [4, 1, 3, 2]]
    rows += [("c", 7.25)]
    rows += [("d", float(rng.choice([1, 2, 2, 3, 9]))) for _ in range(301)]
    rows += [(None, float(v)) for v in [10, 20]]
    rows += [("e", None), ("e", float("nan")), ("e", 1.5)]
    rows += [("f", rng.uniform(-100, 100)) for _ in range(1000)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_medians(df, "g", "v", partitions=7).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        values = [v for k, v in rows if k == g and v is not None and v == v]
        expected[g] = statistics.median(values)
    assert set(got) == set(expected)
    for g, m in expected.items():
        assert abs(got[g] - m) < 1e-9, g
