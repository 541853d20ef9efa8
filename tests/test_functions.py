from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from marginbook.functions import csv_text, money, times
from tests.support import records

MAX_DECIMAL = "99999999999999999999.999999999999999999"


def apply_to_values(spark, func, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [
        row["result"]
        for row in records(df.select(func(F.col("value")).alias("result")))
    ]


def test_valid_timestamps_parse_to_utc(spark):
    expected = {
        "2023-05-17T08:30:12.345Z": datetime(2023, 5, 17, 8, 30, 12, 345000),
        "  2023-05-17 08:30:12 ": datetime(2023, 5, 17, 8, 30, 12),
        "2023-03-12T02:30:00.000001": datetime(2023, 3, 12, 2, 30, 0, 1),
        "2024-01-01T01:00:00+05:30": datetime(2023, 12, 31, 19, 30),
        "2024-02-29T23:00:00-02:00": datetime(2024, 3, 1, 1),
    }
    assert apply_to_values(spark, times.read_time, expected) == list(expected.values())


def test_invalid_timestamps_parse_to_null(spark):
    texts = [None, "", "now", "2023-05-17", "2023-05-17T08:30", "2023-5-17T08:30:12"]
    texts += ["٢٠٢٣-05-17 08:30:12", "0000-01-01T00:00:00Z"]
    texts += ["2023-02-29T08:30:12Z", "2023-05-17T24:00:00Z", "2023-05-17T08:30:60Z"]
    texts += [
        "2023-05-17T08:30:12.1234567Z",
        "2023-05-17T08:30:12Z\n",
        "2023-05-17T08:30:12+0200",
    ]
    assert apply_to_values(spark, times.read_time, texts) == [None] * len(texts)


def test_timestamps_are_floored_and_formatted_in_utc(spark):
    def floor_and_format(text):
        return times.time_text(times.floor_time(times.read_time(text), times.MINUTE))

    texts = ["2023-03-12T05:30:59.999Z", "1969-12-31T23:59:59.5Z"]
    assert apply_to_values(spark, floor_and_format, texts) == [
        "2023-03-12 05:30:00",
        "1969-12-31 23:59:00",
    ]


def test_period_includes_entire_end_date(spark):
    texts = [
        "2022-12-31T23:59:59.999999Z",
        "2023-01-01T00:00:00Z",
        "2023-12-31T23:59:59.999999Z",
    ]
    texts += ["2023-12-31T23:00:00-01:00", None]

    def evaluate_contains(period):
        return apply_to_values(
            spark, lambda text: period.contains(times.read_time(text)), texts
        )

    assert evaluate_contains(times.Period.year(2023)) == [
        False,
        True,
        True,
        False,
        None,
    ]
    assert evaluate_contains(times.Period(date.min, date.max)) == [
        True,
        True,
        True,
        True,
        None,
    ]


def test_valid_numbers_parse_with_half_up_rounding(spark):
    expected = {
        " +2.5E+01 ": "25",
        "5e-05": "0.00005",
        ".5": "0.5",
        "-7.": "-7",
        "0.00000000005": "0.0000000001",
        "-0.00000000005": "-0.0000000001",
        "9999999999.9999999999": "9999999999.9999999999",
        "0e99": "0",
        "1e-999999999": "0",
    }
    numbers = apply_to_values(
        spark, lambda text: money.read_number(text, money.SIZE_TYPE), expected
    )
    assert numbers == [Decimal(text) for text in expected.values()]


def test_invalid_numbers_parse_to_null(spark):
    texts = [None, "", ".", "NaN", "1,204.50", "−1", "1e", "0x10", "1d", "\t1", "٣"]
    texts += ["1e20", "1e999999999"]
    assert apply_to_values(spark, money.read_number, texts) == [None] * len(texts)


def test_decimals_format_at_full_precision_without_exponent(spark):
    texts = ["0", "100", "-0.00005", "0.000000000000000001", MAX_DECIMAL]
    assert (
        apply_to_values(
            spark, lambda text: money.format_decimal(money.read_number(text)), texts
        )
        == texts
    )


def test_decimal_arithmetic_preserves_precision(spark):
    epsilon = F.lit(Decimal("0.000000000000000001")).cast(money.MONEY_TYPE)

    def evaluate(func, text):
        def apply_and_format(value):
            return money.format_decimal(func(money.read_number(value)))

        return apply_to_values(spark, apply_and_format, [text])[0]

    assert (
        evaluate(lambda value: money.add(value, epsilon), "1") == "1.000000000000000001"
    )
    large_prefix = "98765432109876543210.00000000000000000"
    assert (
        evaluate(lambda value: money.add(value, epsilon), f"{large_prefix}1")
        == f"{large_prefix}2"
    )
    assert (
        evaluate(lambda value: money.subtract(value, epsilon), f"-{large_prefix}1")
        == f"-{large_prefix}2"
    )
    assert evaluate(money.absolute, f"-{large_prefix}1") == f"{large_prefix}1"
    assert (
        evaluate(lambda value: money.subtract(value, epsilon), "1")
        == "0.999999999999999999"
    )
    assert (
        evaluate(lambda value: money.subtract(value, F.lit(1)), "9e19")
        == "89999999999999999999"
    )
    assert evaluate(money.negate, MAX_DECIMAL) == f"-{MAX_DECIMAL}"
    assert evaluate(money.negate, f"-{MAX_DECIMAL}") == MAX_DECIMAL


def test_notional_value_is_exact_for_position_above_max_fill_size(spark):
    price = F.lit(Decimal("0.00000003")).cast(money.PRICE_TYPE)
    position = Decimal("-500000000000000.50000001")
    values = apply_to_values(
        spark,
        lambda size: money.notional_value(size, price),
        [position],
        "decimal(38,8)",
    )
    assert values == [position * Decimal("0.00000003")]


def test_split_fields_enforces_strict_quoting(spark):
    expected = {
        "a,,c,": ["a", "", "c", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        '""""': ['"'],
        'a"b,c': None,
        '"a"b,c': None,
        ' "a"': None,
        'a,"b': None,
        '"' + 'x""' * 50_000 + '"' + ",y" * 50_000: ['x"' * 50_000] + ["y"] * 50_000,
    }
    assert apply_to_values(spark, csv_text.split_fields, expected) == list(
        expected.values()
    )


def test_join_and_split_fields_round_trip(spark):
    rows = [["a", "", "c"], ['"', ",", "line\r\nbreak"], [""], ["", ""]]

    def round_trip(fields):
        return csv_text.split_fields(csv_text.join_fields(fields))

    assert apply_to_values(spark, round_trip, rows, "array<string>") == rows
