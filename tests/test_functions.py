import math
from datetime import date, datetime

from pyspark.sql import functions as F

from shockframe.functions import dates, numbers, text
from shockframe.workspace import create_small_df


def assert_column_function_results(spark, column_fn, data_type, cases):
    df = create_small_df(spark, [(value,) for value, _ in cases], f"given {data_type}")
    assert [row[0] for row in df.select(column_fn(F.col("given"))).collect()] == [
        expected for _, expected in cases
    ]


def test_parse_compact_date_requires_valid_eight_digit_date(spark):
    valid = ["20240115T083000Z", "20240115", "20240115T99"]
    invalid = [
        "20240230T000000Z",
        "2024-01-15",
        "2024115",
        "202401155",
        " 20240115",
        "20240115\n",
        "",
        None,
    ]
    cases = [(value, date(2024, 1, 15)) for value in valid] + [
        (value, None) for value in invalid
    ]
    assert_column_function_results(spark, dates.parse_compact_date, "string", cases)


def test_parse_iso_date_ignores_trailing_text(spark):
    cases = [
        ("2024-01-01T23:30:00-05:00", date(2024, 1, 1)),
        ("2024-02-29 nonsense", date(2024, 2, 29)),
        ("2023-02-29", None),
        ("2024-1-1", None),
        (" 2024-01-01", None),
        (None, None),
    ]
    assert_column_function_results(spark, dates.parse_iso_date, "string", cases)


def test_parse_timestamp_ntz_drops_time_zone(spark):
    cases = [
        ("2024-01-01T23:30:00-05:00", datetime(2024, 1, 1, 23, 30)),
        ("2024-01-01 17:00:00Z", datetime(2024, 1, 1, 17)),
        ("2024-01-01", datetime(2024, 1, 1)),
        ("2024-03-10T02:30:00", datetime(2024, 3, 10, 2, 30)),
        ("2024-01-01T24:00:00", None),
        ("2024-01-01T10:00", None),
        ("2024-01-01T10:00:00.5", None),
        ("2024-02-30T10:00:00", None),
    ]
    assert_column_function_results(spark, dates.parse_timestamp_ntz, "string", cases)


def test_epoch_seconds_preserves_order_across_dst_gap(spark):
    timestamps = ["2024-03-10 02:30:00", "2024-03-10 03:15:00.000001"]
    cases = [
        (ts, (datetime.fromisoformat(ts) - datetime(1970, 1, 1)).total_seconds())
        for ts in timestamps
    ]
    assert_column_function_results(
        spark,
        lambda col: dates.epoch_seconds(col.cast("timestamp_ntz")),
        "string",
        cases,
    )


def test_numeric_functions_return_null_for_invalid_input(spark):
    cases = [
        (math.nan, None),
        (math.inf, None),
        (-math.inf, None),
        (None, None),
        (-2.0, -2.0),
    ]
    assert_column_function_results(spark, numbers.finite_or_null, "double", cases)
    assert_column_function_results(
        spark, numbers.reciprocal, "double", [(0.0, None), (4.0, 0.25)]
    )
    assert_column_function_results(
        spark,
        numbers.binary_label,
        "double",
        [(0.0, 0), (1.0, 1), (0.5, None), (1e30, None)],
    )


def test_double_array_round_trips_without_precision_loss(spark):
    values = [0.1, -1 / 3, 5e-324, 1.7976931348623157e308, math.inf]
    assert spark.range(1).select(numbers.double_array(values)).first()[0] == values


def test_split_trimmed_words_strips_only_ascii_punctuation(spark):
    cases = [
        ("(Sell-off!) a “quoted”　x, isn't :-)", ["Sell-off", "“quoted”", "isn't"]),
        ("📉 📉📉 .é.", ["📉📉"]),
        (" \n", []),
        (None, None),
    ]
    assert_column_function_results(spark, text.split_trimmed_words, "string", cases)


def test_is_blank_and_is_upper_case_handle_unicode(spark):
    assert_column_function_results(
        spark,
        text.is_blank,
        "string",
        [(None, True), ("", True), ("\t ", True), (" .", False)],
    )
    assert_column_function_results(
        spark,
        text.is_upper_case,
        "string",
        [("ÉLAN-2", True), ("ÉLANß", False), ("42", False)],
    )
