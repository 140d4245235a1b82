from datetime import date

from shockframe.operators import reshape, splits, timeline
from shockframe.workspace import create_small_df
from tests.support import collect_column, day, collect_sorted_tuples


def create_series_df(spark, values, value_col="obs_value", series_id=1):
    rows = [
        (
            series_id,
            day(date_or_offset) if isinstance(date_or_offset, int) else date_or_offset,
            value,
        )
        for date_or_offset, value in values.items()
    ]
    return create_small_df(
        spark, rows, f"series_id bigint, obs_date date, {value_col} double"
    )


def test_forward_fill_does_not_backfill_or_cross_series(spark):
    df = create_series_df(spark, dict(enumerate([None, 1, None, 2, None]))).union(
        create_series_df(spark, {9: None}, series_id=2)
    )
    assert collect_column(timeline.forward_fill(df, ["obs_value"]), "obs_value") == [
        None,
        1,
        1,
        2,
        2,
        None,
    ]


def test_merge_forward_fills_friday_value_over_weekend(spark):
    merged_df = timeline.merge_and_forward_fill(
        create_series_df(spark, {4: 1, 7: 0}, "label"),
        create_series_df(spark, {5: 2, 6: None, 7: 3}, "rate"),
    )
    assert collect_sorted_tuples(merged_df.drop("series_id")) == [
        (day(4), 1, None),
        (day(5), 1, 2),
        (day(6), 1, 2),
        (day(7), 0, 3),
    ]


def test_as_of_join_includes_same_day_and_preserves_row_count(spark):
    joined_df = timeline.join_as_of(
        create_series_df(spark, {0: 0, 2: 0, 400: 0}),
        create_series_df(spark, {1: 5, 2: 6, 401: 7}, "rate"),
    )
    assert collect_column(joined_df, "rate") == [None, 6, 6]


def test_extend_calendar_only_extends_series_that_stop_before_end_date(spark):
    df = create_series_df(spark, {0: 1, 2: None}).union(
        create_series_df(spark, {0: 5, 3: None}, series_id=2)
    )
    extended_df = timeline.extend_calendar(
        df.selectExpr("*", f"DATE '{day(3)}' AS end"), "end"
    )
    assert collect_sorted_tuples(extended_df) == [
        *((1, day(offset), 1) for offset in range(4)),
        (2, day(0), 5),
        (2, day(3), None),
    ]


def test_yearly_growth_requires_exact_prior_year_date_and_handles_leap_days(spark):
    values = {
        date(2019, 2, 28): 100,
        date(2019, 3, 1): 0,
        date(2020, 2, 28): 125,
        date(2020, 2, 29): 150,
        date(2020, 3, 1): 1,
        date(2021, 2, 28): 250,
        date(2022, 3, 1): 1,
        date(2024, 2, 29): 1,
        date(2025, 2, 28): 1,
    }
    growth = collect_column(
        timeline.with_yearly_growth(create_series_df(spark, values), ["series_id"]),
        "growth",
    )
    assert growth == [None, None, 25, 50, None, 100, None, None, None]


def test_split_date_ranges_covers_each_date_once_and_skips_reversed_ranges(spark):
    ranges = [
        (1, date(2024, 1, 1), date(2024, 3, 3)),
        (2, date(2024, 1, 2), date(2024, 1, 1)),
    ]
    chunks_df = timeline.split_date_ranges(
        create_small_df(
            spark, ranges, "series_id long, first_date date, last_date date"
        ),
        31,
    )
    assert collect_sorted_tuples(chunks_df) == [
        (1, 0, date(2024, 1, 1), date(2024, 1, 31)),
        (1, 1, date(2024, 2, 1), date(2024, 3, 2)),
        (1, 2, date(2024, 3, 3), date(2024, 3, 3)),
    ]


def test_wide_to_long_round_trip_preserves_rows(spark):
    wide_df = create_small_df(
        spark, [(1, 1.0, None), (2, 0.0, -0.1)], "id int, a double, b double"
    )
    long_df = reshape.to_long(wide_df, ["id"])
    assert collect_sorted_tuples(long_df) == [
        (1, "a", 1.0),
        (2, "a", 0.0),
        (2, "b", -0.1),
    ]
    assert collect_sorted_tuples(
        reshape.to_wide(long_df, ["id"], ["a", "b"])
    ) == collect_sorted_tuples(wide_df)


def test_union_all_keeps_duplicates_and_allows_missing_columns(spark):
    full_df = create_small_df(spark, [(1, "x")], "id int, title string")
    id_only_df = create_small_df(spark, [(1,)], "id int")
    assert collect_sorted_tuples(
        reshape.union_all([full_df, full_df.limit(0), id_only_df, full_df])
    ) == [(1, None), (1, "x"), (1, "x")]


def test_split_by_time_splits_nine_dates_into_seven_train_and_two_test(spark):
    split_df = splits.split_by_time(create_series_df(spark, dict.fromkeys(range(9), 0)))
    assert collect_column(split_df, "subset") == ["train"] * 7 + ["test"] * 2


def test_split_by_time_keeps_each_date_in_one_subset_even_if_train_is_empty(spark):
    df = reshape.union_all(
        [create_series_df(spark, {0: 0}, series_id=i) for i in range(5)]
        + [create_series_df(spark, {1: 0})]
    )
    assert set(collect_column(splits.split_by_time(df), "subset")) == {"test"}


def test_split_by_time_marks_rows_as_gap_when_lookahead_overlaps_test_period(spark):
    split_df = splits.split_by_time(
        create_series_df(spark, dict.fromkeys(range(10), 0)), lookahead=3
    )
    assert (
        collect_column(split_df, "subset") == ["train"] * 5 + ["gap"] * 3 + ["test"] * 2
    )
