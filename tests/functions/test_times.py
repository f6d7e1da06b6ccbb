from datetime import datetime, timedelta, timezone

from cartilha.functions import times
from tests.support import (
    NOON,
    make_single_column_df,
    collect_first_column,
    collect_sorted_rows,
)


def test_equivalent_iso_strings_parse_to_same_timestamp(spark):
    iso_strings = [
        "2027-01-04T12:00:00Z",
        "2027-01-04T12:00:00",
        "2027-01-04T12:00",
        "2027-01-04T09:00-03:00",
        "2027-01-04T17:30:00.000+05:30",
        "2027-01-04T09:00:00-0300",
        "2027-01-05T01:00:00+13",
    ]
    parsed_df = make_single_column_df(spark, "string", iso_strings).select(
        times.parse_iso_timestamp("x")
    )
    assert collect_first_column(parsed_df) == [NOON] * len(iso_strings)


def test_invalid_timestamp_strings_parse_to_null(spark):
    invalid_strings = [
        "2027-01-04",
        "12:00:00",
        "2027-02-30T12:00:00Z",
        "04/01/2027 12:00",
        "now",
        "",
        None,
    ]
    parsed_df = make_single_column_df(spark, "string", invalid_strings).select(
        times.parse_iso_timestamp("x")
    )
    assert collect_first_column(parsed_df) == [None] * len(invalid_strings)


def test_timestamps_round_trip_through_iso_format(spark):
    timestamps = [
        NOON + timedelta(microseconds=1),
        datetime(1969, 12, 31, 23, tzinfo=timezone.utc),
    ]
    df = make_single_column_df(spark, "timestamp", timestamps)
    assert (
        collect_first_column(
            df.select(times.parse_iso_timestamp(times.format_iso_timestamp("x")))
        )
        == timestamps
    )


def test_hour_parts_use_utc_even_in_session_time_zone_dst_gap(spark):
    timestamps = [
        datetime(2018, 11, 4, 0, 30, tzinfo=timezone.utc),
        NOON - timedelta(hours=83),
    ]
    parts_df = make_single_column_df(spark, "timestamp", timestamps).select(
        *times.hour_parts("x").values()
    )
    assert collect_sorted_rows(parts_df) == [(2018, 11, 4, 0), (2027, 1, 1, 1)]
