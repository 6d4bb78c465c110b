from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql.functions import col, struct

from plumbline.functions import casts, dates, text
from plumbline.functions.aggregates import (
    earliest_row,
    fingerprint,
    latest_row,
    row_digest,
)
from plumbline.functions.columns import (
    any_null,
    first_matching_label,
    floor_div,
    pack_struct,
)
from tests.support import collect_rows, table

# This local time falls in a DST gap, so it doesn't exist in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


def evaluate_expression(spark, sql_type, values, expression):
    df = table(spark, f"x {sql_type}", [(value,) for value in values])
    return [value for (value,) in collect_rows(df.select(expression))]


def test_parse_int_accepts_only_signed_ascii_digits_within_32_bits(spark):
    valid = {" 40": 40, "+7 ": 7, "-0": 0, "0012": 12, "-2147483648": -(2**31)}
    invalid = [
        "9.9",
        "",
        " ",
        "N/A",
        "2147483648",
        "\t5",
        "5\n",
        "٣",
        "1 2",
        "1e3",
        None,
    ]
    parsed = evaluate_expression(
        spark, "string", [*valid, *invalid], casts.parse_int("x")
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_truncate_text_counts_code_points_and_preserves_whitespace(spark):
    truncated = evaluate_expression(
        spark, "string", ["🍕🍕🍕🍕", " a ", "", None], casts.truncate_text("x", 3)
    )
    assert truncated == ["🍕🍕🍕", " a ", "", None]


def test_overflow_is_checked_after_rounding(spark):
    values = [
        Decimal(v) for v in ("99999999.9949", "99999999.995", "-99999999.995")
    ] + [None]
    overflow_flags = evaluate_expression(
        spark, "decimal(18,4)", values, casts.overflows("x", "decimal(10,2)")
    )
    assert overflow_flags == [False, True, True, False]


def test_timestamps_are_padded_to_six_fractional_digits(spark):
    timestamps = [DST_GAP_TIMESTAMP, DST_GAP_TIMESTAMP.replace(microsecond=120), None]
    padded_col = casts.pad_microseconds(col("x").cast("string"))
    formatted = evaluate_expression(spark, "timestamp_ntz", timestamps, padded_col)
    assert formatted == [
        "2024-03-10 02:30:00.000000",
        "2024-03-10 02:30:00.000120",
        None,
    ]


def test_is_open_ended_matches_any_time_on_max_date(spark):
    timestamps = [
        datetime(9999, 12, 31),
        datetime(9999, 12, 31, 23, 59),
        datetime(9999, 12, 30),
        None,
    ]
    assert evaluate_expression(
        spark, "timestamp_ntz", timestamps, dates.is_open_ended("x")
    ) == [True, True, False, False]


def test_date_functions_ignore_session_time_zone(spark):
    date_parts = struct(
        dates.day_start("x"),
        dates.week_start("x"),
        dates.month_start("x"),
        dates.to_date_key("x"),
        dates.seconds_between(dates.day_start("x"), "x"),
    )
    assert evaluate_expression(
        spark, "timestamp_ntz", [DST_GAP_TIMESTAMP], date_parts
    ) == [(datetime(2024, 3, 10), date(2024, 3, 4), date(2024, 3, 1), 20240310, 9000)]


def test_time_bucket_and_floor_div_round_toward_negative_infinity(spark):
    assert evaluate_expression(
        spark, "bigint", [-7, -6, 7, 2**62 + 1], floor_div("x", 3)
    ) == [value // 3 for value in (-7, -6, 7, 2**62 + 1)]
    timestamps = [datetime(1969, 12, 31, 23, 59, 59, 999999), datetime(1970, 1, 1, 1)]
    hour_bucket = dates.time_bucket("x", timedelta(hours=1))
    assert evaluate_expression(spark, "timestamp_ntz", timestamps, hour_bucket) == [
        -1,
        1,
    ]


def test_in_period_includes_start_and_excludes_end(spark):
    start = datetime(2024, 1, 1)
    end = datetime(2024, 2, 1)
    one_microsecond = timedelta(microseconds=1)
    timestamps = [start - one_microsecond, start, end - one_microsecond, end, None]
    in_period_flags = evaluate_expression(
        spark, "timestamp_ntz", timestamps, dates.in_period("x", start, end)
    )
    assert in_period_flags == [False, True, True, False, False]


def test_normalization_only_lowercases_ascii_and_trims_trailing_spaces(spark):
    normalized = evaluate_expression(
        spark,
        "string",
        [" GIS  ", "ÉCOLE\t", "İ", " ", None],
        text.normalize_for_comparison("x"),
    )
    assert normalized == [" gis", "École\t", "İ", "", None]


def test_first_matching_label_uses_first_true_condition(spark):
    label = first_matching_label(
        {"large": col("x") > 9, "positive": col("x") > 0}, "other"
    )
    assert evaluate_expression(spark, "int", [10, 1, 0, None], label) == [
        "large",
        "positive",
        "other",
        "other",
    ]


def test_special_column_names_are_escaped_in_sql(spark):
    df = table(spark, "a int, b int", [(1, None)]).toDF("select", "it`s a.b")
    result_df = df.select(any_null(df.columns), pack_struct(df.columns))
    assert collect_rows(result_df) == [(True, (1, None))]


def test_null_timestamp_sorts_first_and_ties_resolve_to_smallest_row(spark):
    rows = [
        (DST_GAP_TIMESTAMP, "b"),
        (DST_GAP_TIMESTAMP, None),
        (None, "z"),
        (datetime(1960, 1, 1), "a"),
    ]
    result_df = table(spark, "t timestamp_ntz, v string", rows).agg(
        earliest_row("t", ["v"])["v"], latest_row("t", ["v", "t"]).dropFields("_age")
    )
    assert collect_rows(result_df) == [("z", (None, DST_GAP_TIMESTAMP))]


def test_fingerprint_ignores_row_order_and_detects_content_changes(spark):
    first = ("ab", "c", DST_GAP_TIMESTAMP)
    second = (None, "x", None)
    groups = {
        "original": [first, second],
        "reordered": [second, first],
        "doubled": [first, second, second],
        "other doubled": [first, first, second],
        "empty for null": [first, ("", "x", None)],
        "moved text": [("a", "bc", DST_GAP_TIMESTAMP), second],
        "moved null": [first, ("x", None, None)],
        "a microsecond later": [
            ("ab", "c", DST_GAP_TIMESTAMP.replace(microsecond=1)),
            second,
        ],
    }
    rows = [(name, *row) for name, group in groups.items() for row in group]
    df = table(
        spark, "g string, a string, b string, t timestamp_ntz", rows
    ).repartition(3)
    digests_df = df.select("g", row_digest(["a", "b", "t"]).alias("digest"))
    fingerprints = dict(
        collect_rows(digests_df.groupBy("g").agg(fingerprint("digest")))
    )
    assert fingerprints.pop("reordered") == fingerprints["original"]
    assert len(set(fingerprints.values())) == len(fingerprints)
    assert {len(value) for value in fingerprints.values()} == {64}
