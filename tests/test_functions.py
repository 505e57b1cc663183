import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import col

from martwright.functions import cleaning, dates, measures, pricing, text
from tests.support import NAN

INFINITY = float("inf")


def make_single_column_df(spark, values, data_type=None):
    return spark.createDataFrame(pa.table({"x": pa.array(values, data_type)}))


def evaluate_expression(spark, expression, values):
    return [
        row[0]
        for row in make_single_column_df(spark, values).select(expression).collect()
    ]


def round_half_up(number, places):
    return number.quantize(Decimal(10) ** -places, ROUND_HALF_UP)


def test_cleaning_functions_preserve_nulls(spark):
    assert evaluate_expression(spark, cleaning.clamp_min("x", 1), [-1, 0, 3, None]) == [
        1,
        1,
        3,
        None,
    ]
    assert evaluate_expression(
        spark, cleaning.null_below("x", 0), [-0.1, 0.0, None]
    ) == [None, 0.0, None]
    assert evaluate_expression(spark, cleaning.nan_to_null("x"), [NAN, INFINITY]) == [
        None,
        INFINITY,
    ]
    assert evaluate_expression(
        spark, cleaning.finite_or_null("x"), [NAN, -INFINITY, 2.0]
    ) == [None, None, 2.0]


def test_unknown_and_null_codes_map_to_default_label(spark):
    label = cleaning.map_codes_to_labels("x", {1: "card", 2: "cash"}, "other")
    assert evaluate_expression(spark, label, [1, 2, 0, None]) == [
        "card",
        "cash",
        "other",
        "other",
    ]


def test_parse_timestamp_requires_exact_format_and_valid_date(spark):
    inputs = [
        "2024-02-29 23:59:59",
        "2023-02-29 00:00:00",
        "2023-01-01",
        "0000-01-01 00:00:00",
    ]
    parsed = evaluate_expression(spark, dates.parse_timestamp(col("x")), inputs)
    assert parsed == [datetime(2024, 2, 29, 23, 59, 59), None, None, None]


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    dst_gap_df = spark.sql("select timestamp_ntz '2023-03-12 02:30:00' as x")
    result = dst_gap_df.select(dates.hour_start("x"), dates.hour_of_day("x")).first()
    assert result == (datetime(2023, 3, 12, 2), 2)


def test_iso_weekday_runs_from_monday_to_sunday(spark):
    assert evaluate_expression(
        spark, dates.iso_weekday("x"), [date(2023, 1, 2), date(2023, 1, 8)]
    ) == [1, 7]


def test_prices_round_half_to_even(spark):
    assert evaluate_expression(
        spark, pricing.round_to_cents(col("x")), [0.125, 0.375]
    ) == [0.12, 0.38]


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(st.lists(st.decimals(-(10**8), 10**8, places=6), min_size=1, max_size=30))
def test_sums_and_means_match_decimal_arithmetic(spark, amounts):
    df = make_single_column_df(spark, [float(amount) for amount in amounts])
    result = df.agg(
        measures.exact_sum("x"),
        measures.rounded_sum("x"),
        measures.rounded_mean("x", 3),
    ).first()
    with localcontext(prec=60):
        total = sum(amounts)
        assert result == (
            total,
            float(round_half_up(total, 2)),
            float(round_half_up(total / len(amounts), 3)),
        )


@pytest.mark.parametrize(
    "amounts, total, mean",
    [
        ([1.005], 1.01, 1.01),
        ([-1.005], -1.01, -1.01),
        ([0.01, 0.02], 0.03, 0.02),
        ([0.0049995], 0.01, 0.01),
        # The mean is 0.0049996...; double rounding (to six places first) would give 0.01.
        ([0.005, 0.005, 0.004999], 0.01, 0.0),
        ([1e14, 0.01, -1e14], 0.01, 0.0),
        ([2.0, None, NAN, INFINITY], 2.0, 2.0),
        ([None], None, None),
    ],
)
def test_rounding_of_ties_extremes_and_missing_values(spark, amounts, total, mean):
    df = make_single_column_df(spark, amounts, pa.float64())
    assert df.agg(measures.rounded_sum("x"), measures.rounded_mean("x")).first() == (
        total,
        mean,
    )


@pytest.mark.parametrize(
    "amounts", [[1e16], [2e16], [1e19], [6e18, 6e18], [-1e21, 2.0**40 + 0.25]]
)
def test_large_amounts_match_decimal_arithmetic(spark, amounts):
    result = make_single_column_df(spark, amounts).agg(
        measures.exact_sum("x"), measures.rounded_mean("x", 3)
    )
    with localcontext(prec=60):
        total = sum(map(Decimal, amounts))
        assert result.first() == (total, float(round_half_up(total / len(amounts), 3)))


def test_rounded_sum_raises_on_overflow(spark):
    with pytest.raises(ArithmeticException):
        make_single_column_df(spark, [1e30]).agg(measures.rounded_sum("x")).collect()


@pytest.mark.parametrize(
    "revenues, change",
    [
        ([], 0.0),
        ([5.0], 0.0),
        ([80.0, 1.0, 90.0], 12.5),
        ([0.0, 1.0], 1e11),
        ([None, 1.0], None),
    ],
)
def test_first_to_last_change(spark, revenues, change):
    columns = {
        "month": pa.array(range(len(revenues)), pa.int64()),
        "revenue": pa.array(revenues, pa.float64()),
    }
    df = spark.createDataFrame(pa.table(columns))
    result = df.agg(measures.first_to_last_change("revenue", "month")).first()[0]
    assert result == pytest.approx(change)


def test_number_formatting_matches_python(spark):
    rng = random.Random(0)
    percents = [0.25, 0.35, -0.04, 1234.25, 2.9557452599999994e17]
    percents += [rng.randint(-99_999, 99_999) / 100 for _ in range(300)]
    assert evaluate_expression(spark, text.format_percent("x"), percents) == [
        f"{p:.1f}%" for p in percents
    ]
    assert evaluate_expression(spark, text.format_count("x"), [0, 1234567, None]) == [
        "0",
        "1,234,567",
        None,
    ]
