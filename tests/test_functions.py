from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, transform

from parcelake.functions.dates import truncate_to_hour, hours_between
from parcelake.functions.delivery import delivery_delay
from parcelake.functions.geo import great_circle_km
from parcelake.functions.money import cents, cents_to_decimal
from parcelake.functions.parsing import cast_column, split_fields, unquote
from parcelake.functions.text import category_name, normalize_text
from parcelake.sources.datasets import DELIVERED, PROMISED
from tests.support import assert_same_rows, settings


def assert_column_cases(spark, schema, column, cases):
    """Check a column expression against test cases of the form (*inputs, expected)."""
    input_df = spark.createDataFrame([case[:-1] for case in cases], schema)
    assert_same_rows(input_df.select("*", column.alias("result")), cases)


def test_cents_rounds_decimal_representation_half_up(spark):
    amounts = [sign * n / 1000 for n in range(0, 3000, 5) for sign in (1, -1)]
    amounts += [1e-30, 99999999999.995, 1e13 + 0.5, 9e15]
    cases = [
        (a, Decimal(repr(a)).quantize(Decimal("0.01"), ROUND_HALF_UP) + 0)
        for a in amounts
    ]
    assert_column_cases(
        spark, "amount double", cents_to_decimal(cents("amount")), cases
    )


def test_cents_returns_null_for_non_finite_amounts(spark):
    cases = [(float(text), None) for text in ("nan", "inf", "-inf")] + [(None, None)]
    assert_column_cases(spark, "amount double", cents("amount"), cases)


def test_delivery_delay_counts_calendar_days(spark):
    cases = [
        (datetime(2017, 10, 10, 21, 25, 13), datetime(2017, 10, 18), -8),
        (datetime(2018, 1, 1, 23, 59, 59), datetime(2018, 1, 1), 0),
        (datetime(2018, 1, 2, 0, 0, 1), datetime(2018, 1, 1, 23, 59, 59), 1),
        (None, datetime(2018, 1, 1), None),
    ]
    assert_column_cases(
        spark,
        f"{DELIVERED} timestamp_ntz, {PROMISED} timestamp_ntz",
        delivery_delay(),
        cases,
    )


def test_hour_functions_ignore_session_daylight_saving_time(spark):
    dst_gap = datetime(2024, 3, 10, 2, 30)
    noon = datetime(2024, 3, 10, 12)
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert_column_cases(
        spark,
        schema,
        hours_between("a", "b"),
        [(dst_gap, noon, 9.5), (noon, dst_gap, -9.5)],
    )
    assert_column_cases(
        spark,
        "a timestamp_ntz",
        truncate_to_hour("a"),
        [(dst_gap, datetime(2024, 3, 10, 2))],
    )


def test_great_circle_distances(spark):
    cases = [
        (-23.5, -46.6, -23.5, -46.6, 0.0),
        (0.0, 179.5, 0.0, -179.5, 111.19492664455873),
        (90.0, 0.0, -90.0, 0.0, 20015.086796020572),
        (None, 0.0, 1.0, 1.0, None),
    ]
    assert_column_cases(
        spark, "a double, b double, c double, d double", great_circle_km(*"abcd"), cases
    )


def test_category_name_defaults_only_when_null_or_empty(spark):
    cases = [(None, "outros"), ("", "outros"), (" ", " "), ("Toys", "Toys")]
    assert_column_cases(spark, "name string", category_name("name"), cases)


def test_normalize_text_handles_case_accents_and_whitespace(spark):
    cases = [
        (" SÃO \t Tome\u0301\n", "sao tome"),
        ("d'Ø, x", "d'ø, x"),
        ("a\u00a0b", "a\u00a0b"),
        (" \u0301", None),
        (None, None),
    ]
    assert_column_cases(spark, "city string", normalize_text("city"), cases)


def test_split_fields_splits_on_unquoted_commas(spark):
    # Synthetic CSV lines; the last two have malformed quoting.
    cases = [
        ('a, b ,,"","c,d","say ""hi"""', ["a", " b ", None, None, "c,d", 'say "hi"']),
        ("a,", ["a", None]),
        ('"' + 'x""' * 20_000 + '",y', ['x"' * 20_000, "y"]),
        ('5" nail,b', ['5" nail', "b"]),
        ('"', ['"']),
    ]
    assert_column_cases(
        spark, "line string", transform(split_fields(col("line")), unquote), cases
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cast_strictness_is_independent_of_ansi_mode(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        valid_cases = [("2018-07-24 23:59:59", date(2018, 7, 24)), (None, None)]
        assert_column_cases(spark, "a string", cast_column("a", "date"), valid_cases)
        assert_column_cases(
            spark,
            "a string",
            cast_column("a", "double", strict=False),
            [("1,5", None), ("2", 2.0)],
        )
        with pytest.raises(Exception, match="a is not a double: 1,5"):
            assert_column_cases(
                spark, "a string", cast_column("a", "double"), [("1,5", None)]
            )
