"""Test column expressions on synthetic and intentionally malformed cell values."""

import datetime
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from tillhouse.functions import cells, dates, labels, numbers, text
from tillhouse.session import session_settings

PADDING = cells.WHITE_SPACE + "\x00\u200b"


def assert_column_results(spark, column_fn, cases, data_type="string"):
    df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
    assert dict(df.select("value", column_fn(col("value"))).collect()) == cases


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.mark.usefixtures("either_ansi_mode")
def test_parses_amounts(spark):
    amounts = {
        "4500": "4500",
        "4.500": "4.50",
        " \t-12.345\n": "-12.35",
        "+.5": "0.50",
        "7.": "7",
        "1.0950E+04": "10950",
        "0" * 30 + "1": "1",
        "9999999999999999.994": "9999999999999999.99",
        "1e+000000000002": "100",
        "-0.004": "0",
        "0e999999999999": "0",
        "1e-999999999": "0",
    }
    malformed = (None, "", "-", ".", "$4.500", "4500,00", "12d", "NaN", "inf", "1 2")
    malformed += ("١٢", "\xa05", "\x015")
    out_of_range = ("1e16", "9999999999999999.995", "9" * 21, "1e999999999999")
    out_of_range += ("1e2147483647", "12e2147483646", "1e999999999", "1e+02147483647")
    cases = {cell: Decimal(value) for cell, value in amounts.items()}
    assert_column_results(
        spark, cells.amount, cases | dict.fromkeys(malformed + out_of_range)
    )
    assert_column_results(spark, cells.amount_or_zero, {"x": 0, None: 0, "3": 3})


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("0159.+-e \t", max_size=7), min_size=200, max_size=200))
def test_amount_parsing_matches_python_decimal(spark, texts):
    def parse_with_decimal(cell):
        if not re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?\s*", cell):
            return None
        value = Decimal(cell)
        return (
            value.quantize(Decimal("0.01"), ROUND_HALF_UP)
            if abs(value) < 10**16
            else None
        )

    assert_column_results(
        spark, cells.amount, {cell: parse_with_decimal(cell) for cell in texts}
    )


@pytest.mark.usefixtures("either_ansi_mode")
def test_date_and_hour_parsing_uses_first_match_even_if_invalid(spark):
    date = datetime.date
    cases = {
        "08/04/2024 09:59": (date(2024, 4, 8), 9),
        "16:00 - 14/04/2024": (date(2024, 4, 14), 16),
        "07:15 y el 10:30": (None, 7),
        "nota\n29/02/2024, a las 23:59 (01/03/2024 00:10)": (date(2024, 2, 29), 23),
        "31/02/2024 12:75 01/03/2024 10:00": (None, None),
        "30/12/2024 24:00": (date(2024, 12, 30), None),
        "02/01/2023 9:05:20": (date(2023, 1, 2), 5),
        "101/02/20245 123:456": (date(2024, 2, 1), 23),
        "10/10/1582": (date(1582, 10, 10), None),
        "01/01/0000 00:00": (None, 0),
        "8/4/2024 10:00": (None, 10),
        "2023-02-14T09:36": (None, 9),
        "": (None, None),
        None: (None, None),
    }
    assert_column_results(
        spark,
        lambda cell: struct(cells.first_date(cell), cells.parse_hour(cell)),
        cases,
    )


def test_wall_clock_preserves_time_in_dst_gap(spark):
    cases = {
        "08/09/2024 00:30": datetime.datetime(2024, 9, 8, 0, 30),
        "08/09/2024": None,
    }
    assert_column_results(spark, cells.wall_clock, cases | {"00:30": None})


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text(PADDING + "a~é", max_size=5), min_size=200, max_size=200))
def test_trimming_matches_python_strip(spark, texts):
    assert_column_results(
        spark,
        cells.trimmed,
        {cell: cell.strip() for cell in [*texts, "a  b", "a\xa0", "à"]},
    )


def test_normalises_emails_and_phone_numbers(spark):
    emails = {" Ana@X.example\t": "ana@x.example", "no tiene": None, None: None}
    assert_column_results(spark, cells.customer, emails)
    assert_column_results(
        spark,
        cells.phone_number,
        {"+999 (00) 12-3": "99900123", "123456": None, None: None},
    )


def test_calendar_attributes(spark):
    def get_date_attributes(date):
        return struct(
            dates.month_name(date), dates.weekday_name(date), dates.is_weekend(date)
        )

    days = (
        datetime.date(2023, 12, 25) + datetime.timedelta(days=n) for n in range(380)
    )
    cases = {day: (f"{day:%B}", f"{day:%A}", day.weekday() >= 5) for day in days}
    assert_column_results(
        spark, get_date_attributes, cases | {None: (None, None, False)}, "date"
    )


def test_daypart_boundaries(spark):
    cases = {0: "apertura", 9: "apertura", 10: "manana", 12: "manana", 13: "almuerzo"}
    cases |= {15: "almuerzo", 16: "tarde", 18: "tarde", 19: "cierre", None: "cierre"}
    assert_column_results(spark, labels.daypart, cases, "int")
    assert_column_results(
        spark,
        lambda hour: labels.daypart(hour, {"am": 12}, "pm"),
        {11: "am", 12: "pm"},
        "int",
    )


def test_payment_class_uses_rule_priority_not_text_order(spark):
    cases = {
        "Efectivo, Débito": "Debito",
        "Sodexo Edenred": "Edenred",
        "Crédito": "Credito",
    }
    assert_column_results(
        spark,
        labels.payment_class,
        cases | dict.fromkeys(["débito", "Debito", None], "Otro"),
    )


def test_percentage_rounding_modes(spark):
    assert_column_results(
        spark,
        lambda total: numbers.mix_percent(lit(1), total),
        {1600: 0.062, 0: None},
        "int",
    )
    ties = {800: 0.13, -800: -0.13, 0: None}
    assert_column_results(
        spark, lambda total: numbers.percent(lit(1), total), ties, "int"
    )


@pytest.mark.usefixtures("either_ansi_mode")
def test_percent_rounds_down_just_below_tie(spark):
    shares = {247_348: 12.34, -247_348: -12.34, 247_349: 12.35, 0: 0.0}
    assert_column_results(
        spark, lambda part: numbers.percent(part, lit(2_003_629)), shares, "int"
    )
    near_ties = {12_345 * 10**13 - 1: 12.34, 12_345 * 10**13: 12.35}
    assert_column_results(
        spark, lambda part: numbers.percent(part, lit(10**18)), near_ties, "bigint"
    )


def test_words_ignore_case_accents_and_unicode_form(spark):
    assert_column_results(
        spark, text.words, {'PIÑÓN "Te\u0301" 2,5kg': ["pinon", "te", "kg"], "12": []}
    )
