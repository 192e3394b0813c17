"""Edge-case tests for column expressions."""

import sys
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallybarn.functions import dates, keys, money, text
from tallybarn.functions.json import is_valid_json, parse_json
from tests.support import day


@pytest.fixture
def applied(spark):
    """Return a helper that applies a column function to each value and returns the results keyed by input."""

    def apply(function, values):
        df = spark.range(1).select(F.explode(F.lit(list(values))).alias("value"))
        return dict(df.select("value", function("value")).collect())

    return apply


def test_fiscal_year_starts_on_november_first(applied):
    expected = {
        day("2024-10-31"): 2024,
        day("2024-11-01"): 2025,
        day("2024-12-31"): 2025,
        day("2025-01-01"): 2025,
    }
    assert applied(dates.fiscal_year, expected) == expected
    assert {date: dates.fiscal_year_of(date) for date in expected} == expected


def test_month_names_and_fiscal_months_are_consistent(applied):
    sample_dates = [day(f"2025-{month:02d}-15") for month in range(1, 13)]
    assert applied(dates.month_name, sample_dates) == {
        date: date.strftime("%B") for date in sample_dates
    }
    expected = {"November": 1, "October": 12, "november": None, None: None}
    assert applied(dates.fiscal_month, expected) == expected


def test_weeks_begin_on_monday_and_pulls_end_on_sunday(applied):
    sunday = day("2026-03-08")
    monday = day("2026-03-09")
    assert applied(dates.week_of, [sunday, monday]) == {
        sunday: day("2026-03-02"),
        monday: monday,
    }
    assert applied(dates.latest_sunday, [sunday, monday]) == {
        sunday: sunday,
        monday: sunday,
    }


def test_iso_date_parses_only_complete_valid_dates(applied):
    invalid_dates = [
        "2025",
        "2025-2-3",
        "2025-02-30",
        "0000-01-01",
        "2025-01-05 x",
        "2025-01-05\n",
        "",
        None,
    ]
    expected = {"2024-02-29": day("2024-02-29"), **dict.fromkeys(invalid_dates)}
    assert applied(dates.iso_date, expected) == expected


@pytest.mark.parametrize("zone", ["UTC", "America/Vancouver", "Asia/Tokyo"])
def test_utc_date_and_wall_clock_ignore_session_time_zone(applied, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    expected = {
        "2024-03-01T20:00:00-08:00": day("2024-03-02"),
        "2024-03-01T23:59:59.5Z": day("2024-03-01"),
        "2024-03-01T23:30:00": day("2024-03-01"),
        "1969-12-31T23:59:59+00:00": day("1969-12-31"),
        "2024-03-01": day("2024-03-01"),
        **dict.fromkeys(["2024-13-01T00:00:00Z", "T10:00", "now", "", None]),
    }
    assert (
        applied(
            lambda value: dates.utc_date(dates.parse_iso_timestamp(value)), expected
        )
        == expected
    )
    local_times = {
        "2024-03-10T02:30:00-08:00": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T25:00:00Z": None,
        "": None,
    }
    assert applied(dates.wall_clock, local_times) == local_times


def test_trim_white_space_strips_only_unicode_whitespace(applied):
    separators = "\x1c\x1d\x1e\x1f"
    whitespace = "".join(
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    )
    expected = {
        f"{whitespace}a b{whitespace}": "a b",
        "\x1fa": "\x1fa",
        whitespace: "",
        None: None,
    }
    assert applied(text.trim_white_space, expected) == expected


def test_contains_word_respects_word_boundaries(applied):
    expected = {
        "X:Feedlot": True,
        "FEEDLOT pens": True,
        "Feedlots": False,
        "feedlot_2": False,
        "éfeedlot": False,
    }
    assert (
        applied(lambda value: text.contains_word(value, "feedlot"), expected)
        == expected
    )


def test_to_number_parses_only_finite_numbers(applied):
    expected = {
        "12.5": 12.5,
        " -.5 ": -0.5,
        "1e3": 1000.0,
        **dict.fromkeys(["NaN", "inf", "5d", "1e999", "tbd", ""]),
    }
    assert applied(text.to_number, expected) == expected


def test_document_number_is_null_for_placeholders(applied):
    expected = {
        "007": "T-007",
        "none": "T-none",
        **dict.fromkeys(["", "None", "nan", None]),
    }
    assert (
        applied(lambda value: keys.document_number(value, F.lit("T")), expected)
        == expected
    )


def test_split_party_id_populates_column_matching_party_type(applied):
    actual = applied(
        lambda party_type: F.struct(*keys.split_party_id(F.lit("T7"), party_type)),
        ["VENDOR", "employee", " Vendor", None],
    )
    assert {party_type: tuple(ids) for party_type, ids in actual.items()} == {
        "VENDOR": ("T7", None, None),
        "employee": (None, None, "T7"),
        " Vendor": (None, None, None),
        None: (None, None, None),
    }


def test_currency_conversion_does_not_round(applied):
    amount = Decimal("999999999999.99")
    rate = Decimal("1.356701")
    converted = applied(
        lambda value: money.to_cad(value, F.lit(True), money.rate(rate)), [amount]
    )
    assert converted == {amount: amount * rate}


# Synthetic JSON, deliberately malformed.
MALFORMED_JSON = ['[{"a": 1}],"x":1', '[{"a": 1}],[]']
MALFORMED_JSON += [
    '[{"n":1},{"n":2',
    '[{"n":1}] x',
    '[{"n":1}][]',
    "[{'n':1}]",
    '[{"n":NaN}]',
    '[{"n":1},]',
    "[]}",
    "",
]


def test_malformed_json_fails_validation_and_parses_to_null(applied):
    assert applied(is_valid_json, MALFORMED_JSON) == dict.fromkeys(
        MALFORMED_JSON, False
    )
    assert applied(
        lambda value: parse_json(value, "array<struct<n: int>>"), MALFORMED_JSON
    ) == dict.fromkeys(MALFORMED_JSON)


def test_parse_json_enforces_top_level_type_and_nulls_mistyped_fields(applied):
    expected = {
        ' [{"n":1}]\n': [1],
        "[]": [],
        '[{"n":"x"},{"n":2}]': [None, 2],
        '{"n":1}': None,
        "null": None,
    }
    assert (
        applied(lambda value: parse_json(value, "array<struct<n: int>>")["n"], expected)
        == expected
    )
    assert all(applied(is_valid_json, expected).values())
