"""Tests for column expressions. All IDs, names and phone numbers are synthetic."""

import unicodedata
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from caremart.functions import dates, fields, text
from caremart.functions.status import warehouse_status
from caremart.operators.frames import create_dataframe
from tests.compare import rows_of
from tests.exports import rut_of

few_examples = settings(max_examples=8, deadline=None, database=None)


def apply(spark, function, values, value_type="string"):
    df = create_dataframe(spark, [(value,) for value in values], f"value {value_type}")
    return [result for (result,) in rows_of(df.select(function(col("value"))))]


@pytest.mark.parametrize(
    ("check", "passing", "failing"),
    [
        (
            fields.valid_rut,
            {
                rut: rut
                for rut in ("12345678-5", "1234567-4", "10000004-0", "1000005-k")
            },
            [
                "12345678-4",
                "12345678",
                "12.345.678-5",
                "123456-0",
                "1234567-4\n",
                "１234567-4",
            ],
        ),
        (
            fields.valid_name,
            {name: name for name in ("Inés", "Muñoz", "Зоя", "𠮷田")},
            ["Ana María", "O'Neil", "Eva2", "Ine\u0301s"],
        ),
        (
            fields.valid_date,
            {
                "1992-02-29": date(1992, 2, 29),
                "1990/2-3": date(1990, 2, 3),
                "0001/1/1": date.min,
            },
            [
                "1991-02-29",
                "03-02-1990",
                "19900203",
                " 1990-02-03",
                "0000-01-01",
                "1990-02",
            ],
        ),
        (
            fields.valid_booking_date,
            {"1900-01-01": date(1900, 1, 1), "2100/12/31": date(2100, 12, 31)},
            ["1899-12-31", "2101-01-01", "2024-13-01", "2100-02-29"],
        ),
        (
            fields.valid_phone,
            {"900001111": "900001111", "+56 9 0000-11112": "+569000011112"},
            ["56900001111", "800001111", "90000111", "+57900001111", "9000\t01111"],
        ),
        (
            fields.valid_id,
            {"0": 0, "007": 7, "0" * 40 + "1": 1, str(2**63 - 1): 2**63 - 1},
            ["-1", "+5", "1.0", "1e3", "７", str(2**63)],
        ),
    ],
)
def test_field_validators(spark, check, passing, failing):
    expected = {**passing, **dict.fromkeys([*failing, "", None])}
    assert dict(zip(expected, apply(spark, check, expected), strict=True)) == expected


@few_examples
@given(st.lists(st.integers(1_000_000, 99_999_999), min_size=5))
def test_valid_rut_accepts_exactly_one_check_digit(spark, numbers):
    ruts = [
        f"{number}-{check_digit}" for number in numbers for check_digit in "0123456789K"
    ]
    assert list(filter(None, apply(spark, fields.valid_rut, ruts))) == list(
        map(rut_of, numbers)
    )


@few_examples
@given(
    st.lists(
        st.text(st.sampled_from(text.WHITE_SPACE + "ab\u200b\ufeff🤒")), min_size=20
    )
)
def test_strip_matches_python_strip(spark, texts):
    assert apply(spark, text.strip, texts) == [value.strip() for value in texts]


def test_fold_matches_lowercase_nfd_without_combining_marks(spark):
    chars = [chr(code) for code in (*range(0x20, 0x530), *range(0x1E00, 0x2200))]
    chars += [
        char
        for char in map(chr, range(0x2200, 0x30000))
        if not unicodedata.is_normalized("NFD", char)
    ]
    chars.append("Á한🤒글")
    decomposed = (unicodedata.normalize("NFD", char.lower()) for char in chars)
    expected = [
        "".join(part for part in parts if unicodedata.category(part)[0] != "M")
        for parts in decomposed
    ]
    assert apply(spark, text.fold, chars) == expected


def test_from_day_key_parses_only_valid_dates(spark):
    def parse_key(key):
        try:
            return (
                date(key // 10_000, key // 100 % 100, key % 100)
                if key >= 10**7
                else None
            )
        except ValueError:
            return None

    keys = [
        year * 10_000 + mmdd for year in (999, 1582, 1900, 2000) for mmdd in range(1400)
    ]
    keys += [0, -1, 240115, 99991231, 100000101, 2**31 - 1, -(2**31)]
    assert apply(spark, dates.from_day_key, keys, "int") == list(map(parse_key, keys))


def test_date_formatting_and_day_key_conversion(spark):
    days = [date(2024, 9, 8)]
    assert apply(spark, dates.to_day_key, days, "date") == [20240908]
    assert apply(spark, dates.display_date, days, "date") == ["08/09/2024"]
    assert apply(spark, dates.month_name, days, "date") == ["September"]


def test_utc_date_before_and_after_epoch(spark):
    timestamps = [
        datetime(2025, 1, 1, 0, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 1, tzinfo=UTC),
    ]
    assert apply(spark, dates.utc_date, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]


def test_warehouse_status_maps_terminal_statuses_and_defaults_to_scheduled(spark):
    terminal = {
        "ATENDIDA": "completada",
        "Cancelada": "cancelada",
        "no_asistio": "no_asistio",
    }
    others = ["pendiente", "Completada", "Atendida ", "no_asistió", "", None]
    expected = [*terminal.values(), *["agendada"] * len(others)]
    assert apply(spark, warehouse_status, [*terminal, *others]) == expected
