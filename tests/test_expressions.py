"""Tests for date parsing, integer parsing and name normalization. Edge-case values are synthetic."""

import itertools
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col

from hirelake.functions import dates, names, text
from hirelake.session import settings
from tests import row_by_row
from tests.support import make_dataframe, collect_tuples

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
DAYS = [
    "0001-01-02",
    "1582-10-10",
    "1969-12-31",
    "2000-02-29",
    "2020-12-31",
    "2021-01-01",
    "2021-12-31",
    "2022-01-01",
]
TIMES = ["00:00", "09:30:15", "23:59:59.9", "12:00:00.123456789"]
ZONES = ["", "Z", "+00:00", "-00:30", "+14:59", "-14:59"]
VALID_DATES = DAYS + [
    "".join(parts) for parts in itertools.product(DAYS, "T ", TIMES, ZONES)
]
INVALID_DATES = [
    None,
    "",
    " ",
    "2021",
    "2021-01",
    "2021-1-5",
    "20210105",
    "2021/01/05",
    "2021-02-29",
    "1900-02-29",
    "2021-13-01",
    "2021-00-10",
    "0000-01-01",
    " 2021-01-05",
    "2021-01-05 ",
    "2021-01-05\n",
    "2021-01-05T",
    "2021-01-05Z",
    "10:30:00",
    "2021-01-05T10",
    "2021-01-05t10:30",
    "2021-01-05  10:30",
    "2021-01-05T24:00",
    "2021-01-05T10:60",
    "٢٠٢١-01-05",
    "2021-01-05T10:30:60",
    "2021-01-05T10:30:00.",
    "2021-01-05T10:30.5",
    "2021-01-05T10:30+0200",
    "now",
    "2021-01-05T10:30+15:00",
    "2021-01-05T10:30z",
    "2021-01-05T10:30:00 UTC",
    "+2021-01-05",
    "12021-01-05",
]


def evaluate(spark, values, *functions, kind="string"):
    df = (
        make_dataframe(spark, enumerate(values), f"place long, value {kind}")
        .repartition(2)
        .orderBy("place")
    )
    return collect_tuples(
        df.select(
            *[
                function(col("value")).alias(f"c{i}")
                for i, function in enumerate(functions)
            ]
        )
    )


def parse_as_utc(value):
    parsed = datetime.fromisoformat(value)
    return parsed.replace(tzinfo=parsed.tzinfo or timezone.utc).astimezone(timezone.utc)


def test_valid_dates_match_python_parser(spark):
    expected = [
        (
            (parse_as_utc(value) - EPOCH) // timedelta(microseconds=1),
            parse_as_utc(value).date(),
        )
        for value in VALID_DATES
    ]
    assert evaluate(spark, VALID_DATES, dates.epoch_micros, dates.utc_day) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_dates_return_null_without_raising(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        results = evaluate(
            spark, INVALID_DATES, dates.is_valid, dates.epoch_micros, dates.utc_year
        )
    assert dict(zip(INVALID_DATES, results)) == dict.fromkeys(
        INVALID_DATES, (False, None, None)
    )


def test_utc_offset_can_shift_year_outside_input_range(spark):
    assert evaluate(
        spark, ["0001-01-01T00:00+01:00", "9999-12-31T23:00-05:00"], dates.utc_year
    ) == [(0,), (10000,)]


@pytest.mark.parametrize(
    ("first", "last"), [(2021, 2021), (2020, 2021), (1, 1), (9999, 9999)]
)
def test_optimized_year_filter_keeps_all_matching_rows(spark, first, last):
    values = [*VALID_DATES, "9999-12-31"]
    results = evaluate(
        spark, values, lambda value: dates.in_utc_years(value, first, last)
    )
    assert [bool(in_range) for (in_range,) in results] == [
        first <= parse_as_utc(value).year <= last for value in values
    ]


def test_written_quarter_ignores_utc_offset(spark):
    values = [f"2021-{month:02d}-01T00:00+05:00" for month in range(1, 13)]
    assert evaluate(spark, values, dates.written_quarter) == [
        (quarter,) for quarter in (1, 2, 3, 4) for _ in range(3)
    ]


def test_timestamps_convert_to_utc_date(spark):
    timestamps = [EPOCH - timedelta(microseconds=1), EPOCH, EPOCH + timedelta(hours=23)]
    expected = [(date(1969, 12, 31),), (date(1970, 1, 1),), (date(1970, 1, 1),)]
    assert (
        evaluate(spark, timestamps, dates.timestamp_utc_day, kind="timestamp")
        == expected
    )


def test_integer_parsing_matches_reference(spark):
    values = [
        "7",
        " 7 ",
        "+7",
        "-7",
        "007",
        "\t7\x0b\x0c",
        "7.0",
        " 7.0 ",
        "7.00",
        "7.",
        ".0",
        "7 .0",
        "1e3",
        "1_000",
        "",
        " ",
        "+",
        "- 7",
        "7L",
        "\x007",
        "\xa07",
        "٧",
        "0" * 30 + "7",
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        f"{2**63}.0",
    ]
    expected = [
        (row_by_row.number(value), row_by_row.number(value, loose=True))
        for value in values
    ]
    assert evaluate(spark, values, text.integer, text.loose_integer) == expected


def test_folding_normalizes_only_case_and_ascii_whitespace(spark):
    values = [" ÁNA \t\r\n Lima\x0b", "Ana\xa0Lima", " \n", None]
    assert evaluate(spark, values, text.folded) == [
        ("ána lima",),
        ("ana\xa0lima",),
        ("",),
        (None,),
    ]


def test_name_variants_normalize_to_same_key(spark):
    variants = [
        "Zhana Wolkova",
        "WOLKOVA, ZHANA",
        " zhana\xa0wolkova ",
        "Жана Волкова",
        "Zhána Wølkova",
        "Zha\u0301na Wolkova",
        'Zhana "Zee" Wolkova',
        '"Zhana Wolkova"',
        "Zhana Wolkova\n(rehire)",
        "Zhana Wolkova 🙂",
    ]
    assert set(evaluate(spark, variants, names.name_key)) == {("volkova zhana",)}


def test_placeholders_are_not_person_names(spark):
    values = ["Unknown", "N/A", "tbd", "NULL", " ", "?", "Ana"]
    results = evaluate(
        spark, values, lambda name: names.is_person_name(names.name_key(name))
    )
    assert [value for value, (is_person,) in zip(values, results) if is_person] == [
        "Ana"
    ]
