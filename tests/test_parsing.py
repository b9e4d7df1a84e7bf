"""Tests comparing the strict parsers with plain Python on synthetic, deliberately corrupted text."""

import math
import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hangarcast.functions import file_names, parsing
from hangarcast.sources.storage import create_small_dataframe

# Each Hypothesis example runs a Spark job, so use a few examples with many strings each.
bulk_settings = settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)


def parse_all(spark, parser, texts):
    df = create_small_dataframe(spark, enumerate(texts), "position int, text string")
    return [
        row[0] for row in df.orderBy("position").select(parser(F.col("text"))).collect()
    ]


def corrupt_text(rng, text, alphabet):
    """Return the text with up to two characters randomly replaced, inserted or removed."""
    for _ in range(rng.randrange(3)):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index]
            + rng.choice(["", *alphabet])
            + text[index + rng.randrange(2) :]
        )
    return text


def parse_number_in_python(text):
    if re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text):
        return float(text) if math.isfinite(float(text)) else None
    return None


def parse_time_in_python(text, pattern, time_format):
    try:
        return (
            datetime.strptime(text, time_format)
            if re.fullmatch(pattern, text, re.ASCII)
            else None
        )
    except ValueError:
        return None


@bulk_settings
@given(st.randoms(use_true_random=True), st.lists(st.floats(), min_size=5, max_size=20))
def test_number_parsing_matches_python(spark, rng, numbers):
    texts = [
        corrupt_text(rng, repr(number), "09.eE+- \t\nfdx_,６")
        for number in numbers * 50
    ]
    assert parse_all(spark, parsing.readable_number, texts) == [
        parse_number_in_python(t) for t in texts
    ]


@bulk_settings
@given(
    st.randoms(use_true_random=True), st.lists(st.datetimes(), min_size=5, max_size=20)
)
def test_timestamp_and_date_parsing_matches_python(spark, rng, timestamps):
    texts = [corrupt_text(rng, str(ts), "01236-: T.+Z２") for ts in timestamps * 50]
    pattern = r"\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d"
    expected = [
        parse_time_in_python(text[:19], pattern, "%Y-%m-%d %H:%M:%S") for text in texts
    ]
    assert parse_all(spark, parsing.readable_time, texts) == expected
    assert parse_all(spark, parsing.readable_day, texts) == [
        ts and ts.date() for ts in expected
    ]
    epoch_seconds = [
        ts and (ts - datetime(1970, 1, 1)).total_seconds() for ts in expected
    ]
    assert parse_all(spark, parsing.readable_second, texts) == epoch_seconds


@bulk_settings
@given(st.randoms(use_true_random=True), st.lists(st.dates(), min_size=5, max_size=20))
def test_request_date_parsing_matches_python(spark, rng, days):
    texts = [corrupt_text(rng, f"{day:%d-%m-%y}", "012369-/ \n０") for day in days * 50]
    expected = [
        parse_time_in_python(text, r"\d\d-\d\d-\d\d", "%d-%m-%y") for text in texts
    ]
    assert parse_all(spark, parsing.request_date, texts) == [
        ts and ts.date() for ts in expected
    ]


@pytest.mark.parametrize(
    ("name", "aircraft", "day", "month"),
    [
        ("010203-AAA-BBB-1234-XY-ABC.csv", "XY-ABC", date(2003, 2, 1), "2003-02"),
        ("311268-AAA-BBB-123-XY-ABC.csv", "Y-ABC.", date(2068, 12, 31), "2068-12"),
        ("010169-AAA-BBB-1234-xy", "xy", date(1969, 1, 1), "1969-01"),
        ("300224", "", None, "2024-02"),
        ("011324.csv", "", None, "undated"),
        ("dump1.csv", "", None, "undated"),
    ],
)
def test_extracts_fields_from_file_name(spark, name, aircraft, day, month):
    columns = (
        file_names.aircraft_from_file_name(),
        file_names.date_from_file_name(),
        file_names.month_from_file_name(),
    )
    actual = (
        create_small_dataframe(spark, [(name,)], "file_name string")
        .select(*columns)
        .first()
    )
    assert tuple(actual) == (aircraft, day, month)
