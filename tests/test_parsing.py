import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tasteflow.operators.parsing import (
    parse_catalogue_lines,
    parse_rating_lines,
    parse_replies,
)
from tasteflow.operators.reports import create_literal_table

# The malformed lines and replies below are synthetic test data.


def run_parser(spark, parser, texts, *columns, text_column="line_text"):
    parsed = parser(
        create_literal_table(
            spark, enumerate(texts), f"number int, {text_column} string"
        )
    )
    return [tuple(row) for row in parsed.orderBy("number").select(*columns).collect()]


def test_rating_fields_are_cast_to_numeric_types(spark):
    lines = [
        "+12::007:: 4.5 ::-13",
        "1::2::.5::0::ignored",
        "-2147483648::2::4.::9223372036854775807",
    ]
    assert run_parser(
        spark,
        parse_rating_lines,
        lines,
        "user_id",
        "movie_id",
        "rating",
        "ts",
        "reason",
    ) == [
        (12, 7, 4.5, -13, None),
        (1, 2, 0.5, 0, None),
        (-(2**31), 2, 4.0, 2**63 - 1, None),
    ]


@pytest.mark.parametrize(
    ("reason", "lines"),
    [
        ("too_few_fields", ["", "1::2::3", "1,2,3,4"]),
        (
            "bad_user",
            [
                "::::::",
                " 12::2::3::4",
                "12.0::2::3::4",
                "3000000003::x::x::x",
                '"1"::2::3::4',
            ],
        ),
        ("bad_movie", ["1:::2::3::4", "1::NULL::x::x"]),
        (
            "bad_rating",
            [
                "1::2::NaN::4",
                "1::2::1e999::x",
                "1::2::3,5::4",
                "1::2::4d::4",
                "1::2::::4",
            ],
        ),
        ("bad_ts", ["1::2::3::", "1::2::3::4\n", "1::2::3::9223372036854775808"]),
    ],
)
def test_rating_parser_reports_first_validation_error(spark, reason, lines):
    assert run_parser(spark, parse_rating_lines, lines, "reason") == [(reason,)] * len(
        lines
    )


def is_well_formed(line):
    def is_integer(text, bits):
        return bool(re.fullmatch("[+-]?[0-9]+", text)) and -(2 ** (bits - 1)) <= int(
            text
        ) < 2 ** (bits - 1)

    def is_finite_float(text):
        try:
            return math.isfinite(float(text))
        except ValueError:
            return False

    user, movie, rating, ts, *_ = line.split("::") + [""] * 3
    return (
        is_integer(user, 32)
        and is_integer(movie, 32)
        and is_finite_float(rating)
        and is_integer(ts, 64)
    )


FIELDS = st.one_of(
    st.integers(-9, 99).map(str),
    st.integers().map(str),
    st.text("0123456789+-.e :", max_size=5),
)


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(FIELDS, min_size=3, max_size=5).map("::".join),
        min_size=60,
        max_size=100,
    )
)
def test_rating_validation_matches_reference_parser(spark, lines):
    reasons = run_parser(spark, parse_rating_lines, lines, "reason")
    assert [reason is None for (reason,) in reasons] == [
        is_well_formed(line) for line in lines
    ]


def test_catalogue_text_is_preserved_verbatim(spark):
    lines = [
        '007:: The "Q", \\ ::Drama|x',
        "8::::Comedy",
        "9::Cut::::rest",
        "10::",
        "x::Title",
    ]
    assert run_parser(
        spark, parse_catalogue_lines, lines, "movie_id", "title", "genres", "reason"
    ) == [
        (7, ' The "Q", \\ ', "Drama|x", None),
        (8, "", "Comedy", None),
        (9, "Cut", None, None),
        (10, "", None, "too_few_fields"),
        (None, "Title", None, "bad_movie"),
    ]


def test_replies_must_parse_as_integers_without_trimming(spark):
    replies = ["+4", "05", "-1", None, "", " 3", "4.5", "99999999999"]
    assert run_parser(
        spark, parse_replies, replies, "rating", "reason", text_column="score_text"
    ) == [
        *[(4.0, None), (5.0, None), (-1.0, None)],
        *[(None, "blank")] * 2,
        *[(None, "not_integer")] * 3,
    ]
