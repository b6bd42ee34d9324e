"""Test column expressions against pure Python reference results."""

import csv
import re
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import expr

from lendscope.functions import counts, csv_fields, formats, months, ratios, titles
from lendscope.session import session_settings
from tests.support import make_df, collect_tuples

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def evaluate_expression(spark, expression, values, data_type="string"):
    return [
        row[0]
        for row in make_df(spark, [(value,) for value in values], f"x {data_type}")
        .select(expression)
        .collect()
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_count_parsing_and_error_reasons(spark, ansi):
    cases = {
        **{
            "0": 0,
            "9": 9,
            "+7": 7,
            " 7 ": 7,
            "\t7\r\n": 7,
            "007": 7,
            "-3": -3,
            "1,204": 1204,
            "1,2,3": 123,
        },
        **{"2,147,483,647": 2**31 - 1, "-2147483648": -(2**31), None: None},
        **dict.fromkeys(["", ",", " , "], "empty"),
        **dict.fromkeys(["2147483648", "3,000,000,000", "9" * 50], "out_of_range"),
        **dict.fromkeys(
            ["12.5", "12.0", "1e3", "1_000", "0x1F", "n/a", "1 204", "１２", "\x017"],
            "not_integer",
        ),
        **dict.fromkeys(["+", "-", "/", ":", "x"], "not_integer"),
    }
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate_expression(spark, counts.parse_count("x"), cases)
        error_reasons = evaluate_expression(
            spark, counts.count_error_reason("x"), cases
        )
    assert parsed == [
        expected if isinstance(expected, int) else None for expected in cases.values()
    ]
    assert error_reasons == [
        expected if isinstance(expected, str) else None for expected in cases.values()
    ]


@pytest.mark.parametrize("text", ["12.5", "", "3,000,000,000"])
def test_strict_count_parsing_raises_on_invalid_input(spark, text):
    assert evaluate_expression(
        spark, counts.parse_count("x", strict=True), ["1,204", None]
    ) == [1204, None]
    with pytest.raises(
        SparkRuntimeException, match=f"Unreadable checkout count: '{text}'"
    ):
        evaluate_expression(spark, counts.parse_count("x", strict=True), [text])


@few_examples
@given(
    st.lists(
        st.tuples(
            st.integers(-(10**14), 10**14), st.integers(-(2**62), 2**62).filter(bool)
        ),
        min_size=50,
    )
)
def test_ratios_are_exact_and_round_half_away_from_zero(spark, pairs):
    pairs = [
        *pairs,
        (1, 800),
        (-1, 800),
        (1, -800),
        (201, 20_000),
        (0, -5),
        (2**62, 2**62 + 1),
    ]
    result_df = make_df(spark, pairs, "a bigint, b bigint").select(
        ratios.scaled_ratio("a", "b", 10_000)
    )
    exact = [
        Fraction(10_000 * numerator, denominator) for numerator, denominator in pairs
    ]
    assert collect_tuples(result_df) == [
        (int(value + Fraction(1 if value > 0 else -1, 2)),) for value in exact
    ]


def test_percentages(spark):
    df = make_df(
        spark, [(1, 800), (23, 100), (1, 0), (1, None), (None, 1)], "a bigint, b bigint"
    )
    result_df = df.select(
        ratios.percent("a", "b", 2), ratios.format_percent(ratios.percent("a", "b", 1))
    )
    assert collect_tuples(result_df) == [
        (0.13, "0.1%"),
        (23.0, "23.0%"),
        *[(None, None)] * 3,
    ]


def test_labels(spark):
    assert evaluate_expression(
        spark, formats.display_label("x"), ["VIDEOCASS", "KIT", None]
    ) == ["VHS", "KIT", None]
    count_labels = evaluate_expression(
        spark, counts.format_count("x"), [0, -1997, 2**53 + 1, None], "bigint"
    )
    assert count_labels == ["0", "-1,997", "9,007,199,254,740,993", None]
    month_labels = evaluate_expression(spark, months.month_label("x"), [10, 11], "int")
    assert month_labels == ["October (2005-2025)", "November (2005-2024)"]


def test_presence_flags_across_word_boundaries(spark):
    offsets = [0, 62, 63, 64, 125, 126, 251]
    periods_df = make_df(
        spark, [(100 + offset,) for offset in offsets * 2], "period int"
    )
    flags_df = periods_df.select(
        months.presence_flags("period", 100, 351).alias("flags")
    )
    assert collect_tuples(
        flags_df.select(months.count_present("flags"), months.present_offsets("flags"))
    ) == [(7, offsets)]


def test_text_normalization_and_parsing(spark):
    raw_titles = [
        "The  Otter : a novel / A B.",
        "THE OTTER (Unabridged)",
        "The\notter! [video]",
        "/x",
        "Été 2",
    ]
    assert evaluate_expression(spark, titles.normalize_work_title("x"), raw_titles) == [
        *["the otter"] * 3,
        "",
        "été 2",
    ]
    names = ["Lee, Ann, 1950-", "Ann LEE", "1950-"]
    assert evaluate_expression(spark, titles.creator_key("x"), names) == [
        "ann lee",
        "ann lee",
        "",
    ]
    assert evaluate_expression(
        spark, titles.strip_accents("x"), ["Café", "Cafe\u0301", "漢字"]
    ) == ["Cafe", "Cafe", "漢字"]
    assert evaluate_expression(
        spark, titles.parse_list_entries("x"), [" a b ,, a b,c\t, "]
    ) == [["a b", "c\t"]]
    assert evaluate_expression(
        spark, titles.parse_isbns("x"), ["0, 010 ,000,0 0,00"]
    ) == [["010", "0 0"]]
    ngrams = evaluate_expression(
        spark, titles.character_ngrams("x", 3), ["ab", "aaaa", "\U0001f319\nab"]
    )
    assert ngrams == [[], ["aaa"], ["\U0001f319\na", "\nab"]]


def split_in_spark(spark, lines):
    fields = expr(
        f"transform(slice(tokens, 1, width), token -> {csv_fields.field_text_sql('token')})"
    )
    tokens_df = make_df(spark, [(line,) for line in lines], "x string").withColumn(
        "tokens", csv_fields.tokenize_csv("x")
    )
    return [
        row[0]
        for row in tokens_df.withColumn("width", csv_fields.field_count("tokens"))
        .select(fields)
        .collect()
    ]


@few_examples
@given(st.lists(st.text('",a\\ é', min_size=1, max_size=9), min_size=200))
def test_csv_splitting_matches_python_csv_reader(spark, lines):
    def split_in_python(line):
        is_valid = re.fullmatch(r'(,("([^"]|"")*"|[^",]*))+', f",{line}")
        return next(csv.reader([line], strict=True)) if is_valid else None

    assert split_in_spark(spark, lines) == [split_in_python(line) for line in lines]


def test_csv_splitting_handles_very_long_lines(spark):
    line = '"' + 'ab""' * 100_000 + '"' + ",x" * 50_000
    assert split_in_spark(spark, [line, line + '"']) == [
        ['ab"' * 100_000, *["x"] * 50_000],
        None,
    ]
