"""Tests for column expressions, using hand-computed cases and generated input checked against a Python reference."""

import itertools
from datetime import UTC, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sellerbooks.functions import campaigns, delimited, text
from sellerbooks.functions.amounts import parse_local_amount, plain_count, plain_money
from sellerbooks.functions.times import parse_posting_time
from tests import brute_force
from tests.builders import make_mojibake


def evaluate_expression(spark, expression, values):
    """Evaluate the expression for each value, supplied as the string column ``x``."""
    df = spark.createDataFrame(pa.table({"x": pa.array(list(values), pa.string())}))
    return df.select(expression).toArrow().column(0).to_pylist()


def assert_evaluates_to(spark, expression, cases):
    assert dict(zip(cases, evaluate_expression(spark, expression, cases))) == cases


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def parse_amounts(spark, texts, country, legacy):
    df = spark.createDataFrame(
        pa.table({"x": pa.array(texts, pa.string()), "country": [country] * len(texts)})
    )
    return (
        df.select(parse_local_amount("x", legacy=legacy))
        .toArrow()
        .column(0)
        .to_pylist()
    )


@pytest.mark.parametrize(
    ("written", "country", "correct", "legacy"),
    [
        ("1,234.56", "US", "1234.56", "1234.56"),
        ("12,5", "DE", "12.5", "12.5"),
        ("\u22121\u202f234,56", "FR", "-1234.56", "-1234.56"),
        ("1.234,56", "DE", "1234.56", "1.2346"),
        ("1,234", "JP", "1234", "1.234"),
        ("1,234", "CA", "1.234", "1.234"),
        ("1,234,567", "JP", "1234567", None),
        ("-0.00005", "US", "-0.0001", "-0.0001"),
        ("0." + "4" * 60, "US", "0.4444", "0.4444"),
        ("99999999999999.99995", "US", None, None),
        ("12\n", "US", None, None),
    ],
)
def test_parse_local_amount_known_values(spark, written, country, correct, legacy):
    assert parse_amounts(spark, [written], country, False) == [
        correct and Decimal(correct)
    ]
    assert parse_amounts(spark, [written], country, True) == [
        legacy and Decimal(legacy)
    ]


@pytest.mark.parametrize(
    ("country", "legacy"), [("US", False), ("DE", False), ("JP", True)]
)
def test_parse_local_amount_matches_reference_for_all_short_strings(
    spark, country, legacy
):
    texts = [
        *generate_all_strings("5,.- ", 6),
        *generate_all_strings("0+e\u2212\u00a0٣", 3),
        None,
    ]
    assert parse_amounts(spark, texts, country, legacy) == [
        brute_force.amount(item, country, legacy) for item in texts
    ]


def test_plain_number_parsing_matches_reference(spark):
    texts = [
        *generate_all_strings("10.-e ", 4),
        "9223372036854775807",
        "9223372036854775808",
        "1,000",
        "NaN",
        None,
    ]
    assert evaluate_expression(spark, plain_money("x"), texts) == [
        brute_force.money(item) for item in texts
    ]
    assert evaluate_expression(spark, plain_count("x"), texts) == [
        brute_force.count(item) for item in texts
    ]


def parse_csv_texts(spark, texts):
    df = spark.createDataFrame(pa.table({"x": texts})).select(
        delimited.split_records(F.col("x")).alias("records")
    )
    cells = F.when(
        ~delimited.has_unclosed_quote(F.col("records")),
        F.transform("records", delimited.split_cells),
    )
    unquote_expr = f"transform(cells, record -> transform(record, cell -> {delimited.unquote_sql('cell')}))"
    return (
        df.select(cells.alias("cells"))
        .selectExpr(unquote_expr)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def test_csv_parsing_matches_csv_module_for_all_short_strings(spark):
    texts = generate_all_strings('a,"\n\r ', 5)
    assert parse_csv_texts(spark, texts) == [
        brute_force.parse_csv_records(item) for item in texts
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text('ab,,""\n\r\t\\é😀', max_size=40), min_size=30, max_size=60))
def test_csv_parsing_matches_csv_module_for_random_strings(spark, texts):
    assert parse_csv_texts(spark, texts) == [
        brute_force.parse_csv_records(item) for item in texts
    ]


def test_large_cells_and_records_do_not_cause_stack_overflow(spark):
    cell = 'a"\n' * 100_000
    quoted = '"' + cell.replace('"', '""') + '"'
    assert parse_csv_texts(spark, ["\n" * 100_000 + quoted + ",x" * 100_000]) == [
        [[cell, *["x"] * 100_000]]
    ]


def test_extracts_product_tokens_from_campaign_names(spark):
    cleaned = campaigns.product_list(campaigns.strip_noise(F.col("x")))
    noisy_names = [
        "AMS_Ads_HM101-ASIN",
        "HM101-EAN",
        "HM101 new(1)",
        "Brand-HM101",
        "Video HM101",
        "HM101-201217",
    ]
    cases = {
        **{
            name: ["HM101"]
            for name in [*noisy_names, "HM101_VIDEO", "HM101 HM102", "HM101，a\nb"]
        },
        "HM101+HM102,auto": ["HM101", "HM102"],
        "HM101 102 103": ["HM101", "HM102", "HM103"],
        "HM1012 103": ["HM101", "HM103"],
        "HM101 new": ["HM101 new"],
        "hm101 102": ["hm101 102"],
        "HM101+": ["HM101", ""],
        "USB-100": ["U"],
        "HM auto": [""],
        "BED100": [""],
        None: [None],
    }
    assert_evaluates_to(
        spark,
        campaigns.split_product_tokens(campaigns.expand_shorthand(cleaned)),
        cases,
    )


def test_naming_rules_are_configurable(spark):
    rules = campaigns.NamingRules(list_end=";")
    assert_evaluates_to(
        spark, campaigns.product_list(F.col("x"), rules), {"USB-100;x": "USB-100"}
    )


def test_fuzzy_patterns(spark):
    cases = {
        "AB12-34": "A%12%",
        "SW205": "S%205%",
        "SK205": "%S205%",
        "HM-X-77": "%77%",
        "HM1": "%HM1%",
        "HM-": "%%",
    }
    assert_evaluates_to(
        spark,
        campaigns.build_fuzzy_pattern(F.col("x")),
        cases | dict.fromkeys(["U", "S-x", "", None]),
    )


def test_parse_posting_time(spark):
    expected = datetime(2024, 10, 3, 12, 2, 3, tzinfo=UTC)
    valid = [
        "Oct 3, 2024 5:02:03 AM PDT",
        "Oct 3, 2024 12:02:03 PM UTC",
        "3 Oct 2024 04:02:03 PST",
        "3 oct. 2024 12:02:03 UTC",
        "03.10.2024 12:02:03 UTC",
        "2024/10/03 21:02:03 JST",
    ]
    invalid = [
        "Feb 30, 2024 1:02:03 PM PST",
        "Oct 3, 2024 13:02:03 PM PDT",
        "03.10.2024 24:00:00 UTC",
        "03.10.2024 12:02:60 UTC",
        "3 oct 2024 12:02:03 UTC",
        "03.10.2024 12:02:03",
        "03.10.2024 12:02:03 UTC\n",
        None,
    ]
    assert_evaluates_to(
        spark,
        parse_posting_time(F.col("x")),
        dict.fromkeys(valid, expected) | dict.fromkeys(invalid),
    )


def test_shift_jis_mojibake_is_repaired_only_when_lossless(spark):
    # Deliberately corrupted text, plus valid text that resembles mojibake.
    unchanged = [make_mojibake("注文") + "\ufffd", "Käse", "😀", "齄", "why?", "", None]
    cases = {
        make_mojibake(word): word for word in ["注文", "サービス料 A?", "週末―セール"]
    } | {item: item for item in unchanged}
    df = spark.createDataFrame(pa.table({"x": list(cases)}))
    with text.asian_charsets(spark):
        repaired_df = df.select("x", text.repair_shift_jis_mojibake(F.col("x")))
    assert dict(repaired_df.collect()) == cases
    assert spark.conf.get("spark.sql.legacy.javaCharsets") == "false"


def test_trims_trailing_whitespace_and_normalizes_model_variants(spark):
    trim_cases = {
        " a b\u3000\u00a0\t\n": " a b",
        "a\u200b": "a\u200b",
        " ": "",
        None: None,
    }
    assert_evaluates_to(spark, text.trim_end(F.col("x")), trim_cases)
    assert_evaluates_to(
        spark,
        text.normalize_model(F.col("x")),
        {"M1-New\t": "M1", "M-\tNew1": "M1", "M1-new": "M1-new"},
    )
