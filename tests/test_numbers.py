"""Tests for parsing, formatting and averaging four-decimal numbers, and for exact vector distances."""

import math
import re
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from diurnal.functions.exact import exact_ratio, float_to_units, floored_mean
from diurnal.functions.numbers import parse_number, parse_numbers, format_decimal
from diurnal.functions.vectors import squared_distance
from diurnal.operators.moments import compute_feature_moments
from tests import rows

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)
units_strategy = st.integers(-(10**12) + 1, 10**12 - 1) | st.integers(-(10**6), 10**6)


def evaluate_column(spark, inputs, schema, column):
    return [
        row[0] for row in rows.table(spark, inputs, schema).select(column).collect()
    ]


def parse(spark, texts):
    return evaluate_column(
        spark, [(text,) for text in texts], "text string", parse_number(col("text"))
    )


def test_parse_number_rounds_half_away_from_zero_to_four_decimals(spark):
    cases = {
        "7": 7,
        "+.5": 0.5,
        "5.": 5,
        "5.0E-4": 0.0005,
        "0.00005": 0.0001,
        "-0.00005": -0.0001,
        "0.00004": 0,
    }
    cases |= {"0" * 50 + "1": 1, "1." + "0" * 50 + "1": 1, "1" + "0" * 50 + "e-50": 1}
    cases |= {
        "99999999.99994": "99999999.9999",
        "0e999999999": 0,
        "1e-999999999": 0,
        "-7.5E-99999999999": 0,
    }
    assert parse(spark, cases) == rows.to_decimals(*cases.values())


def test_parse_number_returns_null_for_malformed_or_out_of_range_input(spark):
    texts = [
        "",
        ".",
        "-",
        "NaN",
        "Infinity",
        "41.5F",
        "41,5",
        "1e",
        "e5",
        ".e5",
        "0x10",
    ]
    texts += ["\N{ARABIC-INDIC DIGIT ONE}", "\N{MINUS SIGN}1", " 1", "1\t", "1\x85"]
    texts += [
        "1e8",
        "99999999.99995",
        "1e999999999",
        "1e2147483647",
        "1e99999999999",
        "0.0.0e5",
        "1-0e5",
        "0e5-",
    ]
    assert parse(spark, texts) == [None] * len(texts)


def test_parse_number_matches_reference_grammar_on_all_short_inputs(spark):
    texts = [""]
    for _ in range(5):
        texts = [""] + [text + character for text in texts for character in "05.-e"]

    def reference_parse(text):
        if (
            re.fullmatch(r"-?(\d+\.?\d*|\.\d+)(e-?\d+)?", text)
            and abs(Decimal(text)) < 10**8
        ):
            return Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        return None

    assert parse(spark, texts) == [reference_parse(text) for text in texts]


def test_parse_numbers_returns_null_for_invalid_field_or_wrong_field_count(spark):
    texts = ["1|0e999999999|-3e1", "1|2", "1|2|3|", "1||3", "1|2|1e8", "1|2|3|4", None]
    actual = evaluate_column(
        spark, [(text,) for text in texts], "text string", parse_numbers(col("text"), 3)
    )
    assert actual == [[1, 0, -30]] + [None] * 6


def test_format_decimal_uses_fewest_digits(spark):
    texts = [
        "0.0",
        "50.0",
        "100.0",
        "-1.3334",
        "10.05",
        "0.001",
        "5.0E-4",
        "-1.0E-4",
        "9999999.9999",
    ]
    texts += ["1.0E7", "1.25E7", "-9.99999999999E7", "1.00000000001E7"]
    values = [(Decimal(text),) for text in texts]
    assert (
        evaluate_column(
            spark, values, "value decimal(12,4)", format_decimal(col("value"))
        )
        == texts
    )


@few_examples
@given(st.lists(units_strategy, min_size=30))
def test_format_and_parse_round_trip(spark, units):
    values = [Decimal(unit).scaleb(-4) for unit in units]
    round_trip = parse_number(format_decimal(col("value")))
    assert (
        evaluate_column(
            spark, [(value,) for value in values], "value decimal(12,4)", round_trip
        )
        == values
    )


@few_examples
@given(
    st.lists(
        st.tuples(
            st.integers(-(10**9), 10**9), st.integers(1, 10**14 - 1), st.integers(-1, 1)
        ),
        min_size=30,
    )
)
def test_floored_mean_is_exact_near_rounding_boundaries(spark, cases):
    totals = [(mean * count + offset, count) for mean, count, offset in cases]
    inputs = [(Decimal(total).scaleb(-4), count) for total, count in totals]
    actual = evaluate_column(
        spark,
        inputs,
        "total decimal(38,4), n bigint",
        floored_mean(col("total"), col("n")),
    )
    assert actual == [Decimal(total // count).scaleb(-4) for total, count in totals]


def test_exact_ratio_preserves_order_beyond_double_precision(spark):
    counts = [(10**12 - 2, 10**12 - 1), (10**12 - 1, 10**12)]
    lower, higher = evaluate_column(
        spark, counts, "a bigint, b bigint", exact_ratio(col("a"), col("b"))
    )
    assert lower < higher


def test_float_to_units_rounds_exact_binary_value(spark):
    # As 32-bit floats, 0.00005 is just below a rounding midpoint and 0.00015 is just above one. 1/32 is an exact tie.
    floats = [(0.00005,), (0.00015,), (0.03125,), (-0.03125,)]
    assert evaluate_column(
        spark, floats, "value float", float_to_units(col("value"))
    ) == [0, 2, 313, -313]


@few_examples
@given(st.lists(st.lists(units_strategy, min_size=6, max_size=6), min_size=20))
def test_squared_distances_are_exact_at_any_magnitude(spark, vectors):
    pairs = [(vector[:3], vector[3:]) for vector in vectors]
    distance_variants = array(
        squared_distance("a", "b"), squared_distance("a", "b", width=3)
    )
    expected = [
        [sum((x - y) ** 2 for x, y in zip(a, b, strict=True))] * 2 for a, b in pairs
    ]
    assert (
        evaluate_column(
            spark, pairs, "a array<bigint>, b array<bigint>", distance_variants
        )
        == expected
    )


@few_examples
@given(st.lists(st.lists(units_strategy, min_size=1, max_size=5), min_size=20))
def test_moments_are_exact_at_any_magnitude(spark, groups):
    points = [(key, [value]) for key, values in enumerate(groups) for value in values]
    moments = compute_feature_moments(
        rows.table(spark, points, "key int, vector array<bigint>"), ["key"]
    )
    for key, mean, stddev in rows.collect_tuples(
        moments, "key", "floored_mean", "floored_deviation"
    ):
        values = groups[key]
        exact_mean = Fraction(sum(values), len(values))
        variance = sum((value - exact_mean) ** 2 for value in values) / len(values)
        assert (mean, stddev) == (
            math.floor(exact_mean),
            math.isqrt(math.floor(variance)),
        )
