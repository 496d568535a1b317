import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from slatewise.functions import distributions, fantasy, odds
from slatewise.functions.hashing import checksum
from slatewise.functions.numeric import sample_variance
from slatewise.functions.text import (
    is_valid_json,
    parse_as,
    parse_datetime,
    parse_decimal,
)


@pytest.fixture
def apply(table):
    """Return a helper that evaluates a single-column function on a list of values."""

    def evaluate(column_fn, values, data_type="double"):
        df = table(f"x {data_type}", [(value,) for value in values])
        return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]

    return evaluate


def test_odds_conversions_and_recommendation(apply):
    prices = [150, -150, 100, 0, None]
    assert apply(odds.implied_probability, prices) == [0.4, 0.6, 0.5, 0.0, None]
    assert apply(odds.payout, prices) == [1.5, 100 / 150, 1.0, None, None]
    assert apply(odds.recommendation, [0.021, 0.02, 0.0]) == ["Bet", "Marginal", "Pass"]


def test_bins_are_right_inclusive(apply):
    assert apply(fantasy.risk_class, [-1, -0.5, 33, 33.1, 66, 100, 100.1, None]) == [
        None,
        0,
        0,
        1,
        1,
        2,
        None,
        None,
    ]
    assert apply(fantasy.account_tier, [1_000, 1_000.01, 50_000, 6e4]) == [
        "bronze",
        "silver",
        "gold",
        "platinum",
    ]
    assert apply(fantasy.value_rating, [3, 5, 5.1, None]) == [
        "Fair",
        "Good",
        "Excellent",
        None,
    ]


def test_string_parsing_is_strict(apply):
    decimals = apply(
        parse_decimal, ["1.5e2", "-.5", "1d", "NaN", " 1", "1\n", "1:31.2"], "string"
    )
    assert decimals == [150, -0.5] + [None] * 5
    integers = apply(
        lambda text: parse_as(text, LongType()),
        ["+7", "12.0", "12.5", "9" * 20],
        "string",
    )
    assert integers == [7, 12, None, None]
    timestamps = apply(
        parse_datetime,
        ["2024-02-29", "2024-03-01 08:00:09", "2023-02-29", "2024"],
        "string",
    )
    assert timestamps == [
        datetime(2024, 2, 29),
        datetime(2024, 3, 1, 8, 0, 9),
        None,
        None,
    ]


def test_is_valid_json_requires_single_complete_value(apply):
    valid = ["[]", ' {\n"a": [1]}\n', "null", '"text"', '{"a":1,"a":2}']
    # Synthetic response bodies, intentionally malformed.
    invalid = [
        None,
        "",
        "<html>",
        '[{"a":1}',
        "[1] x",
        "[1]]",
        "[1],[2]",
        "{'a':1}",
        "[NaN]",
        '[{"a":[1,}]',
        "[1,]",
    ]
    assert apply(is_valid_json, valid + invalid, "string") == [True] * len(valid) + [
        False
    ] * len(invalid)


def test_constant_column_has_zero_variance_across_partitions(spark):
    constant_df = spark.range(1_001, numPartitions=7).select(
        (F.col("id") * 0 + 0.1).alias("x")
    )
    assert constant_df.agg(sample_variance(F.col("x"))).first()[0] == 0.0


def test_checksum_detects_duplicates_and_nulls_but_ignores_row_order(table):
    def compute_checksum(rows):
        df = table("a int, b int", rows)
        return df.agg(checksum(df)).first()[0]

    assert compute_checksum([(1, 2), (3, None)]) == compute_checksum(
        [(3, None), (1, 2)]
    )
    assert (
        len(
            {
                compute_checksum(rows)
                for rows in ([], [(1, None)], [(None, 1)], [(None, 1)] * 2)
            }
        )
        == 4
    )


def test_t_distribution_tails_match_closed_forms(apply):
    points = [0.0, 0.01, 1.0, -2.5, 40.0]
    closed_forms = {
        1: lambda t: 1 - 2 / math.pi * math.atan(abs(t)),
        2: lambda t: 1 - abs(t) / math.sqrt(2 + t * t),
        10**9: lambda t: math.erfc(abs(t) / math.sqrt(2)),
    }
    for dof, tail_fn in closed_forms.items():
        p_values = apply(
            lambda t: distributions.t_two_sided(t, F.lit(dof)), [*points, None]
        )
        assert p_values.pop() is None
        assert p_values == pytest.approx(list(map(tail_fn, points)), rel=1e-6)


def test_f_chi_square_and_kolmogorov_tails_match_reference_values(apply):
    points = [0.0, 0.3, 2.9, 9.0, 50.0]
    assert apply(
        lambda x: distributions.f_upper_tail(x, F.lit(2), F.lit(7)), points
    ) == pytest.approx([(1 + 2 * x / 7) ** -3.5 for x in points], rel=1e-10)
    assert apply(
        lambda x: distributions.chi_square_upper_tail(x, F.lit(1)), points
    ) == pytest.approx([math.erfc(math.sqrt(x / 2)) for x in points], rel=1e-10, abs=0)
    assert apply(
        lambda x: distributions.chi_square_upper_tail(x, F.lit(4)), points
    ) == pytest.approx(
        [math.exp(-x / 2) * (1 + x / 2) for x in points], rel=1e-10, abs=0
    )
    p_values = apply(
        distributions.kolmogorov_upper_tail, [0.0, 0.82757, 1.35810, 1.62762]
    )
    assert p_values == pytest.approx([1.0, 0.5, 0.05, 0.01], rel=1e-4)
