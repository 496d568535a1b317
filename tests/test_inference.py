from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from slatewise.operators.inference import bootstrap, significance
from slatewise.operators.inference.normality import shapiro_wilk
from slatewise.plans import experiments
from tests.support import assert_same_rows

# Two published samples: the weights of eleven men (Shapiro and Wilk, 1965) and the fuel economy of 32 cars
# (Henderson and Velleman, 1981).
WEIGHTS = "148 154 158 160 161 162 166 170 182 195 236"
FUEL_ECONOMY = (
    "21.0 21.0 22.8 21.4 18.7 18.1 14.3 24.4 22.8 19.2 17.8 16.4 17.3 15.2 10.4 10.4 "
    "14.7 32.4 30.4 33.9 21.5 15.5 15.2 13.3 19.2 27.3 26.0 30.4 15.8 19.7 15.0 21.4"
)


def test_t_test_and_anova_run_without_grouping_keys(table):
    df = table(
        "side string, x double",
        [("a", 1), ("a", 2), ("a", 3), ("b", 4), ("b", 5), ("b", 6), ("b", None)],
    )
    t_result = significance.t_test(df, "x", F.col("side") == "a").first()
    anova_result = significance.anova(df, "x", "side").first()
    assert (t_result.t_statistic, t_result.p_value) == pytest.approx(
        (-3.674235, 0.021312), abs=1e-6
    )
    assert (
        anova_result.f_statistic,
        anova_result.p_value,
        anova_result.eta_squared,
    ) == pytest.approx((13.5, t_result.p_value, 13.5 / 17.5))


def test_constant_samples_return_null_statistics(table):
    df = table("side string, x double", [("a", 0.1)] * 3 + [("b", 0.1)] * 7)
    t = significance.t_test(df, "x", F.col("side") == "a").first()
    assert (t.mean_difference, t.t_statistic, t.p_value, t.cohens_d, t.significant) == (
        0,
        None,
        None,
        None,
        False,
    )
    assert significance.anova(df, "x", "side").first()[2:] == (None, None, 0.0, False)


@pytest.mark.parametrize(
    "counts", [[[10, 0], [3, 9]], [[10, 0, 5], [0, 9, 4], [7, 7, 0]]]
)
def test_chi_square_includes_zero_count_cells(table, counts):
    observed = np.array(counts)
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    deviations = np.abs(observed - expected) - (0.5 if observed.size == 4 else 0)
    contingency_df = table(
        "r int, c int, n int", [(*index, n) for index, n in np.ndenumerate(observed)]
    )
    result = significance.chi_square(contingency_df, "r", "c", weight="n").first()
    assert result.chi2_statistic == pytest.approx((deviations**2 / expected).sum())


def test_shapiro_wilk_matches_published_results(table):
    samples = {
        "weights": WEIGHTS,
        "fuel": FUEL_ECONOMY,
        "three": "1 2 4",
        "two": "1 2",
        "flat": "5 5 5 5",
    }
    rows = [
        (name, index, float(x))
        for name, text in samples.items()
        for index, x in enumerate(text.split())
    ]
    result_df = shapiro_wilk(
        table("name string, place int, x double", rows), "x", ["place"], ["name"]
    )
    assert_same_rows(
        result_df.select(
            "name", F.round("w_statistic", 4), F.round("p_value", 4), "is_normal"
        ),
        [
            ("weights", 0.7888, 0.0067, False),
            ("fuel", 0.9476, 0.1229, True),
            ("three", 0.9643, 0.6369, True),
        ],
    )


def test_shapiro_wilk_false_positive_rate_is_five_percent(table):
    sample_normal = np.random.default_rng(3).normal
    rows = [
        (n, trial, index, sample_normal())
        for n in (4, 5, 6, 12)
        for trial in range(1_500)
        for index in range(n)
    ]
    result_df = shapiro_wilk(
        table("n int, trial int, place int, x double", rows),
        "x",
        ["place"],
        ["n", "trial"],
    )
    for _, pass_rate in (
        result_df.groupBy("n").agg(F.avg(F.col("is_normal").cast("int"))).collect()
    ):
        assert pass_rate == pytest.approx(0.95, abs=0.02)


def test_shapiro_wilk_splits_large_samples_into_blocks(table, as_if_large):
    rng = np.random.default_rng(0)
    values = np.concatenate([1e6 + rng.normal(size=5_000), rng.exponential(size=700)])
    result_df = shapiro_wilk(
        table("place int, x double", enumerate(values)), "x", ["place"]
    )
    assert_same_rows(
        result_df.select("block_no", "n_samples", "is_normal"),
        [(0, 5_000, True), (1, 700, False)],
    )


def test_normality_covers_all_non_constant_experiment_metrics(spark, rough_dir):
    metrics_pdf = pd.read_parquet(
        f"{rough_dir}/experiment_metrics.parquet"
    ).drop_duplicates()
    group_counts = metrics_pdf.groupby(["experiment_id", "metric"]).metric_value.agg(
        ["count", "nunique"]
    )
    expected = (
        group_counts.query("count >= 3 and nunique > 1")["count"]
        .reset_index()
        .values.tolist()
    )
    result_df = experiments.normality_of_metrics(spark, rough_dir)
    assert_same_rows(result_df.select("experiment_id", "metric", "n_samples"), expected)


def test_chunked_bootstrap_matches_exact_distribution(table, monkeypatch):
    monkeypatch.setattr(bootstrap, "_CHUNK_VALUES", 2)
    values = [1.0, 2.0, 2.0, 5.0, 9.0, 30.0]
    all_resamples = np.array(list(product(values, repeat=len(values))))
    intervals = bootstrap.bootstrap_intervals(
        table("x double", [(x,) for x in [*values, None]]), "x"
    ).collect()
    assert Counter(row.statistic for row in intervals) == Counter(bootstrap.STATISTICS)
    for row in intervals:
        statistic_fn = getattr(np, row.statistic)
        exact_stats = statistic_fn(all_resamples, axis=1)
        assert (row.n_values, row.point_estimate) == (
            6,
            pytest.approx(statistic_fn(values)),
        )
        assert row.std_error == pytest.approx(exact_stats.std(), rel=0.04)
        assert (
            np.percentile(exact_stats, 1.5) - 1e-9
            <= row.ci_lower
            <= np.percentile(exact_stats, 3.5) + 1e-9
        )
        assert (
            np.percentile(exact_stats, 96.5) - 1e-9
            <= row.ci_upper
            <= np.percentile(exact_stats, 98.5) + 1e-9
        )


def test_player_bootstrap_is_deterministic_and_matches_analytic_std_error(
    spark, data_dir
):
    first_run, second_run = (
        experiments.bootstrap_intervals(spark, data_dir).collect() for _ in range(2)
    )
    assert sorted(first_run) == sorted(second_run)
    std_by_position = {
        row.position: row.point_estimate for row in first_run if row.statistic == "std"
    }
    for row in first_run:
        if row.statistic == "mean":
            assert row.std_error == pytest.approx(
                std_by_position[row.position] / row.n_values**0.5, rel=0.04
            )
