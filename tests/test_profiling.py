import json
import math

import numpy as np
import pandas as pd

from slatewise.operators import profiling
from slatewise.plans import profiles
from slatewise.sources.tables import CORE_DATASETS
from tests.support import assert_same_rows

EDGE_CASE_SCHEMA = "row_id int, `a.b` double, same double, empty double, note string"
EDGE_CASE_ROWS = [
    (n, value, 0.1, None, None) for n, value in enumerate([1, 2, 2, 3, 40])
]


def test_profiling_handles_constant_and_empty_columns(table):
    tables = {
        "awkward": table(EDGE_CASE_SCHEMA, EDGE_CASE_ROWS),
        "bare": table("name string", []),
    }
    numeric_df = profiling.numeric_summary(tables).where("column_name != 'a.b'")
    moments_df = numeric_df.select("column_name", "n_values", "std", "kurtosis")
    assert_same_rows(moments_df, [("same", 5, 0, 0), ("empty", 0, None, None)])
    correlations_df = profiling.correlations(tables).select(
        "n_pairs", "correlation", "is_high"
    )
    assert_same_rows(
        correlations_df, [(5, None, False), (0, None, False), (0, None, False)]
    )
    bins_df = profiling.histograms(tables, bins=2).select(
        "column_name", "bin_no", "n_values"
    )
    assert_same_rows(bins_df, [("a.b", 0, 4), ("a.b", 1, 1), ("same", 0, 5)])
    categorical_df = profiling.categorical_summary(tables).drop("dataset")
    assert_same_rows(
        categorical_df, [("note", 1, None, 0, 0, 5), ("name", 1, None, 0, 0, 0)]
    )


def test_full_report_includes_all_sections(table):
    report = (
        profiling.build_full_report(
            {"awkward": table(EDGE_CASE_SCHEMA, EDGE_CASE_ROWS)}
        )
        .drop("dataset")
        .collect()
    )
    metrics = {row[:4]: row.value for row in report}
    assert len(metrics) == len(report)
    assert metrics["overview", None, None, "missing_cells"] == 10
    assert metrics["types", "note", "string", "place"] == 5
    assert metrics["numeric", "a.b", None, "mean"] == 9.6
    assert metrics["distributions", "a.b", None, "mode_value"] == 2
    assert metrics["categorical", "note", None, "null_count"] == 5
    assert metrics["missing_values", "empty", None, "missing_pct"] == 100
    assert metrics["correlations", "a.b", "same", "n_pairs"] == 5
    assert metrics["outliers", "a.b", None, "n_outliers"] == 1


def test_core_dataset_report_matches_pandas(spark, rough_dir):
    report_df = profiles.eda_full_report(spark, rough_dir).where(
        "metric in ('median', 'skewness')"
    )
    expected = []
    for dataset in CORE_DATASETS:
        measures = (
            pd.read_parquet(f"{rough_dir}/{dataset}.parquet")
            .select_dtypes("number")
            .filter(regex="(?<!_id)$")
        )
        for metric, values in (
            ("median", measures.median()),
            ("skewness", measures.skew()),
        ):
            expected += [
                (dataset, column, metric, value) for column, value in values.items()
            ]
    assert_same_rows(
        report_df.select("dataset", "column_name", "metric", "value"), expected
    )


def test_approximate_profile_is_within_tolerance_of_exact(spark, data_dir):
    entries = pd.read_parquet(f"{data_dir}/user_entries.parquet")
    entries_by_month = dict(
        iter(entries.groupby(entries.entry_time.dt.strftime("%Y-%m-01")))
    )
    profile = profiles.profile_entries_approximate(spark, data_dir).collect()
    assert len(profile) == 6 * len(entries_by_month)
    for row in profile:
        values = np.sort(
            entries_by_month[str(row.month_start)][row.column_name].dropna()
        )
        assert row.n_values == len(values)
        assert abs(row.n_unique - len(set(values))) <= max(2, 0.03 * len(set(values)))
        if row.column_name in ("total_score", "payout", "rank"):
            for quantile, estimate in zip((0.25, 0.5, 0.75), row[-3:]):
                rank = quantile * len(values)
                assert (
                    values[math.floor(rank) - 2]
                    <= estimate
                    <= values[math.ceil(rank) + 1]
                )
        else:
            assert row.median is None


def test_previews_include_head_and_tail_rows(spark, tiny_dir):
    previews = (
        profiles.dataset_previews(spark, tiny_dir, rows=2)
        .where("dataset = 'user_profiles'")
        .collect()
    )
    ids = sorted(pd.read_parquet(f"{tiny_dir}/user_profiles.parquet").user_id)
    expected = [
        ("head", 1, ids[0]),
        ("head", 2, ids[1]),
        ("tail", 1, ids[-1]),
        ("tail", 2, ids[-2]),
    ]
    assert_same_rows(
        [
            (row.side, row.place, int(json.loads(row.record)["user_id"]))
            for row in previews
        ],
        expected,
    )


def test_checksums_are_deterministic_and_detect_changes(spark, tiny_dir, rough_dir):
    original, recomputed, changed = (
        {row.checksum for row in profiles.dataset_checksums(spark, input_dir).collect()}
        for input_dir in (tiny_dir, tiny_dir, rough_dir)
    )
    assert len(original) == 5 and original == recomputed and not original & changed
