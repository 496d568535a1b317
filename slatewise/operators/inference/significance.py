"""Classical hypothesis tests, computed from aggregates that support partial aggregation before the shuffle.

Missing values are excluded. A test statistic is null when the variance in its denominator is zero.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.functions.distributions import (
    chi_square_upper_tail,
    f_upper_tail,
    t_two_sided,
)
from slatewise.functions.numeric import (
    holds,
    population_variance,
    ratio_or_zero,
    sample_variance,
    snap_to_zero,
)
from slatewise.operators.frames import alias_columns
from slatewise.operators.keyed import lookup
from slatewise.workspace import reusable

SIGNIFICANCE_LEVEL = 0.05

# Smaller p-values are reported as 0.
MIN_P_VALUE = 1e-12


def _add_significance(
    stats_df: DataFrame, p_value: Column, **effect_size: Column
) -> DataFrame:
    results_df = stats_df.withColumns(
        {"p_value": snap_to_zero(p_value, MIN_P_VALUE)} | effect_size
    )
    return results_df.withColumn(
        "significant", holds(F.col("p_value") < SIGNIFICANCE_LEVEL)
    )


def _cohens_d() -> Column:
    return F.try_divide(
        "mean_difference", F.sqrt((F.col("variance_a") + F.col("variance_b")) / 2)
    )


def t_test(
    df: DataFrame, value_col: str, is_a: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Run a pooled-variance t-test comparing the rows where ``is_a`` is true with those where it is false.

    Returns one row per group with at least two values in each sample. The reported variances are population variances.
    """
    samples = {
        "a": F.when(F.col("_is_a"), F.col("_value")),
        "b": F.when(~F.col("_is_a"), F.col("_value")),
    }
    agg_funcs = {"n": F.count, "mean": F.avg, "variance": population_variance}
    aggregates = {
        f"{name}_{label}": agg_func(samples[label])
        for name, agg_func in agg_funcs.items()
        for label in samples
    }
    samples_df = df.select(
        *by, is_a.alias("_is_a"), F.col(value_col).cast("double").alias("_value")
    ).dropna(subset="_value")
    n_a, n_b = F.col("n_a"), F.col("n_b")
    dof = n_a + n_b - 2
    pooled_variance = F.try_divide(
        n_a * F.col("variance_a") + n_b * F.col("variance_b"), dof
    )
    stats_df = (
        samples_df.groupBy(*by)
        .agg(*alias_columns(aggregates))
        .filter((n_a >= 2) & (n_b >= 2))
        .withColumn("mean_difference", snap_to_zero(F.col("mean_a") - F.col("mean_b")))
        .withColumn(
            "t_statistic",
            F.try_divide(
                "mean_difference", F.sqrt(pooled_variance * (1 / n_a + 1 / n_b))
            ),
        )
    )
    return _add_significance(
        stats_df, t_two_sided(F.col("t_statistic"), dof), cohens_d=_cohens_d()
    )


def paired_t_test(
    df: DataFrame, a_col: str, b_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Test whether the mean of ``a_col - b_col`` is zero, for each group with at least two complete pairs."""
    difference = F.col(a_col).cast("double") - F.col(b_col)
    n = F.col("n_pairs")
    standard_error = F.sqrt(F.try_divide(sample_variance(difference), F.count("*")))
    stats_df = (
        df.dropna(subset=[a_col, b_col])
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg(difference).alias("mean_difference"),
            F.try_divide(F.avg(difference), standard_error).alias("t_statistic"),
            population_variance(F.col(a_col)).alias("variance_a"),
            population_variance(F.col(b_col)).alias("variance_b"),
        )
        .filter(n >= 2)
    )
    results_df = _add_significance(
        stats_df, t_two_sided(F.col("t_statistic"), n - 1), cohens_d=_cohens_d()
    )
    return results_df.drop("variance_a", "variance_b")


def ab_test(
    df: DataFrame,
    value_col: str,
    arm_col: str,
    by: Sequence[str] = (),
    control: str = "control",
    treatment: str = "treatment",
) -> DataFrame:
    """Compare the treatment arm with the control arm and recommend an action. Rows from other arms are ignored."""
    results_df = t_test(
        df.filter(F.col(arm_col).isin(control, treatment)),
        value_col,
        F.col(arm_col) == treatment,
        by,
    )
    lift = ratio_or_zero(F.col("mean_difference"), F.col("mean_b"))
    recommendation = (
        F.when(~F.col("significant"), "Gather more data")
        .when(lift > 0, "Deploy treatment")
        .otherwise("Keep control")
    )
    return results_df.select(
        *by,
        F.col("n_b").alias("n_control"),
        F.col("n_a").alias("n_treatment"),
        F.col("mean_b").alias("control_mean"),
        F.col("mean_a").alias("treatment_mean"),
        lift.alias("lift"),
        "t_statistic",
        "p_value",
        "cohens_d",
        "significant",
        recommendation.alias("recommendation"),
    )


def anova(
    df: DataFrame, value_col: str, group_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run a one-way ANOVA for each ``by`` key that has at least two groups and more values than groups."""
    groups_df = (
        df.dropna(subset=[value_col, group_col])
        .groupBy(*by, group_col)
        .agg(
            F.count("*").alias("n"),
            F.avg(value_col).alias("mean"),
            population_variance(F.col(value_col)).alias("variance"),
        )
    )
    groups_df, n = reusable(groups_df), F.col("n")
    grand_means_df = groups_df.groupBy(*by).agg(
        F.try_divide(F.sum(n * F.col("mean")), F.sum(n)).alias("centre")
    )
    deviation = F.col("mean") - F.col("centre")
    # Equal group means can still differ from the grand mean by rounding error, which must not count as an effect.
    deviation = F.when(F.abs(deviation) > 1e-13 * F.abs("centre"), deviation).otherwise(
        0.0
    )

    ss_between = F.col("between")
    ss_within = F.col("within")
    dof_between = F.col("n_groups") - 1
    dof_within = F.col("n_values") - F.col("n_groups")
    stats_df = (
        lookup(groups_df, grand_means_df, by)
        .groupBy(*by)
        .agg(
            F.sum(n).alias("n_values"),
            F.count("*").cast("int").alias("n_groups"),
            F.sum(n * deviation * deviation).alias("between"),
            F.sum(n * F.col("variance")).alias("within"),
        )
        .filter((dof_between > 0) & (dof_within > 0))
        .withColumn(
            "f_statistic",
            F.try_divide(ss_between * dof_within, ss_within * dof_between),
        )
    )
    p_value = f_upper_tail(F.col("f_statistic"), dof_between, dof_within)
    return _add_significance(
        stats_df, p_value, eta_squared=ratio_or_zero(ss_between, ss_between + ss_within)
    ).drop("between", "within")


def chi_square(
    df: DataFrame,
    row_var: str,
    column_var: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Run a chi-square test of independence on two columns, with Yates' correction for 2x2 tables.

    ``weight`` names a count column if the input is already a contingency table in long format. Empty cells are never
    materialized: each contributes its expected count to the statistic, and those counts sum to the grand total minus
    the expected counts of the non-empty cells.
    """
    observed = (
        F.sum(F.col(weight) if weight else F.lit(1)).cast("bigint").alias("observed")
    )
    cells_df = reusable(
        df.dropna(subset=[row_var, column_var])
        .groupBy(*by, row_var, column_var)
        .agg(observed)
        .filter("observed > 0")
    )
    marginals_df = cells_df
    for name, keys in (
        ("row_total", [*by, row_var]),
        ("column_total", [*by, column_var]),
        ("n_values", by),
    ):
        marginals_df = lookup(
            marginals_df,
            cells_df.groupBy(*keys).agg(F.sum("observed").alias(name)),
            keys,
        )

    n = F.col("n_values")
    marginal_product = F.col("row_total").cast("decimal(18,0)") * F.col(
        "column_total"
    ).cast("decimal(18,0)")
    expected = marginal_product.cast("double") / n
    abs_residual = F.abs(F.col("observed") - expected)
    empty_cells_expected = (
        n.cast("decimal(18,0)") * n.cast("decimal(18,0)") - F.sum(marginal_product)
    ).cast("double") / n
    axis_dofs = [F.count_distinct(name) - 1 for name in (row_var, column_var)]
    dof = (axis_dofs[0] * axis_dofs[1]).cast("int")
    # All four cells of a 2x2 table have the same absolute residual, so the correction scales the whole statistic.
    yates_factor = (
        ratio_or_zero(
            F.greatest(F.max(abs_residual) - 0.5, F.lit(0.0)), F.max(abs_residual)
        )
        ** 2
    )
    statistic = (
        F.sum(abs_residual * abs_residual / expected) + empty_cells_expected
    ) * F.when(dof == 1, yates_factor).otherwise(1.0)
    stats_df = (
        marginals_df.groupBy(*by, "n_values")
        .agg(
            dof.alias("degrees_of_freedom"),
            statistic.alias("chi2_statistic"),
            F.least(*axis_dofs).alias("_side"),
        )
        .filter(F.col("degrees_of_freedom") > 0)
    )
    p_value = chi_square_upper_tail(
        F.col("chi2_statistic"), F.col("degrees_of_freedom")
    )
    return _add_significance(
        stats_df,
        p_value,
        cramers_v=F.sqrt(F.col("chi2_statistic") / n / F.col("_side")),
    ).drop("_side")
