import math

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from slatewise.llm import queries
from slatewise.llm.neighbours import TreeSearch, VantageIndex, build_vp_tree, recall
from slatewise.llm.top_scores import MAX_SCORE, top_inner_products
from tests.llm.corpus import (
    brute_force_top_k,
    filter_finite_vectors,
    make_edge_case_vectors,
)
from tests.support import assert_same_rows


def test_exact_vp_tree_search_matches_brute_force(embeddings):
    df = embeddings(make_edge_case_vectors())
    valid_vectors = {
        n: v
        for n, v in filter_finite_vectors(make_edge_case_vectors()).items()
        if any(v)
    }
    actual = VantageIndex.build(df, leaf_size=4).search(
        df.filter("vec_id % 20 = 0"), 7, 1, block_rows=30
    )
    assert_same_rows(
        actual,
        brute_force_top_k(valid_vectors, [n for n in valid_vectors if n % 20 == 0], 7),
    )


def test_approximate_search_reduces_comparisons_with_bounded_error():
    vectors = np.random.default_rng(1).normal(size=(6_000, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = pa.table({"vec_id": np.arange(6_000), "embedding": vectors.tolist()})
    exact, approx = (
        TreeSearch(build_vp_tree(rows, 16), rows[:200], 5, factor).run()
        for factor in (1, 3)
    )
    assert np.allclose(exact.scores, -np.sort(-vectors[:200] @ vectors.T)[:, 1:6])
    assert 2 * approx.n_compared < exact.n_compared < 200 * 6_000 / 4
    assert (1 - approx.scores <= 3**2 * (1 - exact.scores)).all() and (
        approx.ids != exact.ids
    ).any()


def test_nearest_neighbours_query_meets_recall_target(spark, table, data_dir):
    columns = pq.read_table(f"{data_dir}/embeddings.parquet").to_pydict()
    vectors = dict(zip(columns["vec_id"], columns["embedding"]))
    exact = brute_force_top_k(vectors, [n for n in vectors if n % 20 == 0], 20)
    schema = "query_id long, rank int, vec_id long, score double"
    assert (
        recall(queries.nearest_neighbours(spark, data_dir), table(schema, exact)) >= 0.9
    )
    assert recall(table(schema, exact[::2]), table(schema, exact)) == 0.5


def test_histogram_selection_matches_brute_force(embeddings):
    df = embeddings(make_edge_case_vectors())
    quantized = {
        n: [math.floor(1024 * x) for x in vector]
        for n, vector in filter_finite_vectors(make_edge_case_vectors()).items()
    }
    actual = top_inner_products(
        df, df.filter("vec_id % 20 = 0"), bins=1_000, block_rows=30
    )
    assert_same_rows(
        actual, brute_force_top_k(quantized, [n for n in quantized if n % 20 == 0], 10)
    )


def test_scores_beyond_double_precision_stay_exact_with_fewer_than_k_candidates(
    embeddings,
):
    df = embeddings(
        [
            (0, [2.0**30, 1.0]),
            (1, [2.0**30, 1.0]),
            (2, [2.0**30, 2.0]),
            (3, [-1e30, 0.0]),
        ]
    )
    actual = top_inner_products(df, df.filter("vec_id = 0"), scale=1, bins=1 << 21)
    assert_same_rows(
        actual, [(0, 1, 2, 2**60 + 2), (0, 2, 1, 2**60 + 1), (0, 3, 3, -MAX_SCORE)]
    )


def test_highest_inner_products_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(queries.HIGHEST_INNER_PRODUCTS_SQL).to_arrow_table()
    assert_same_rows(
        queries.highest_inner_products(spark, data_dir).toArrow(), expected
    )


def test_search_returns_no_rows_without_candidates_or_queries(embeddings):
    empty_df = embeddings([])
    single_df = embeddings([(0, [1.0])])
    for vectors_df, query_df in (
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert (
            VantageIndex.build(vectors_df).search(query_df).count()
            == top_inner_products(vectors_df, query_df).count()
            == 0
        )
