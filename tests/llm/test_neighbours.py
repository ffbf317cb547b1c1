import math

import numpy as np
import pandas as pd
import pytest

from queuecast.llm.neighbours.cells import Codebooks
from queuecast.llm.neighbours.search import build_index, measure_recall, search_index
from queuecast.llm.queries import nearest_neighbours
from tests.helpers import session_settings, values
from tests.llm.corpus import table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def recall_with_exact_scores(
    results: pd.DataFrame, vectors: np.ndarray, query_ids: range
) -> float:
    hits = 0
    for query_id in query_ids:
        neighbours = results[results["query_id"] == query_id].sort_values("rank")
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        assert list(neighbours["rank"]) == list(range(1, 11))
        assert list(neighbours["vec_id"]) == sorted(
            neighbours["vec_id"], key=lambda vec_id: (distances[vec_id], vec_id)
        )
        np.testing.assert_allclose(
            neighbours["score"], distances[neighbours["vec_id"]], rtol=1e-12
        )
        hits += (
            neighbours["vec_id"].isin(np.argsort(distances, kind="stable")[:10]).sum()
        )
    return hits / (10 * len(query_ids))


def test_traverse_visits_each_cell_once_in_distance_order():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(7, 3)), rng.normal(size=(5, 2)))
    query = rng.normal(size=5)
    centroids = np.array(
        [[*first, *second] for first in codebooks.first for second in codebooks.second]
    )
    assert list(codebooks.traverse(query)) == list(
        np.argsort(np.linalg.norm(centroids - query, axis=1))
    )
    assert list(codebooks.assign(centroids)) == list(range(35))


def test_clustered_vectors_need_small_scan_fraction_despite_cell_skew(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 9))[rng.integers(30, size=3000)] + rng.normal(
        0, 0.2, (3000, 9)
    )
    vectors[::3] = vectors[0]
    vectors_df = table(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    index = build_index(vectors_df, max_sample=2000)
    queries_df = vectors_df.where("vec_id % 100 = 0")
    assert index.cell_sizes.sum() == index.entries.count() == 3000 and index.share < 0.1
    recall = recall_with_exact_scores(
        search_index(index, queries_df).toPandas(), vectors, range(0, 3000, 100)
    )
    assert measure_recall(index, queries_df) == pytest.approx(recall) and recall >= 0.9


def test_search_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (2, [1.0, -2.0]),
        (1, [1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 0.0],
        [1.0] * 5000,
    ]
    vectors_df = table(
        spark,
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)],
        VECTOR_SCHEMA,
        "cell shard score salt",
    )
    result_df = search_index(
        build_index(vectors_df), vectors_df.where("vec_id NOT IN (1, 2, 3)")
    )
    assert sorted(values(result_df)) == [(0, 1, 1, 0.0), (0, 2, 2, 2.0), (0, 3, 3, 2.0)]


def test_duplicate_ids_do_not_displace_other_neighbours(spark):
    duplicate_id_rows = [(1, [1.0, step / 100]) for step in range(1, 40)]
    vectors_df = table(
        spark,
        [
            (0, [1.0, 0.0]),
            *duplicate_id_rows,
            *((vec_id, [1.0, float(vec_id)]) for vec_id in range(2, 30)),
        ],
        VECTOR_SCHEMA,
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        result_df = search_index(
            build_index(vectors_df)._replace(share=1.0),
            vectors_df.where("vec_id = 0"),
            count=3,
        )
    assert sorted(values(result_df)) == [
        (0, 1, 1, 0.01),
        (0, 2, 2, 2.0),
        (0, 3, 3, 3.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_no_rows_without_other_vectors(spark, rows):
    vectors_df = table(spark, rows, VECTOR_SCHEMA)
    assert search_index(build_index(vectors_df), vectors_df).collect() == []


def test_recall_on_sample_data(spark, sample_dir):
    embeddings = pd.read_parquet(f"{sample_dir}/embeddings.parquet").sort_values(
        "vec_id"
    )
    vectors = np.stack(embeddings["embedding"]).astype(float)
    results = nearest_neighbours(spark, sample_dir).toPandas()
    assert (
        recall_with_exact_scores(results, vectors, range(0, len(vectors), 100)) >= 0.9
    )
