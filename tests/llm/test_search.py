import math
import random

import numpy as np
from pyspark.sql.functions import col

from hourlake.llm import plans, plans_sql, search
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import with_extra_columns

VECTORS_SCHEMA = "id bigint, vector map<bigint, bigint>"


def brute_force_top_k(queries: dict, vectors: dict, k: int) -> list[tuple]:
    results = []
    for query, weights in queries.items():
        scores = {
            row_id: sum(
                weight * vector.get(term, 0) for term, weight in weights.items()
            )
            for row_id, vector in vectors.items()
            if row_id != query
        }
        top_ids = sorted(scores, key=lambda row_id: (-scores[row_id], row_id))[:k]
        results += [
            (query, rank, row_id, scores[row_id])
            for rank, row_id in enumerate(top_ids, 1)
        ]
    return results


def test_sharded_top_k_matches_brute_force_for_signed_sparse_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(search, "POSTINGS_PER_TASK", 700)
    rng = random.Random(0)
    rows = {
        i: {
            term: rng.randint(-4, 9)
            for term in rng.sample(range(30), rng.randint(0, 12))
        }
        for i in range(300)
    }
    rows |= {i: rows[1] for i in range(300, 450)}
    queries = {i: rows[i] for i in range(0, 450, 3)} | {999: {77: 5}}
    dfs = [
        spark.createDataFrame(list(data.items()), VECTORS_SCHEMA)
        for data in (queries, rows)
    ]
    assert_same_rows(
        search.top_k(*dfs, k=4, skip_own=True), brute_force_top_k(queries, rows, 4)
    )


def test_skips_posting_list_traversal_for_low_weight_terms(monkeypatch):
    # Every row has a common low-weight term; a few also have a rare high-weight term.
    terms = [[0, 1] if row % 100 == 0 else [0] for row in range(1000)]
    flat = np.concatenate(terms)
    index = search.InvertedIndex(
        np.arange(1000), np.cumsum([0, *map(len, terms)]), flat, 1 + 50 * flat
    )
    traverse, traversed = index._traverse, []
    monkeypatch.setattr(
        index, "_traverse", lambda *a: traversed.extend(a[0]) or traverse(*a)
    )
    ids, scores = index.search(np.array([0, 1]), np.array([1, 1]), 3)
    assert (ids.tolist(), scores.tolist(), traversed) == ([0, 100, 200], [52] * 3, [1])


def test_handles_edge_case_embeddings(spark):
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, [-1.0, 1.0, 9.0]),
        (4, None),
    ]
    rows += [
        (5, [None, 1.0]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (8, [3e38]),
        (None, [1.0]),
    ]
    embeddings = spark.createDataFrame(rows, "id bigint, embedding array<float>")
    vectors = embeddings.withColumn("vector", search.quantise(col("embedding")))
    vectors = with_extra_columns(vectors, "shard", "terms", "score")
    actual = search.top_k(vectors.where("id IN (0, 4, 6)"), vectors, k=5, skip_own=True)
    assert_same_rows(
        actual, [(0, 1, 1, 256 * 128), (0, 2, 2, 0), (0, 3, 3, -256 * 257)]
    )
    assert search.top_k(vectors, vectors.limit(0), k=5).isEmpty()
    assert search.top_k(vectors.limit(0), vectors, k=5).isEmpty()
    assert search.top_k(
        vectors.where("id = 0"), vectors.where("id = 0"), 5, True
    ).isEmpty()


def test_nearest_embeddings_match_sql_on_sample_data(spark, samples):
    data_dir = str(samples / "sf0.1")
    actual = plans.nearest_embeddings(spark, data_dir)
    assert assert_matches_sql(actual, plans_sql.NEAREST_EMBEDDINGS, data_dir) > 0
