import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hourlake.llm import crowds, frames, near_duplicates
from hourlake.llm.shingles import Shingles
from tests.llm.corpus import (
    TextGenerator,
    assert_extra_columns_preserved,
    documents,
    tokenize,
    with_extra_columns,
)


def shingle_weights(text: str) -> dict:
    words = tokenize(text)
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def probability_jaccard(x: dict, y: dict) -> float:
    all_shingles = list(x.keys() | y.keys())
    a, b = (
        np.array([weights.get(shingle, 0) for shingle in all_shingles])
        for weights in (x, y)
    )
    is_shared = (a > 0) & (b > 0)
    return float(
        (
            1 / np.maximum(a / a[is_shared, None], b / b[is_shared, None]).sum(axis=1)
        ).sum()
    )


def brute_force_classes(texts: list[str]) -> dict[int, int]:
    weights, clusters = [shingle_weights(text) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if (
            clusters[a] != clusters[b]
            and probability_jaccard(weights[a], weights[b]) >= 0.8 - 1e-9
        ):
            low, high = sorted((clusters[a], clusters[b]))
            clusters = [
                low if cluster_id == high else cluster_id for cluster_id in clusters
            ]
    return dict(enumerate(clusters))


def test_similarity_is_exact_and_minhash_signatures_approximate_it():
    gen = TextGenerator()
    base, phrase = gen.text(120), gen.text(8)
    texts = [base, gen.edited(base, 3), f"{base} {f'{phrase} ' * 30}"]
    texts += [f"{phrase} {phrase}", "ba"]
    shingles = Shingles.of(pa.array(texts), 5)
    signatures = shingles.signatures(4096)
    for a, b in combinations(range(len(texts)), 2):
        expected = probability_jaccard(
            shingle_weights(texts[a]), shingle_weights(texts[b])
        )
        assert shingles.similarity(a, b) == pytest.approx(expected)
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            expected, abs=0.03
        )
    assert (
        Shingles.of(pa.array(texts[2:3]), 5).signatures(4096) == signatures[2]
    ).all()


@pytest.mark.parametrize("crowded", [False, True])
def test_clusters_match_brute_force(spark, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 3)
        monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(crowds, "PART_ROWS", 3)
    gen = TextGenerator(2)
    base = gen.text(120)
    passage = gen.text(70)
    long_text = gen.text(1500)
    chain = [gen.text(120)]
    for _ in range(12):
        chain.append(gen.edited(chain[-1], 2))
    texts = (
        [gen.edited(base, 1 + i % 4) for i in range(60)]
        + chain
        + [chain[3].upper()] * 5
    )
    texts += [f"{gen.text(8 + i)} {passage}" for i in range(25)] + [
        long_text,
        f"{long_text} end",
    ]
    # Exactly on the threshold: 16 of 20 shingles.
    texts += [" ".join(long_text.split()[:count]) for count in (20, 24)]
    texts += [gen.text(60) for _ in range(20)]
    gen.random.shuffle(texts)
    actual = dict(
        near_duplicates.find_duplicate_clusters(documents(spark, texts)).collect()
    )
    assert actual == brute_force_classes(texts)
    assert 40 < len(set(actual.values())) < 110


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    gen = TextGenerator(3)
    prefix, repeated = gen.text(40_000), gen.text(30)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, ""),
        (5, "?!"),
        (6, "Ba, ce"),
        (7, "ba ce."),
    ]
    rows += [
        (8, repeated),
        (8, repeated),
        (9, repeated),
        (None, repeated),
        (None, repeated),
    ]
    rows += [(10, prefix), (11, f"{prefix} ba"), (12, f"{prefix} {gen.text(40_000)}")]
    extra_columns = ("class_id", "digest", "leader", "copy", "rows")
    docs = with_extra_columns(documents(spark, rows), *extra_columns)
    actual = near_duplicates.drop_near_duplicates(docs).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        [1, 2, 3, 5, 6, 8, None, None, 10, 12]
    )
    assert_extra_columns_preserved(actual, *extra_columns)


def test_handles_empty_input(spark):
    assert near_duplicates.drop_near_duplicates(documents(spark, [])).isEmpty()


def test_exact_duplicate_rows_are_verified_once(spark):
    class BlockSizeCheckingConfig(near_duplicates.SimilarityConfig):
        def links(self, block):
            if len(block) > 2:
                raise ValueError(f"a block got {len(block)} rows")
            return super().links(block)

    text = TextGenerator().text(200)
    docs = documents(
        spark,
        [(1, text)] * 300 + [(2, text + " more"), (3, TextGenerator(1).text(200))],
    )
    clusters = near_duplicates.find_duplicate_clusters(docs, BlockSizeCheckingConfig())
    assert sorted(clusters.collect()) == [(1, 1)] * 300 + [(2, 1), (3, 3)]
