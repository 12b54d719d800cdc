from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from hourlake.llm import mixing
from hourlake.session import stored
from tests.llm.corpus import (
    TextGenerator,
    assert_extra_columns_preserved,
    documents,
    with_extra_columns,
)

LABELS_SCHEMA = "doc_id bigint, domain string"


@pytest.fixture
def writers() -> dict[str, TextGenerator]:
    return {
        "north": TextGenerator(5, ["ka", "ku", "ki"]),
        "south": TextGenerator(6, ["lo", "le", "la"]),
    }


@pytest.fixture(scope="module")
def model(spark):
    north = TextGenerator(1, ["ka", "ku", "ki"])
    south = TextGenerator(2, ["lo", "le", "la"])
    texts = (
        [north.text(100) for _ in range(20)]
        + [south.text(100) for _ in range(20)]
        + [None]
    )
    labels = [(i, "north" if i < 20 else "south") for i in range(41)]
    labels += [(None, "north"), (1, None), (2, "elsewhere")]
    # Many mislabelled duplicates must not outweigh the other training examples.
    texts += [texts[0]] * 900
    labels += [(i, "south") for i in range(41, 941)]
    training_data = documents(spark, texts), spark.createDataFrame(
        labels, LABELS_SCHEMA
    )
    return mixing.fit_domains(*training_data, ["north", "south", "unseen"])


def test_domain_membership_matches_token_proportions(spark, model, writers):
    north, south = writers.values()
    texts = [north.text(9), south.text(9), f"{north.text(75_000)} {south.text(25_000)}"]
    actual = (
        documents(spark, texts).select(model.classify("text")["membership"]).collect()
    )
    expected = [[1, 0, 0], [0, 1, 0], [0.75, 0.25, 0]]
    assert np.allclose([row[0] for row in actual], expected, atol=0.001)


@pytest.mark.parametrize(
    "weights, share, max_rate", [([1, 1, 1], 0.3, 1), ([1, 1, 2], 0.55, 4)]
)
def test_sampling_rates_meet_targets_within_bounds(spark, weights, share, max_rate):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(0, 500, 400)
    membership = rng.dirichlet([1.2, 0.5, 0.3], 400)
    rows = list(zip(token_counts.tolist(), membership.tolist()))
    membership_df = stored(
        spark.createDataFrame(rows, "n_tokens bigint, membership array<double>")
    )
    token_budget = share * token_counts.sum()
    mixture = mixing.fit_mixture(membership_df, weights, token_budget, max_rate)
    actual = membership_df.withColumn("rate", mixture.rate(col("membership"))).collect()
    domain_tokens = sum(
        row.rate * row.n_tokens * np.array(row.membership) for row in actual
    )
    assert np.allclose(
        domain_tokens / token_budget, np.array(weights) / sum(weights), atol=0.001
    )
    assert (min(row.rate for row in actual), max(row.rate for row in actual)) == (
        0,
        max_rate,
    )


def test_sample_matches_target_proportions(spark, model, writers):
    texts = [writers["south" if i % 5 == 0 else "north"].text(20) for i in range(2000)]
    docs = documents(spark, texts)
    weights = {"north": 1, "south": 1, "unseen": 5}
    sampled = mixing.sample_mixture(docs, model, weights, max_rate=2).collect()
    domain_counts = Counter(row.text[0] for row in sampled)
    assert domain_counts["l"] == 800 and domain_counts["k"] == pytest.approx(
        800, rel=0.08
    )


def test_logs_unreachable_target(spark, model, writers, caplog):
    docs = documents(spark, [gen.text(20) for gen in writers.values()])
    actual = mixing.with_sampling_rates(
        docs, model, {"north": 9, "south": 1}, tokens=100
    ).collect()
    assert [row.rate for row in actual] == pytest.approx([1, 0.5], abs=0.01)
    assert "instead of" in caplog.text


def test_handles_edge_case_rows_and_empty_inputs(spark, model):
    rows = [(1, None), (2, ""), (None, "ka ku ki ka"), (3, "lo le"), (3, "lo le")]
    docs = with_extra_columns(documents(spark, rows), "_fields", "row", "rate")
    weights = {"north": 1, "south": 1}
    actual = mixing.with_sampling_rates(docs, model, weights).collect()
    assert [(r.n_tokens, r.copies) for r in actual] == [
        (0, 1),
        (0, 1),
        (4, 1),
        (2, 1),
        (2, 1),
    ]
    assert_extra_columns_preserved(actual, "_fields", "row")
    untrained = mixing.fit_domains(
        docs, spark.createDataFrame([], LABELS_SCHEMA), list(weights)
    )
    assert mixing.sample_mixture(docs, untrained, weights).collect() == docs.collect()
    assert mixing.sample_mixture(docs.limit(0), model, weights).isEmpty()
