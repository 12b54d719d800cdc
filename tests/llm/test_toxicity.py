import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourlake.llm import plans, toxicity
from tests.llm.corpus import (
    TextGenerator,
    assert_extra_columns_preserved,
    documents,
    with_extra_columns,
)

# Synthetic words used as placeholders for insults.
INSULTS = ["grawk", "snurl", "blightwort", "blightwing", "blightway"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_toxic_text(generator: TextGenerator) -> str:
    return " ".join(
        f"{word} {generator.text(4)}" for word in generator.random.sample(INSULTS, 3)
    )


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator()
    texts = [
        f"{generator.text(60)} {make_toxic_text(generator) * (i % 5 == 0)}"
        for i in range(400)
    ]
    # Duplicates of one toxic text must not cause its benign words to be learned as toxic.
    texts += [f"meadowlark {texts[0]}"] * 200 + [None, ""]
    labels = [(i, int(i % 5 == 0 or 400 <= i < 600)) for i in range(602)]
    labels += [(None, 1), (3, None), (5, 0), (9999, 1)]
    return toxicity.fit_toxicity(
        documents(spark, texts), spark.createDataFrame(labels, LABELS_SCHEMA)
    )


def brute_force_maximal_segments(scores: list[float], offset: int = 0) -> list[tuple]:
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    a, b = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    best = (offset + a, offset + b - 1, sum(scores[a:b]))
    return [
        *brute_force_maximal_segments(scores[:a], offset),
        best,
        *brute_force_maximal_segments(scores[b:], offset + b),
    ]


@given(st.lists(st.sampled_from([-1.0, -1.0, -1.0, 0.5, 1.0, 2.25, 3.0]), max_size=30))
@settings(deadline=None, max_examples=300)
def test_maximal_segments_match_brute_force(scores):
    positions = [i for i, score in enumerate(scores) if score > 0]
    actual = toxicity.find_maximal_segments(
        positions, [scores[i] for i in positions], -1.0
    )
    assert actual == brute_force_maximal_segments(scores)


def test_finds_all_toxic_passages_in_long_text(spark, model):
    generator = TextGenerator(1)
    first = "Grawk ba SNURL ce blightway"
    second = "snurl di grawk fo blightwort"
    long_text = f"{generator.text(100_000)} {first} {generator.text(100_000)} {second}."
    texts = [
        long_text,
        generator.text(200_000),
        "blightwomp ba blightwurst",
        "meadowlark ba ce",
    ]
    rows = sorted(toxicity.score_toxicity(documents(spark, texts), model).collect())
    assert [long_text[passage.start : passage.end] for passage in rows[0].passages] == [
        first,
        second,
    ]
    assert [row.score >= toxicity.THRESHOLD for row in rows] == [
        True,
        False,
        True,
        False,
    ]


def test_scores_and_filters_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, "ba ce"),
        (3, "grawk snurl"),
        (3, "grawk snurl"),
        (4, "!?"),
    ]
    docs = with_extra_columns(documents(spark, rows), "_scanned", "row", "score")
    scored = toxicity.score_toxicity(docs, model).collect()
    assert_extra_columns_preserved(scored, "_scanned", "row")
    assert all(0 <= row.score <= 1 for row in scored)
    assert [len(row.passages) for row in scored] == [0, 0, 0, 1, 1, 0]
    non_toxic_rows = toxicity.drop_toxic(docs, model).collect()
    assert non_toxic_rows == [row for row in docs.collect() if row.doc_id != 3]


def test_empty_training_set_yields_zero_scores(spark):
    empty_model = toxicity.fit_toxicity(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert (
        toxicity.score_toxicity(documents(spark, ["grawk"]), empty_model).first().score
        == 0
    )
    assert toxicity.drop_toxic(documents(spark, []), empty_model).isEmpty()


def test_held_out_precision_and_recall_on_sample(spark, samples):
    dataset_dir = str(samples / "sf0.1")
    scores = plans.toxicity_scores(spark, dataset_dir).where("held_out")
    rows = scores.join(plans.table(spark, dataset_dir, "labels"), "doc_id").collect()
    true_positives = sum(row.toxic and row.predicted for row in rows)
    assert true_positives >= 0.9 * sum(row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in rows)
