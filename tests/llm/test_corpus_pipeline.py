from collections import Counter

import corpus_pipeline
from hourlake.llm import plans
from hourlake.session import stored
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    tokenize,
    with_extra_columns,
)


def test_each_stage_transforms_corpus_with_edge_case_rows(spark, samples):
    data_dir = str(samples / "sf0.01")
    docs = plans.table(spark, data_dir, "documents")
    edge_case_rows = [
        (None,) * 5,
        (-1, "", None, None, 0),
        (-2, "ba" * 90_000, "en", "", 1),
    ]
    docs = docs.union(spark.createDataFrame(edge_case_rows + docs.take(5), docs.schema))
    extra_columns = ("score", "rate", "class_id", "label", "row")
    docs = with_extra_columns(docs, *extra_columns)
    columns = docs.columns
    outputs = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stored(stage(spark, docs, data_dir))
        outputs[name] = docs.collect()
    assert_extra_columns_preserved(outputs["sharding"], *extra_columns)

    retained_ids = {row.doc_id for row in outputs["toxicity"]}
    labels = plans.table(spark, data_dir, "labels").collect()
    outcomes = Counter((row.toxic, row.doc_id in retained_ids) for row in labels)
    assert outcomes[1, False] > 5 * outcomes[1, True]
    assert outcomes[0, True] > 20 * outcomes[0, False]

    assert max(Counter(row.text for row in outputs["toxicity"]).values()) > 1
    assert max(Counter(row.text for row in outputs["near_dedup"]).values()) == 1

    items = [row.text for row in plans.table(spark, data_dir, "benchmark").collect()]
    leaked = {
        r
        for r in outputs["near_dedup"]
        if any(item in (r.text or "") for item in items)
    }
    dropped = set(outputs["near_dedup"]) - set(outputs["decontamination"])
    assert leaked and leaked <= dropped and len(dropped) <= len(leaked) + 3

    token_counts = Counter()
    for row in outputs["mixing"]:
        token_counts[row.lang] += len(tokenize(row.text))
    for language, weight in plans.LANGUAGE_WEIGHTS.items():
        assert abs(token_counts[language] / token_counts.total() - weight) < 0.06

    assert Counter(r[0] for r in outputs["sharding"]) == Counter(
        r[0] for r in outputs["mixing"]
    )


def test_all_stages_handle_empty_corpus(spark, samples):
    data_dir = str(samples / "sf0.001")
    docs = plans.table(spark, data_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, data_dir))
    assert docs.isEmpty() and {"shard", "slot"} <= set(docs.columns)
