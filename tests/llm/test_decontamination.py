import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourlake.llm import decontamination, plans
from tests.comparison import assert_same_rows
from tests.llm.corpus import TextGenerator, documents, with_extra_columns

ITEMS_SCHEMA = "item_id bigint, text string"
SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=15)


def reference_alignment_score(item: list, passage: list) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, x in enumerate(item, 1):
        for j, y in enumerate(passage, 1):
            diagonal = scores[i - 1, j - 1] + (2 if x == y else -1)
            scores[i, j] = max(0, diagonal, scores[i - 1, j] - 1, scores[i, j - 1] - 1)
    return scores.max()


@given(SEQUENCES, SEQUENCES)
@settings(deadline=None, max_examples=300)
def test_alignment_matches_smith_waterman(item, passage):
    score, first, last = decontamination.align(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[first : last + 1])
    )


@pytest.mark.parametrize("block_bytes", [10**6, 500])
def test_detects_full_and_edited_copies(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    gen = TextGenerator()
    items = [gen.text(40) for _ in range(4)]
    words = items[2].split()
    copies = {
        0: items[0].upper().replace(" ", ", "),
        1: gen.edited(items[1], 8),
        2: " ".join(words[:12] + gen.words(4) + words[12:25] + words[28:]),
    }
    texts = [f"{gen.text(60_000 if i else 5)}. {copies[i]}" for i in range(3)]
    texts += [
        f"{gen.text(30)} {' '.join(items[3].split()[:7])}",
        " ".join(sorted(words)),
    ]
    # N-grams must remain alignment seeds no matter how many documents contain them.
    texts += [f"{copies[1]} {gen.text(5)}" for _ in range(200)]
    benchmark = spark.createDataFrame(list(enumerate(items)), ITEMS_SCHEMA)
    actual = sorted(
        decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    )
    expected = [(0, 0), (1, 1), (2, 2), *((i, 1) for i in range(5, 205))]
    assert [row[:2] for row in actual] == expected
    assert [actual[0].similarity, actual[2].score] == [1.0, 2 * 37 - 7]
    assert [texts[i][actual[i].start : actual[i].end] for i in (0, 2)] == [
        copies[0],
        copies[2],
    ]
    clean_docs = decontamination.drop_leaks(documents(spark, texts), benchmark)
    assert sorted(row.doc_id for row in clean_docs.collect()) == [3, 4]
    flagged = decontamination.with_leaks(documents(spark, texts), benchmark).collect()
    assert (
        sorted((row.doc_id, leak.item_id) for row in flagged for leak in row.leaks)
        == expected
    )


def test_detects_all_long_excerpts_and_periodically_edited_copies(spark):
    # The benchmark item and its corrupted copies are synthetic.
    gen = TextGenerator(2)
    item = gen.words(100)
    copies = [item[i : i + 13] for i in range(88)]
    copies += [
        ["x" if i % n == n - 1 else word for i, word in enumerate(item)] for n in (2, 3)
    ]
    copies += [
        [f"{word} x" for word in item],
        [word for i, word in enumerate(item) if i % 3],
    ]
    texts = [" ".join(["before", *words, "after"]) for words in [*copies, item[:12]]]
    benchmark = spark.createDataFrame([(0, " ".join(item))], ITEMS_SCHEMA)
    actual = sorted(
        decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    )
    assert [row.doc_id for row in actual] == list(range(len(copies)))
    assert texts[5][actual[5].start : actual[5].end] == " ".join(copies[5])


def test_seeded_alignment_matches_brute_force(spark):
    # Synthetic items from a small vocabulary. Random edits put many near the score threshold.
    gen = TextGenerator(3)
    rule = decontamination.LeakRule()
    rng, vocabulary = gen.random, gen.words(30)
    items = [rng.choices(vocabulary, k=length) for length in (3, 8, 12, 20, 35, 60)]
    texts = []
    for _ in range(200):
        text = list(rng.choice(items))
        for _ in range(rng.randint(0, len(text))):
            pos = rng.randint(0, len(text))
            text[pos : pos + rng.randint(0, 1)] = rng.choices(
                vocabulary, k=rng.randint(0, 1)
            )
        texts.append(text)

    def extract_ngrams(words: list) -> set:
        return set(zip(*(words[i:] for i in range(13))))

    expected = [
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := int(reference_alignment_score(item, text)))
        >= rule.passing_score(len(item))
        or extract_ngrams(item) & extract_ngrams(text)
    ]
    benchmark = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), ITEMS_SCHEMA
    )
    actual = decontamination.find_leaks(
        documents(spark, list(map(" ".join, texts))), benchmark
    )
    assert_same_rows(actual.select("doc_id", "item_id", "score"), expected)


def test_report_preserves_duplicate_row_count_and_flags_null_ids(spark, tmp_path):
    item = TextGenerator(1).text(20)
    docs = documents(spark, [(1, None), (5, item), (5, item), (5, item), (None, item)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(9, item)], ITEMS_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    report = plans.benchmark_leaks(spark, str(tmp_path)).select(
        "doc_id", "contaminated", "item_id"
    )
    assert_same_rows(report, [(1, False, None), (None, True, 9), *[(5, True, 9)] * 3])


def test_handles_edge_case_rows_and_empty_inputs(spark):
    item = TextGenerator(1).text(20)
    rows = [(1, None), (2, ""), (3, "ba ce"), (4, f"{item} {item}")]
    rows += [(5, item), (5, item), (None, item)]
    docs = with_extra_columns(documents(spark, rows), "item_id", "score")
    items = [(None, item), (None, item), (1, None), (2, ""), (3, "ba ce")]
    benchmark = with_extra_columns(spark.createDataFrame(items, ITEMS_SCHEMA), "doc_id")
    leaks = decontamination.find_leaks(docs, benchmark).collect()
    assert [row[:3] for row in leaks] == [
        (4, None, 0),
        (5, None, 0),
        (5, None, 0),
        (None, None, 0),
    ]
    assert decontamination.drop_leaks(docs, benchmark).collect() == docs.collect()[:3]
    assert decontamination.drop_leaks(docs, benchmark.limit(0)).count() == len(rows)
    assert decontamination.find_leaks(docs.limit(0), benchmark).isEmpty()
