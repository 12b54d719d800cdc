import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourlake.llm import crowds, frames, line_dedup
from hourlake.llm.line_dedup import EditBound
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    TextGenerator,
    assert_extra_columns_preserved,
    documents,
    with_extra_columns,
)

SEQUENCES = st.lists(st.integers(0, 2), max_size=7)


def levenshtein(a: list, b: list) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@given(SEQUENCES, SEQUENCES, st.integers(0, 3))
@settings(deadline=None, max_examples=300)
def test_bounded_edit_distance_matches_levenshtein(a, b, max_edits):
    assert line_dedup.is_within_edit_distance(a, b, max_edits) == (
        levenshtein(a, b) <= max_edits
    )


@pytest.mark.parametrize("bitwise_words", [0, 1000])
def test_edit_distance_is_exact_for_repetitive_lines(monkeypatch, bitwise_words):
    monkeypatch.setattr(line_dedup, "_BITWISE_WORDS", bitwise_words)
    rng = TextGenerator(5).random
    for _ in range(100):
        a, b = (rng.choices("abc", k=rng.randint(20, 80)) for _ in range(2))
        distance = levenshtein(a, b)
        assert line_dedup.is_within_edit_distance(a, b, distance)
        assert not line_dedup.is_within_edit_distance(a, b, distance - 1)


@pytest.mark.parametrize(
    "bound, broadcast", [(EditBound(), 10**6), (EditBound(2, 4), 0)]
)
def test_duplicate_lines_match_brute_force(spark, monkeypatch, bound, broadcast):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast)
    monkeypatch.setattr(crowds, "PART_ROWS", 2)
    rng = TextGenerator().random
    lines = [
        rng.choices("abcde", k=length)
        for length in (3, 7, 8, 9, 15, 16, 17, 20, 32, 41)
    ]
    while len(lines) < 260:
        line = list(rng.choice(lines))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(line))
            line[pos : pos + rng.randint(0, 1)] = rng.choices(
                "abcde", k=rng.randint(0, 1)
            )
        lines.append(line or ["a"])
    rng.shuffle(lines)

    def is_match(a: list, b: list) -> bool:
        max_edits = min(min(len(a), len(b)) // bound.words_per_edit, bound.max_edits)
        return abs(len(a) - len(b)) <= max_edits and levenshtein(a, b) <= max_edits

    expected = [
        divmod(i, 4)
        for i, a in enumerate(lines)
        if any(is_match(a, b) for b in lines[:i])
    ]
    texts = [
        "\n".join(map(" ".join, lines[i : i + 4])) for i in range(0, len(lines), 4)
    ]
    assert_same_rows(
        line_dedup.find_duplicate_lines(documents(spark, texts), bound), expected
    )
    assert 80 < len(expected) < 240


def test_edit_bound_scales_with_line_length(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BLOCK_LINES", 2)
    # Synthetic lines, each followed by a copy just beyond the edit bound and one just within it.
    gen, texts = TextGenerator(2), []
    for length in (16, 23, 24, 64, 200, 1000):
        line = gen.text(length)
        over_bound = gen.edited(line, length // 8 + 1)
        extended = f"{over_bound} {gen.text(length // 8)}"
        texts.append(
            "\n".join([line, over_bound, gen.edited(line, length // 8), extended])
        )
    actual = line_dedup.find_duplicate_lines(documents(spark, texts))
    assert_same_rows(
        actual, [(doc_id, i) for doc_id in range(len(texts)) for i in (2, 3)]
    )


def test_lines_sharing_only_a_passage_are_pruned_before_verification(
    spark, monkeypatch
):
    pair_counts, verify = [], line_dedup._verified

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return verify(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verified", verify_spy)
    # The shared passage has long words, which makes it an anchor of every synthetic line.
    gen = TextGenerator(3)
    passage = " ".join(letter * 40 for letter in "abcdefgh")
    texts = [f"{gen.text(30)} {passage}" for _ in range(10)]
    assert line_dedup.find_duplicate_lines(documents(spark, texts)).isEmpty()
    assert sum(pair_counts) == 0


def test_large_group_sharing_only_a_passage_is_pruned_before_verification(
    spark, monkeypatch
):
    pair_counts, verify = [], line_dedup._verified

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return verify(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verified", verify_spy)
    monkeypatch.setattr(line_dedup, "FEW_LINES", 2)
    # Synthetic lines with a shared passage. Only the first and last are near-duplicates.
    gen = TextGenerator(3)
    passage = " ".join(letter * 40 for letter in "abcdefgh")
    texts = [f"{gen.text(30)} {passage}" for _ in range(10)]
    actual = line_dedup.find_duplicate_lines(
        documents(spark, [*texts, f"x {texts[0]}"])
    )
    assert_same_rows(actual, [(10, 0)])
    assert sum(pair_counts) == 1


def test_duplicates_are_paired_once_and_length_mismatches_are_pruned(
    spark, monkeypatch
):
    candidate_ids = []
    long_repeats = line_dedup._long_repeats

    def long_repeats_spy(lines, anchors, bound):
        candidate_ids.extend(row.doc_id for row in anchors.collect())
        return long_repeats(lines, anchors, bound)

    monkeypatch.setattr(line_dedup, "_long_repeats", long_repeats_spy)
    # A synthetic line, a near-duplicate of it, and its first half.
    words = TextGenerator(6).words(200)
    lines = [words, ["x", *words[1:]], words[:100]]
    actual = line_dedup.find_duplicate_lines(
        documents(spark, list(map(" ".join, lines)))
    )
    assert_same_rows(actual, [(1, 0)])
    assert sorted(candidate_ids) == [0, 1]


@pytest.mark.parametrize("few", [2, 64])
def test_falls_back_to_other_candidates_when_best_candidate_fails(
    spark, monkeypatch, few
):
    monkeypatch.setattr(line_dedup, "FEW_LINES", few)
    # Synthetic lines. The first has the same words as the last, with its halves swapped.
    words = TextGenerator(4).text(64).split()
    lines = [words[32:] + words[:32], ["x", *words[1:]], words]
    actual = line_dedup.find_duplicate_lines(
        documents(spark, list(map(" ".join, lines)))
    )
    assert_same_rows(actual, [(2, 0)])


@pytest.mark.parametrize("cells, most", [(10**6, 1000), (1, 10_000)])
def test_bloom_filter_has_no_false_negatives(spark, monkeypatch, cells, most):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", cells)
    actual = crowds.apply_bloom_filter(
        spark.range(10_000), spark.range(0, 10_000, 25), "id"
    ).collect()
    assert {row.id for row in actual} >= set(range(0, 10_000, 25)) and len(
        actual
    ) <= most


def test_counts_duplicate_elements_within_and_across_batches(spark):
    rows = [([1, 1, -2, 3],), ([],), ([-2, 4],), ([1, 5, 5],)]
    df = spark.createDataFrame(rows, "values array<bigint>").repartition(4)
    assert_same_rows(
        crowds.aggregate_duplicate_elements(df, "value", 9), [(1, 3), (-2, 2), (5, 2)]
    )


def test_handles_edge_case_rows(spark):
    gen = TextGenerator(1)
    long_line = gen.text(50_000)
    repetitive_line = "ba " * 20_000
    cases = [
        (1, None, None, 0),
        (2, "", "", 0),
        (3, "one\n\ntwo\n \n one \n\nOne", "one\n\ntwo\n \n\nOne", 1),
        (4, "three\ntwo", "three", 1),
        (4, "three\ntwo", "three", 1),
        (None, "one", "one", 0),
        (5, f"{long_line}\n{repetitive_line}", f"{long_line}\n{repetitive_line}", 0),
        (6, f"{long_line} more\n{repetitive_line}ba", "", 2),
    ]
    extra_columns = ("_gone", "_lines", "line", "hash")
    docs = with_extra_columns(
        documents(spark, [row[:2] for row in cases]), *extra_columns
    )
    actual = line_dedup.drop_duplicate_lines(docs).collect()
    expected = [(doc_id, text, removed) for doc_id, _, text, removed in cases]
    assert_same_rows(
        [(row.doc_id, row.text, row.lines_removed) for row in actual], expected
    )
    assert_extra_columns_preserved(actual, *extra_columns)


def test_handles_empty_input(spark):
    assert line_dedup.drop_duplicate_lines(documents(spark, [])).isEmpty()
