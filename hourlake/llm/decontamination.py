"""Detect benchmark contamination in training text, including edited copies of benchmark items.

An item's *seeds* are its rarer word pairs (adjacent or one word apart) and all its long n-grams.
Where a document matches enough seeds, the surrounding passage is aligned with the item at word
level (Smith and Waterman, 1981), so substitutions, insertions and deletions lower the score
without preventing detection.

After its first word, an alignment's score only increases where two matching words are at most one
edit apart, so the pairs shared by a document and an item give an upper bound on the score. An
item's most common pairs are assumed to match instead of being looked up. They are too few to reach
the threshold on their own, so this causes no false negatives.

A pair is common if its words are likely to co-occur by chance given their corpus frequencies, or
if many items share it. The pair's own corpus count is unsuitable because every leaked copy
inflates it.

The benchmark is processed in blocks of bounded size. Each block's seeds are sent to every task for
a map-side join, so the corpus is scanned twice per block and never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from hourlake.llm.frames import make_text_udf
from hourlake.llm.words import (
    Words,
    lengths_to_offsets,
    make_list_array,
    mix64,
    concat_ranges,
    iter_slices,
    make_struct_array,
)
from hourlake.operators.columns import computed_once
from hourlake.session import stored

# Approximate amount of benchmark text held in memory at a time.
BLOCK_BYTES = 8_000_000

# Alignment reward for a matching word, and penalty for a substitution, insertion or deletion.
MATCH, EDIT = 2, 1

# Gap sizes (edits between two matching words) for which the second match still raises the score.
_GAPS = range(math.ceil(MATCH / EDIT))

# Fraction of the score threshold assumed to come from common pairs. Affects performance only.
_CREDIT = 2 / 3

_LEAK_TYPE = "struct<item_id: bigint, start: bigint, end: bigint, score: bigint, similarity: double>"


@dataclass(frozen=True)
class LeakRule:
    """Alignment thresholds for reporting a passage as a leak.

    A passage must reach ``min_similarity`` times the score of an exact match. However,
    ``enough_words`` matching words always qualify, and fewer than ``least_words`` qualify only if
    they are the whole item. A match of ``run_words`` consecutive words qualifies regardless of the
    item's length.
    """

    shortest_item: int = 3
    min_similarity: float = 0.5
    least_words: int = 8
    enough_words: int = 25
    run_words: int = 13

    def passing_score(self, length: int) -> float:
        """Return the score threshold for an item with ``length`` words."""
        words = min(
            max(self.min_similarity * length, self.least_words), self.enough_words
        )
        return MATCH * min(words, length)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the best match of each ``benchmark`` item (``item_id``, ``text``) in each document.

    The output has ``doc_id``, ``item_id``, ``start`` and ``end`` (zero-based code point offsets,
    end exclusive), the alignment ``score`` and ``similarity``, which is 1 for an exact match of the
    whole item. Ties go to the first match. Case and punctuation are ignored. Null texts and items
    shorter than ``rule.shortest_item`` never match. Null ids are passed through. Duplicate items
    count once, while duplicate documents are each reported.
    """
    results = [
        docs.select("doc_id", inline(leaks))
        for leaks in _build_leak_columns(docs, benchmark, rule)
    ]
    return reduce(DataFrame.union, results)


def with_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Add a ``leaks`` array with each row's ``find_leaks`` matches, empty if there are none."""
    leak_columns = _build_leak_columns(docs, benchmark, rule)
    annotated = computed_once(docs, "leaks", next(leak_columns))
    for block_leaks in leak_columns:
        annotated = computed_once(
            stored(annotated), "leaks", concat("leaks", block_leaks)
        )
    return annotated


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows that have a ``find_leaks`` match, leaving the others unchanged."""
    clean_docs = docs
    for block_id, leaks in enumerate(_build_leak_columns(docs, benchmark, rule)):
        # Materialize between blocks so that a task never holds two blocks in memory.
        clean_docs = (stored(clean_docs) if block_id else clean_docs).where(
            size(leaks) == 0
        )
    return clean_docs


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its first and last position in ``passage``."""
    # Each cell packs score * scale + alignment start, so a single maximum propagates both.
    scale = len(passage) + 1
    initial_row = np.arange(scale)
    gap_penalties = initial_row * EDIT * scale
    row = best = initial_row
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH * scale, -EDIT * scale)
        row = np.maximum(row - EDIT * scale, initial_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row + gap_penalties) - gap_penalties
        best = np.maximum(best, row)
    end = int(np.argmax(best // scale))
    return *divmod(int(best[end]), scale), end - 1


def _hash_word_pairs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pair's start position, hash and maximum score gain from its second word."""
    pairs_by_gap, mixed = [], mix64(words.hashes)
    for gap in _GAPS:
        starts = concat_ranges(words.bounds[:-1], np.maximum(words.counts - gap - 1, 0))
        gains = np.full(len(starts), MATCH - gap * EDIT, np.int8)
        pairs_by_gap.append(
            (starts, mixed[starts] + words.hashes[starts + gap + 1], gains)
        )
    return tuple(map(np.concatenate, zip(*pairs_by_gap)))


@dataclass(frozen=True)
class _Seeds:
    """Inverted index from hash ``keys[k]`` to seed indices ``numbers[spans[k]:spans[k + 1]]``."""

    keys: pd.Index
    spans: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> "_Seeds":
        keys, counts = np.unique(hashes, return_counts=True)
        return cls(pd.Index(keys), lengths_to_offsets(counts), np.argsort(hashes))

    def hits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``hashes`` and return the input index and seed index of every match."""
        key_indices = self.keys.get_indexer(hashes)
        matched = np.flatnonzero(key_indices >= 0)
        starts = self.spans[key_indices[matched]]
        counts = self.spans[key_indices[matched] + 1] - starts
        return np.repeat(matched, counts), self.numbers[concat_ranges(starts, counts)]


@dataclass(frozen=True)
class _Block:
    """Search index for a block of benchmark items: their words, seeds and seed positions.

    ``owe`` is the minimum score gain that each item requires from its matched pairs.
    """

    rule: LeakRule
    item_ids: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    runs: _Seeds
    run_places: np.ndarray
    pairs: _Seeds
    pair_places: np.ndarray
    gains: np.ndarray
    owe: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, docs: DataFrame, rule: LeakRule) -> "_Block":
        lengths = Words.folded(items["text"].combine_chunks()).counts
        items = items.filter(lengths >= rule.shortest_item)
        words = Words.folded(items["text"].combine_chunks())
        starts, pairs, gains = _hash_word_pairs(words)
        frequencies, (codes, _) = _compute_word_frequencies(docs, words), pd.factorize(
            pairs
        )
        ends = starts + 1 + (MATCH - gains) // EDIT
        likelihood = frequencies[starts] * frequencies[ends] * np.bincount(codes)[codes]
        likelihood = np.bincount(starts, likelihood, len(words.hashes))
        most_common = np.lexsort(
            (-likelihood, words.text_of(np.arange(len(likelihood))))
        )

        min_gain = (
            np.array([rule.passing_score(length) for length in words.counts]) - MATCH
        )
        n_common = (min_gain * _CREDIT // MATCH).astype(np.int64)
        is_rare = ~np.isin(
            starts, most_common[concat_ranges(words.bounds[:-1], n_common)]
        )
        ngram_starts, ngrams = words.ngrams(rule.run_words)
        seeds = (
            _Seeds.of(ngrams),
            ngram_starts,
            _Seeds.of(pairs[is_rare]),
            starts[is_rare],
            gains[is_rare],
        )
        item_ids = items["item_id"].combine_chunks()
        return cls(
            rule,
            item_ids,
            words.hashes,
            words.bounds,
            *seeds,
            min_gain - MATCH * n_common,
        )

    def search(self, texts: pa.Array) -> pa.Array:
        words, best = Words.folded(texts), {}
        for text, item, low, high, has_ngram_match in self._passages(words):
            item_words = self.words[self.bounds[item] : self.bounds[item + 1]]
            passage = words.hashes[low:high]
            min_score = (
                0 if has_ngram_match else self.rule.passing_score(len(item_words))
            )
            if (text, item) in best:
                min_score = max(min_score, best[text, item][0] + 1)
            if MATCH * np.isin(item_words, passage).sum() >= min_score:
                score, first, last = align(item_words, passage)
                if score >= min_score:
                    best[text, item] = score, low + first, low + last
        matches = np.array(
            [(*key, *best[key]) for key in sorted(best)], np.int64
        ).reshape(-1, 5)
        text, item, score, first, last = matches.T.copy()
        start, end = words.spans(first, last)
        similarity = score / (MATCH * np.diff(self.bounds)[item])
        item_id = self.item_ids.take(item)
        leaks = make_struct_array(
            item_id=item_id, start=start, end=end, score=score, similarity=similarity
        )
        return make_list_array(np.searchsorted(text, np.arange(len(texts) + 1)), leaks)

    def _item_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def _promising_pairs(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the text and item positions of pair matches that could reach the threshold."""
        text_pos, pairs, gains = _hash_word_pairs(words)
        matched, seeds = self.pairs.hits(pairs)
        text_pos = text_pos[matched]
        item_pos = self.pair_places[seeds]
        # An alignment uses each item position once, however often the text repeats its pair.
        stride = len(self.words) + 1
        hit_codes, hit_keys = pd.factorize(words.text_of(text_pos) * stride + item_pos)
        max_gains = np.zeros(len(hit_keys), np.int8)
        np.maximum.at(
            max_gains, hit_codes, np.minimum(gains[matched], self.gains[seeds])
        )
        item = self._item_of(hit_keys % stride)
        group_ids, _ = pd.factorize(hit_keys // stride * stride + item)
        is_candidate = (np.bincount(group_ids, max_gains)[group_ids] >= self.owe[item])[
            hit_codes
        ]
        return text_pos[is_candidate], item_pos[is_candidate]

    def _passages(self, words: Words) -> Iterator[tuple[int, int, int, int, bool]]:
        """Return the candidate passages around seed matches, merging overlapping ranges.

        Each has a text index, an item index, a word range and a flag for a long n-gram match.
        """
        starts, ngrams = words.ngrams(self.rule.run_words)
        matched, seeds = self.runs.hits(ngrams)
        text_pos, item_pos = self._promising_pairs(words)
        text_pos = np.append(starts[matched], text_pos)
        item_pos = np.append(self.run_places[seeds], item_pos)
        text = words.text_of(text_pos)
        item = self._item_of(item_pos)

        # Beyond this many text words per item word, gap penalties outweigh all match rewards.
        max_ratio = 1 + MATCH // EDIT
        low = np.maximum(
            text_pos - max_ratio * (item_pos - self.bounds[item]), words.bounds[text]
        )
        high = text_pos + max_ratio * (self.bounds[item + 1] - item_pos)
        high = np.minimum(high, words.bounds[text + 1])
        order = np.lexsort((low, item))
        text = text[order]
        item = item[order]
        low = low[order]
        high = high[order]
        item_offset = item * len(words.hashes)
        prev_max_end = np.maximum.accumulate(np.append(0, item_offset + high))[:-1]
        splits = np.flatnonzero(item_offset + low >= prev_max_end)
        has_ngram_match = np.logical_or.reduceat(order < len(matched), splits)
        return zip(
            text[splits],
            item[splits],
            low[splits],
            np.maximum.reduceat(high, splits),
            has_ngram_match,
        )


def _build_leak_columns(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule
) -> Iterator[Column]:
    """Yield one array column per benchmark block, with that block's leaks in ``text``."""
    items = benchmark.select(col("item_id").cast("bigint"), "text").where(
        col("text") != ""
    )
    n_blocks = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 1) / BLOCK_BYTES
    )
    for block_id in range(n_blocks):
        in_block = pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        block = _Block.of(
            items.where(in_block).distinct().toArrow().sort_by("item_id"), docs, rule
        )
        yield make_text_udf(block.search, f"array<{_LEAK_TYPE}>")("text")


def _compute_word_frequencies(docs: DataFrame, item_words: Words) -> np.ndarray:
    """Return the relative corpus frequency of each word in ``item_words``."""
    codes, vocabulary = pd.factorize(item_words.hashes)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(vocabulary)
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                # Out-of-vocabulary words get index -1 and are counted in the last slot.
                np.add.at(
                    counts,
                    index.get_indexer(Words.folded(batch["text"][chunk]).hashes),
                    1,
                )
        yield pa.record_batch(
            {"word": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partials = docs.select("text").mapInArrow(count_words, "word bigint, count bigint")
    totals = partials.groupBy("word").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(len(vocabulary) + 1)
    counts[totals["word"].to_numpy()] = totals["count"].to_numpy()
    return counts[codes] / max(counts.sum(), 1)
