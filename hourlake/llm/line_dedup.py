"""Line-level deduplication: remove exact and near duplicates of earlier lines in the corpus.

Exact duplicates are found first, and only a line's first occurrence is processed further. Each line
has *anchors*: blocking keys built from word n-grams, chosen so that any two lines within the edit
bound share at least one. A line that shares no anchor with a line of similar length has no near
duplicate. For the remaining lines, candidate pairs are generated in one of two ways, neither of
which has false negatives, and then verified by edit distance.

Short lines allow one edit, so they match after deleting at most one word from each (Bocek, Hunt and
Stiller, 2007). The hashes of these deletion *variants* are used as join keys. Lines that produce a
variant by deleting the same position have the same edit distance to any third line that produces
it, so only the earliest of them is kept as a candidate.

Long lines allow ``k`` edits and would have about ``n ** k`` variants, so they are joined on anchors
chosen by prefix filtering. All n-grams are ranked in a global order, and a line's anchors are the
prefix of its ranked n-grams that contains ``k + 1`` non-overlapping ones (Xiao, Wang and Lin,
2008). At least one of those survives the edits, and it is an anchor of both lines if taken from the
line whose prefix ends at the lower rank.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from operator import ne

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from hourlake.llm import frames
from hourlake.llm.crowds import (
    join_totals,
    aggregate_duplicate_elements,
    aggregate_duplicate_keys,
    apply_bloom_filter,
    split_join,
)
from hourlake.llm.frames import broadcast_if_small, get_unused_column_name
from hourlake.llm.words import (
    GOLDEN_RATIO_64,
    SLICE_BYTES,
    Words,
    lengths_to_offsets,
    make_list_array,
    mix64,
    lengths_to_parent_indices,
    concat_ranges,
    iter_slices,
    make_struct_array,
)
from hourlake.operators.columns import computed_once
from hourlake.session import stored

_LINE_KEY = ["doc_id", "line_no"]
_LINE_KEY_TYPE = "struct<doc_id: bigint, line_no: int>"
_PAIR_TYPE = f"place {_LINE_KEY_TYPE}, earlier {_LINE_KEY_TYPE}"
_FINGERPRINT_COLUMNS = ["hash", "checksum"]

# Lines that share an anchor are compared in blocks of about this size to distribute the work.
BLOCK_LINES = 512

# An anchor shared by more lines than this is a hot key. Its lines are first compared with the
# earliest one.
FEW_LINES = 64

# Size of the bitset sketch of a line's words.
_SKETCH_BITS = 512

# Maximum line length in words for the bit-parallel algorithm, which keeps the per-word position
# bitmasks to a few megabytes in total.
_BITWISE_WORDS = 8192


@dataclass(frozen=True)
class EditBound:
    """Edit distance threshold: one word edit per ``words_per_edit`` words of the shorter line.

    The threshold is uncapped unless ``max_edits`` is set.
    """

    max_edits: int = sys.maxsize
    words_per_edit: int = 8

    def __post_init__(self) -> None:
        if self.words_per_edit < 2 and self.max_edits > 1:
            raise ValueError(
                "words_per_edit must be 2 or more, or lines need share no word at all"
            )

    @property
    def single(self) -> "EditBound":
        """This bound capped at one edit, as used for short lines."""
        return replace(self, max_edits=min(self.max_edits, 1))

    def allowed(self, words: np.ndarray | int) -> np.ndarray:
        """Return the number of edits allowed for a line with the given word count."""
        return np.minimum(words // self.words_per_edit, self.max_edits)

    def describe(self, lines: pa.Array) -> pa.Array:
        """Return each line's 96-bit fingerprint, anchors and word count.

        Anchors are odd for pairing long lines and even for pairing short lines.
        """
        words = Words.verbatim(lines)
        hasher = _Rolling(words)
        starts = words.bounds[:-1]
        ends = words.bounds[1:]
        positional_hashes = mix64(
            words.hashes
            + concat_ranges(0, words.counts).astype(np.uint64) * GOLDEN_RATIO_64
        )
        prefix_sums = np.cumsum(np.append(np.uint64(0), positional_hashes))
        allowed_edits = self.allowed(words.counts)
        short_idx = np.flatnonzero(self._is_short(words.counts))
        segments = self.single._anchors(hasher, starts[short_idx], ends[short_idx])
        long_idx, ranks = self._first_runs(
            words, hasher, np.where(allowed_edits > 1, allowed_edits + 1, 0)
        )
        anchor_groups = [
            *((short_idx, segment << 1) for segment in segments),
            (long_idx, ranks | 1),
        ]
        line_idx, anchors = map(np.concatenate, zip(*anchor_groups))
        order = _argsort_by_line(line_idx, anchors)
        line_idx = line_idx[order]
        anchors = anchors[order]
        is_first = (np.diff(anchors, prepend=anchors[:1]) != 0) | (
            np.diff(line_idx, prepend=-1) != 0
        )
        counts = np.bincount(line_idx[is_first], minlength=len(lines))
        return make_struct_array(
            hash=(prefix_sums[ends] - prefix_sums[starts]).view(np.int64),
            checksum=(hasher.hash(starts, ends, starts) >> 32).astype(np.int32),
            anchors=make_list_array(
                lengths_to_offsets(counts), anchors[is_first].view(np.int64)
            ),
            words=words.counts,
        )

    def _is_short(self, words: np.ndarray) -> np.ndarray:
        """Return whether a line of this word count can be in a pair allowing exactly one edit."""
        return (self.allowed(words) > 0) & (self.allowed(words - 1) <= 1)

    def _first_runs(
        self, words: Words, hasher: "_Rolling", num_required: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the line index and rank of the n-grams in each line's prefix.

        The prefix extends in rank order until it has ``num_required`` non-overlapping n-grams.
        """
        width = max(self.words_per_edit // 2, 1)
        counts = (words.counts - width + 1) * (num_required > 0)
        line_idx = lengths_to_parent_indices(counts)
        starts = concat_ranges(words.bounds[:-1], counts)
        # Any fixed order is correct. Long words tend to be rare, so their n-grams rank first.
        length_rank = 255 - np.minimum(words.ends - words.starts, 255).astype(np.uint64)
        ranks = (
            length_rank[starts] << 56
            | mix64(hasher.hash(starts, starts + width, starts)) >> 8
        )

        max_rank = np.iinfo(np.uint64).max
        active_ranks = np.full(len(words.hashes) + 2 * width, max_rank)
        positions = starts + width
        disjoint = []
        active_ranks[positions], remaining = ranks, np.arange(len(starts))
        for _ in range(width):
            minima = remaining
            for shift in range(1, width):
                pos, rank = positions[minima], ranks[minima]
                minima = minima[
                    (rank < active_ranks[pos - shift])
                    & (rank <= active_ranks[pos + shift])
                ]
            disjoint.append(minima)
            active_ranks[positions[minima, None] + np.arange(1 - width, width)] = (
                max_rank
            )
            remaining = remaining[active_ranks[positions[remaining]] != max_rank]
        disjoint = np.concatenate(disjoint)
        disjoint = disjoint[_argsort_by_line(line_idx[disjoint], ranks[disjoint])]

        # If too few disjoint n-grams were found, keep all of the line's n-grams, which is enough.
        num_found = np.bincount(line_idx[disjoint], minlength=len(num_required))
        cutoff = np.full(len(num_required), max_rank)
        has_enough = (num_found >= num_required) & (num_required > 0)
        cutoff[has_enough] = ranks[
            disjoint[
                (lengths_to_offsets(num_found)[:-1] + num_required - 1)[has_enough]
            ]
        ]
        in_prefix = ranks <= cutoff[line_idx]
        return line_idx[in_prefix], ranks[in_prefix]

    def _anchors(
        self, hasher: "_Rolling", starts: np.ndarray, ends: np.ndarray
    ) -> Iterator:
        """Yield hashes of the segments an equal-length or shorter match could share, per offset."""
        last = self.max_edits
        for length_diff in range(last + 1):
            width = np.maximum(ends - starts - length_diff, 0) // (last + 1)
            # Truncate to three significant bits so that similar lengths usually share a width.
            dropped_bits = np.maximum(np.frexp(width)[1] - 3, 0)
            width = width >> dropped_bits << dropped_bits
            for segment in range(last + 1):
                for shift in range(-segment, segment + 1) if segment < last else [0]:
                    offset = (
                        ends - width
                        if segment == last
                        else starts + segment * width + shift
                    )
                    offset = np.clip(offset, starts, ends - width)
                    yield hasher.hash(offset, offset + width, offset) + segment

    def variants(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each short line's deletion variants, including the unmodified line.

        The ``gaps`` column encodes the deleted position.
        """
        for batch in batches:
            for chunk in iter_slices(batch["line"]):
                words = Words.verbatim(batch["line"][chunk])
                for line_idx, variant, gaps in self._deletions(words):
                    key_columns = batch[chunk].select(_LINE_KEY).take(line_idx).columns
                    hashes = variant.view(np.int64), gaps.view(np.int64)
                    yield pa.record_batch(
                        [*key_columns, *hashes], [*_LINE_KEY, "variant", "gaps"]
                    )

    def _deletions(
        self, words: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        hasher = _Rolling(words)
        allowed_edits = self.single.allowed(words.counts)
        # A variant is ``prefix_hash``, up to its last deletion, plus the words from ``suffix_start``.
        line_idx = np.flatnonzero(self._is_short(words.counts))
        suffix_start = words.bounds[line_idx]
        prefix_hash = gaps = np.zeros(len(line_idx), np.uint64)
        for num_deleted in range(self.single.max_edits + 1):
            origin = words.bounds[line_idx] + num_deleted
            end = words.bounds[line_idx + 1]
            yield line_idx, prefix_hash + hasher.hash(suffix_start, end, origin), gaps
            num_choices = (end - suffix_start) * (allowed_edits[line_idx] > num_deleted)
            parent = lengths_to_parent_indices(num_choices)
            delete_pos = concat_ranges(suffix_start, num_choices)
            prefix_hash = prefix_hash[parent] + hasher.hash(
                suffix_start[parent], delete_pos, origin[parent]
            )
            gaps = gaps[parent] * GOLDEN_RATIO_64 + (
                delete_pos - origin[parent] + 1
            ).astype(np.uint64)
            line_idx = line_idx[parent]
            suffix_start = delete_pos + 1

    def sketch(self, lines: pa.Array) -> pa.Array:
        """Return each line with its word count, allowed edits and a bitset sketch of its words."""
        words = Words.verbatim(lines)
        line_idx = lengths_to_parent_indices(words.counts)
        hashes = words.hashes[_argsort_by_line(line_idx, words.hashes)]
        # Hash each occurrence of a word separately to distinguish lines with repeated words.
        positions = np.arange(len(line_idx))
        is_first = (np.diff(hashes, prepend=hashes[:1]) != 0) | (
            np.diff(line_idx, prepend=-1) != 0
        )
        occurrence = (positions - np.maximum.accumulate(positions * is_first)).astype(
            np.uint64
        )
        bits = np.zeros((len(lines), _SKETCH_BITS), bool)
        bits[line_idx, mix64(hashes + occurrence * GOLDEN_RATIO_64) % _SKETCH_BITS] = (
            True
        )
        packed = pa.array(list(map(bytes, np.packbits(bits, axis=1))), pa.binary())
        edits = self.allowed(words.counts)
        return make_struct_array(
            line=lines, words=words.counts, edits=edits, bits=packed
        )

    def holds(self, lines: pa.Array, other_lines: pa.Array) -> pa.Array:
        """Return, element-wise, whether ``lines`` and ``other_lines`` are within the edit bound."""
        pairs = zip(
            lines.cast(pa.binary()).to_pylist(),
            other_lines.cast(pa.binary()).to_pylist(),
        )
        tokenized = ((line.split(), other.split()) for line, other in pairs)
        matches = [
            is_within_edit_distance(a, b, int(self.allowed(min(len(a), len(b)))))
            for a, b in tokenized
        ]
        return pa.array(matches, pa.bool_())


class _Rolling:
    """Polynomial rolling hash over word ranges, computed from prefix sums."""

    def __init__(self, words: Words):
        count = len(words.hashes)
        powers = np.cumprod(np.full(count, GOLDEN_RATIO_64))
        self.sums = np.cumsum(np.append(np.uint64(0), words.hashes * powers))
        self.inverses = np.cumprod(
            np.full(count + 1, pow(int(GOLDEN_RATIO_64), -1, 1 << 64), np.uint64)
        )

    def hash(
        self, start: np.ndarray, end: np.ndarray, origin: np.ndarray
    ) -> np.ndarray:
        """Return the hash contribution of words ``start:end`` to a sequence starting at ``origin``."""
        return (self.sums[end] - self.sums[start]) * self.inverses[origin]


def _argsort_by_line(line: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the indices that sort by line and then by value."""
    order = np.argsort(values)
    downcast_line = line.astype(np.min_scalar_type(line.max(initial=0)))
    return order[np.argsort(downcast_line[order], kind="stable")]


def is_within_edit_distance(a: Sequence, b: Sequence, edits: int) -> bool:
    """Return whether the Levenshtein distance between ``a`` and ``b`` is at most ``edits``."""
    if abs(len(a) - len(b)) + sum(map(ne, a, b)) <= edits:
        return True
    if abs(len(a) - len(b)) > edits or len(set(a).difference(b)) > edits:
        return False
    return (
        _is_within_distance_myers
        if len(a) <= _BITWISE_WORDS
        else _is_within_distance_ukkonen
    )(a, b, edits)


def _is_within_distance_myers(a: Sequence, b: Sequence, edits: int) -> bool:
    """Check the edit distance with the bit-parallel algorithm (Myers, 1999).

    Takes one step per word of ``b``, regardless of the number of edits.
    """
    match_masks = {}
    for i, word in enumerate(a):
        match_masks[word] = match_masks.get(word, 0) | 1 << i
    # Vertical deltas: where one more word of ``a`` increases or decreases the distance to the
    # current prefix of ``b``.
    v_pos = full_mask = (1 << len(a)) - 1
    v_neg = 0

    def get_lower_bound(prefix_len: int) -> int:
        diagonal_mask = (1 << max(prefix_len + len(a) - len(b), 0)) - 1
        return (
            prefix_len
            + (v_pos & diagonal_mask).bit_count()
            - (v_neg & diagonal_mask).bit_count()
        )

    for prefix_len, word in enumerate(b, 1):
        diag_zero = match_masks.get(word, 0) | v_neg
        diag_zero |= ((diag_zero & v_pos) + v_pos) ^ v_pos
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (diag_zero & v_pos) << 1
        v_pos, v_neg = (h_neg | ~(diag_zero | h_pos)) & full_mask, diag_zero & h_pos
        if prefix_len % 16 == 0 and get_lower_bound(prefix_len) > edits:
            return False
    return get_lower_bound(len(b)) <= edits


def _is_within_distance_ukkonen(a: Sequence, b: Sequence, edits: int) -> bool:
    """Check the edit distance with the diagonal transition algorithm (Ukkonen, 1985).

    Uses little memory at any length, but the number of steps is quadratic in ``edits``.
    """
    # Furthest index reached in ``a`` with the edits so far, keyed by diagonal (offset of ``b``).
    furthest = {0: -1}
    target_diagonal = len(b) - len(a)
    for cost in range(edits + 1):
        previous = furthest
        furthest = {}
        remaining = edits - cost
        for diagonal in range(
            max(-cost, target_diagonal - remaining),
            min(cost, target_diagonal + remaining) + 1,
        ):
            i = max(previous.get(diagonal, -2), previous.get(diagonal + 1, -2)) + 1
            end = min(len(a), len(b) - diagonal)
            i = min(max(i, previous.get(diagonal - 1, -1)), end)
            if i < max(0, -diagonal):
                continue
            while i < end and a[i] == b[i + diagonal]:
                i += 1
            furthest[diagonal] = i
        if furthest.get(target_diagonal) == len(a):
            return True
    return False


def find_duplicate_lines(docs: DataFrame, bound: EditBound = EditBound()) -> DataFrame:
    """Return ``doc_id`` and zero-based ``line_no`` for each line within ``bound`` of an earlier one.

    Lines are ordered by document ID and then line number. The earlier line may itself be a
    duplicate. Words are split on ASCII whitespace and compared exactly.
    """
    fields = "hash: bigint, checksum: int, anchors: array<bigint>, words: bigint"
    lines = _map_lines(
        docs.select("doc_id", "text").dropna(subset="doc_id"), bound.describe, fields
    )
    lines = stored(lines.where(col("words") > 0))
    total_words = lines.agg(F.sum("words")).first()[0] or 0

    first_occurrences = aggregate_duplicate_keys(
        lines, _FINGERPRINT_COLUMNS, F.min(struct(*_LINE_KEY)).alias("first")
    )
    lines = join_totals(
        lines, first_occurrences, _FINGERPRINT_COLUMNS, _LINE_KEY, "left"
    )
    is_exact_duplicate = coalesce(col("first") < struct(*_LINE_KEY), lit(False))
    shared_anchors = aggregate_duplicate_elements(
        lines.where(~is_exact_duplicate).select("anchors"), "anchor", total_words
    )
    candidates = stored(
        _find_candidate_lines(lines.where(~is_exact_duplicate), shared_anchors, bound)
    )
    candidate_docs = docs.select("doc_id", "text").join(
        _group_by_document(candidates, "wanted"), "doc_id"
    )
    fields = "line: string, words: bigint, edits: bigint, bits: binary"
    sketched_lines = stored(_map_lines(candidate_docs, bound.sketch, fields))
    short_lines = sketched_lines.where(
        (col("edits") == 1) | (col("words") == 2 * bound.words_per_edit)
    )
    short_duplicates = _find_near_duplicate_lines(
        short_lines.select(*_LINE_KEY, "line"), bound
    )
    long_duplicates = _long_repeats(
        sketched_lines.where(col("edits") > 1), candidates, bound
    )
    return (
        lines.where(is_exact_duplicate)
        .select(*_LINE_KEY)
        .union(short_duplicates)
        .union(long_duplicates)
        .distinct()
    )


def drop_duplicate_lines(docs: DataFrame, bound: EditBound = EditBound()) -> DataFrame:
    """Remove the lines reported by ``find_duplicate_lines`` from ``text``.

    All rows are kept, and ``lines_removed`` counts the lines dropped from each. Blank lines are
    preserved. A text may become empty, and null text stays null. Rows that share an ID are treated
    as the same document and lose the same lines. Rows with a null ID are not deduplicated.
    """
    duplicates_col = get_unused_column_name(docs, "_gone")
    lines_col = get_unused_column_name(docs, "_lines")
    joined = docs.join(
        _group_by_document(find_duplicate_lines(docs, bound), duplicates_col),
        "doc_id",
        "left",
    )
    has_duplicates = col(duplicates_col).isNotNull()
    retained_line_nos = array_except(
        sequence(lit(0), size(lines_col) - 1), duplicates_col
    )
    deduplicated_text = array_join(
        transform(retained_line_nos, lambda i: get(lines_col, i)), "\n"
    )
    updates = {
        "text": when(has_duplicates, deduplicated_text).otherwise(col("text")),
        "lines_removed": when(has_duplicates, size(duplicates_col)).otherwise(0),
    }
    joined = computed_once(joined, lines_col, when(has_duplicates, split("text", "\n")))
    return joined.withColumns(updates).drop(duplicates_col, lines_col)


def _map_lines(
    docs: DataFrame, func: Callable[[pa.Array], pa.Array], fields: str
) -> DataFrame:
    """Split documents into lines and apply ``func`` to compute ``fields`` for each line.

    If ``docs`` has a ``wanted`` column, only the line numbers it lists are processed.
    """

    def process_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        doc_lines = pc.split_pattern(batch["text"].fill_null(""), "\n")
        lines = doc_lines.flatten()
        counts = doc_lines.value_lengths().to_numpy()
        doc_idx = lengths_to_parent_indices(counts)
        line_no = concat_ranges(0, counts).astype(np.int32)
        if "wanted" in batch.schema.names:
            doc_idx = lengths_to_parent_indices(
                batch["wanted"].value_lengths().to_numpy()
            )
            line_no = batch["wanted"].flatten().to_numpy()
            in_range = line_no < counts[doc_idx]
            doc_idx = doc_idx[in_range]
            line_no = line_no[in_range]
            lines = lines.take(lengths_to_offsets(counts)[doc_idx] + line_no)
        for chunk in iter_slices(lines):
            result = func(lines[chunk])
            columns = [
                batch["doc_id"].take(doc_idx[chunk]),
                line_no[chunk],
                *result.flatten(),
            ]
            yield pa.record_batch(
                columns, [*_LINE_KEY, *(field.name for field in result.type)]
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"], 4 * SLICE_BYTES):
                yield from process_batch(batch[chunk])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(
        process_partition, f"struct<doc_id: {id_type}, line_no: int, {fields}>"
    )


def _place() -> Column:
    return struct(col("doc_id").cast("bigint").alias("doc_id"), "line_no").alias(
        "place"
    )


def _line_sketch_struct() -> Column:
    return struct(col("doc_id").cast("bigint"), "line_no", "words", "edits", "bits")


def _find_candidate_lines(
    lines: DataFrame, shared_anchors: DataFrame, bound: EditBound
) -> DataFrame:
    """Return one row per candidate line and ``anchor``, with the anchor's line count in ``sharers``.

    Hot anchors keep all their lines. Other anchors keep only lines that are close enough in length
    to another. Anchors left with the same lines, such as those from one passage, are merged.
    """
    exploded = lines.select(*_LINE_KEY, "words", explode("anchors").alias("anchor"))
    hot_anchors = shared_anchors.where(col("count") > FEW_LINES).withColumn(
        "sharers", col("count")
    )
    joined = join_totals(
        apply_bloom_filter(exploded, shared_anchors, "anchor"),
        hot_anchors,
        ["anchor"],
        _LINE_KEY,
        "left",
    )
    is_hot = col("sharers").isNotNull()
    words = col("words")
    key_hash = xxhash64(*_LINE_KEY)
    anchor_window = Window.partitionBy("anchor", "apart")
    length_window = anchor_window.orderBy(words)

    def is_similar_length(shorter: Column, longer: Column) -> Column:
        return longer - shorter <= least(
            shorter / bound.words_per_edit, lit(bound.max_edits)
        )

    has_length_match = is_similar_length(
        lag(words).over(length_window), words
    ) | is_similar_length(words, lead(words).over(length_window))
    group_hash = xxhash64(
        F.sum(shiftright(key_hash, FEW_LINES.bit_length())).over(anchor_window)
    )
    merged_anchor = shiftleft(group_hash, 1).bitwiseOR(col("anchor").bitwiseAND(1))
    return (
        joined.withColumn("apart", when(is_hot, key_hash))
        .withColumn("fits", has_length_match)
        .where(is_hot | col("fits"))
        .select(
            *_LINE_KEY,
            when(is_hot, col("anchor")).otherwise(merged_anchor).alias("anchor"),
            coalesce("sharers", F.count("*").over(anchor_window)).alias("sharers"),
        )
        .distinct()
    )


def _group_by_document(line_keys: DataFrame, output_col: str) -> DataFrame:
    grouped = stored(
        line_keys.groupBy("doc_id").agg(collect_set("line_no").alias(output_col))
    )
    return broadcast_if_small(
        grouped, grouped.agg(F.sum(size(output_col))).first()[0] or 0
    )


def _find_near_duplicate_lines(lines: DataFrame, bound: EditBound) -> DataFrame:
    """Return the keys of the distinct short ``lines`` that are near duplicates of an earlier one."""
    variants = lines.withColumn("doc_id", col("doc_id").cast("bigint")).mapInArrow(
        bound.variants, "doc_id bigint, line_no int, variant bigint, gaps bigint"
    )
    line_key = struct(*_LINE_KEY).alias("place")
    shared_variants = aggregate_duplicate_keys(variants, ["variant"]).withColumn(
        "sharers", col("count")
    )
    matched = join_totals(variants, shared_variants, ["variant"], _LINE_KEY)
    matched = stored(matched.select("variant", "sharers", "gaps", line_key))
    candidates = matched.groupBy("variant", "sharers", "gaps").agg(
        F.min("place").alias("earlier")
    )
    candidates = candidates.select(
        "variant", col("sharers").alias("count"), "earlier"
    ).distinct()
    probes = matched.select("variant", "place").distinct()
    pairs = join_totals(probes, stored(candidates), ["variant"], ["place"])
    pairs = pairs.where(col("earlier") < col("place")).select("place", "earlier")
    return _verified(pairs, lines, bound).select("place.*")


def _long_repeats(lines: DataFrame, anchors: DataFrame, bound: EditBound) -> DataFrame:
    """Return the keys of the long ``lines`` that are near duplicates, using shared ``anchors``.

    One match is enough to mark a duplicate. Each line is first compared with the earliest line of
    each of its hot anchors, then with the best candidate in each block. The rest are checked only
    if it had a best candidate that failed verification. This keeps large duplicate clusters cheap.
    """
    long_anchors = anchors.where(col("anchor") % 2 != 0)
    hot_anchors = long_anchors.where(col("sharers") > FEW_LINES).select(
        "anchor", _place()
    )
    earliest_lines = aggregate_duplicate_keys(
        hot_anchors, ["anchor"], F.min("place").alias("earlier")
    )
    initial_pairs = join_totals(
        hot_anchors, earliest_lines, ["anchor"], ["place"]
    ).where("earlier < place")
    initial_pairs = _filter_pairs_by_sketch(
        initial_pairs.select("place", "earlier").distinct(), lines
    )
    duplicates = stored(_verified(initial_pairs, lines, bound))

    sketches = lines.select(*_LINE_KEY, "words", "edits", "bits")
    resolved = duplicates.select("place.*", lit(False).alias("asks")).distinct()
    flagged = (
        sketches.repartition(*_LINE_KEY).distinct().join(resolved, _LINE_KEY, "left")
    )
    members = long_anchors.join(flagged.fillna(True, "asks"), _LINE_KEY)
    best_pairs = stored(_find_pairs_in_blocks(members, likeliest=True))
    duplicates = duplicates.union(stored(_verified(best_pairs, lines, bound)))

    unresolved = stored(
        best_pairs.select("place").subtract(duplicates).select("place.*")
    )
    if not unresolved.isEmpty():
        unresolved = broadcast_if_small(unresolved)
        unresolved_anchors = stored(
            long_anchors.join(unresolved, _LINE_KEY, "left_semi")
            .select("anchor")
            .distinct()
        )
        sketches = sketches.join(
            unresolved.withColumn("asks", lit(True)), _LINE_KEY, "left"
        )
        long_anchors = stored(
            long_anchors.join(
                broadcast_if_small(unresolved_anchors), "anchor", "left_semi"
            )
        )
        members = (
            broadcast_if_small(long_anchors)
            .join(sketches.fillna(False, "asks"), _LINE_KEY)
            .distinct()
        )
        remaining_pairs = _find_pairs_in_blocks(members, likeliest=False)
        duplicates = duplicates.union(stored(_verified(remaining_pairs, lines, bound)))
    return duplicates.select("place.*")


def _find_pairs_in_blocks(members: DataFrame, likeliest: bool) -> DataFrame:
    """Run ``_generate_candidate_pairs`` within each anchor, using rows with ``asks`` set as probes."""
    num_blocks = ceil(col("sharers") / BLOCK_LINES)
    sketch = _line_sketch_struct()
    blocks = (
        members.withColumn("part", pmod(xxhash64(*_LINE_KEY), num_blocks))
        .repartition("anchor", "part")
        .groupBy("anchor", "part", "sharers")
        .agg(
            collect_list(when(col("asks"), sketch)).alias("asking"),
            collect_list(sketch).alias("offered"),
        )
    )
    # Most anchors have a single block, which is compared with itself without another shuffle.
    multi_block = blocks.where(num_blocks > 1)
    has_probes = size("asking") > 0
    probes = multi_block.where(has_probes).withColumn(
        "part", explode(sequence(lit(0), num_blocks - 1))
    )
    block_pairs = probes.select("anchor", "part", "asking").join(
        multi_block.select("anchor", "part", "offered").hint("shuffle_hash"),
        ["anchor", "part"],
    )
    single_block = blocks.where((num_blocks == 1) & has_probes).select(
        "asking", "offered"
    )
    pairs = single_block.union(block_pairs.select("asking", "offered")).mapInArrow(
        partial(_generate_candidate_pairs, likeliest=likeliest), _PAIR_TYPE
    )
    return pairs.distinct()


def _generate_candidate_pairs(
    batches: Iterator[pa.RecordBatch], likeliest: bool
) -> Iterator[pa.RecordBatch]:
    """Pair each ``asking`` line with the earlier ``offered`` lines that pass the sketch filter.

    An edit changes the length by at most one and clears at most one bit of either line's sketch.
    """
    for batch in batches:
        probes = _Sketches(batch["asking"])
        candidates = _Sketches(batch["offered"])
        row_idx = lengths_to_parent_indices(np.diff(probes.bounds))
        starts = candidates.bounds[row_idx]
        counts = np.diff(candidates.bounds)[row_idx]
        for offset in range(0, len(row_idx), BLOCK_LINES):
            chunk = slice(offset, offset + BLOCK_LINES)
            a = offset + lengths_to_parent_indices(counts[chunk])
            b = concat_ranges(starts[chunk], counts[chunk])
            probe_doc = probes.doc_id[a]
            candidate_doc = candidates.doc_id[b]
            is_earlier_line = candidates.line_no[b] < probes.line_no[a]
            allowed_edits = np.minimum(probes.edits[a], candidates.edits[b])
            selected = np.abs(probes.words[a] - candidates.words[b]) <= allowed_edits
            selected &= (candidate_doc < probe_doc) | (
                candidate_doc == probe_doc
            ) & is_earlier_line
            a = a[selected]
            b = b[selected]
            allowed_edits = allowed_edits[selected]
            common_bits = np.zeros(len(a), np.int16)
            for probe_bits, candidate_bits in zip(probes.bits, candidates.bits):
                common_bits += np.bitwise_count(probe_bits[a] & candidate_bits[b])
            min_edits = np.maximum(probes.ones[a], candidates.ones[b]) - common_bits
            selected = np.flatnonzero(min_edits <= allowed_edits)
            if likeliest:
                selected = selected[
                    _argsort_by_line(a[selected] - offset, min_edits[selected])
                ]
                selected = selected[np.diff(a[selected], prepend=-1) != 0]
            yield pa.record_batch(
                {"place": probes.at(a[selected]), "earlier": candidates.at(b[selected])}
            )


class _Sketches:
    """Lists of line sketches as flat arrays. List ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, sketch_lists: pa.ListArray):
        *numeric_fields, bits = sketch_lists.flatten().flatten()
        self.bounds = lengths_to_offsets(sketch_lists.value_lengths().to_numpy())
        self.doc_id, self.line_no, self.words, self.edits = (
            field.to_numpy() for field in numeric_fields
        )
        packed = np.frombuffer(b"".join(bits.to_pylist()), np.uint64)
        self.bits = packed.reshape(-1, _SKETCH_BITS // 64).T.copy()
        self.ones = np.bitwise_count(self.bits).sum(axis=0, dtype=np.int16)

    def at(self, lines: np.ndarray) -> pa.StructArray:
        """Return the keys of the lines at the given indices."""
        return make_struct_array(doc_id=self.doc_id[lines], line_no=self.line_no[lines])


def _filter_pairs_by_sketch(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Drop the pairs whose sketches show that they exceed the edit bound."""
    pairs = stored(pairs)
    if pairs.isEmpty():
        return pairs
    joined = _join_pair_values(
        pairs, lines.select(_place(), array(_line_sketch_struct())), join_totals
    )
    joined = joined.select(col("own").alias("asking"), col("other").alias("offered"))
    return joined.mapInArrow(
        partial(_generate_candidate_pairs, likeliest=False), _PAIR_TYPE
    ).distinct()


def _verified(pairs: DataFrame, lines: DataFrame, bound: EditBound) -> DataFrame:
    """Return the ``place`` of each pair whose line is within ``bound`` of the ``earlier`` line."""
    pairs = stored(pairs)
    if pairs.isEmpty():
        return pairs.select("place")
    joined = _join_pair_values(pairs, lines.select(_place(), "line"), split_join)
    return joined.where(arrow_udf(bound.holds, "boolean")("own", "other")).select(
        "place"
    )


def _join_pair_values(
    pairs: DataFrame, values: DataFrame, join_func: Callable
) -> DataFrame:
    """Join ``values`` to both sides of the materialized ``pairs``, as ``own`` and ``other``."""
    can_broadcast = pairs.count() <= frames.MAX_BROADCAST_ROWS

    def lookup_values(keys_df: DataFrame, join_key: str, value_col: str) -> DataFrame:
        lookup_df = values.toDF(join_key, value_col)
        if can_broadcast:
            return lookup_df.join(broadcast(keys_df), join_key)
        return apply_bloom_filter(lookup_df, pairs, join_key).join(keys_df, join_key)

    earlier_values = lookup_values(pairs.groupBy("earlier").count(), "earlier", "other")
    return join_func(
        lookup_values(pairs, "place", "own"),
        stored(earlier_values),
        ["earlier"],
        ["place"],
    )
