"""Weighted MinHash signatures and exact similarity for texts modeled as word shingle distributions.

The similarity is the probability Jaccard index (Moulton and Jiang, 2018). It equals the ordinary
Jaccard index when no shingle repeats. Signatures follow Ertl's ProbMinHash (2020).
"""

from collections import deque
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from hourlake.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    mix64,
    lengths_to_parent_indices,
    concat_ranges,
)

# Prevents floating-point error from dropping a pair that is exactly at the threshold.
TOLERANCE = 1e-9

# Shingle hashes are truncated so that the text index and hash fit in a single 64-bit sort key.
_HASH_BITS = 48


@dataclass(frozen=True)
class Shingles:
    """Weighted shingle hashes for a batch of texts.

    Text ``t`` has the sorted hashes ``hashes[bounds[t]:bounds[t + 1]]``, whose weights sum to 1.
    ``owner`` holds the text index of each shingle.
    """

    hashes: np.ndarray
    weights: np.ndarray
    owner: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "Shingles":
        """Build the weighted shingles of each text.

        A shingle that occurs ``n`` times has weight ``1 + ln n`` before normalization. A non-empty
        text with fewer than ``shingle_size`` words becomes a single shingle.
        """
        words = Words.trimmed(texts)
        short_indices = np.flatnonzero(
            (words.counts > 0) & (words.counts < shingle_size)
        )
        short_hashes = np.zeros(len(short_indices), np.uint64)
        for position in range(shingle_size - 1):
            has_word = words.counts[short_indices] > position
            short_hashes[has_word] = mix64(
                short_hashes[has_word]
                + words.hashes[words.bounds[short_indices[has_word]] + position]
            )
        hashes = np.concatenate([words.ngrams(shingle_size)[1], short_hashes]) >> (
            64 - _HASH_BITS
        )
        text_indices = np.concatenate(
            [
                lengths_to_parent_indices(
                    np.maximum(words.counts - shingle_size + 1, 0)
                ),
                short_indices,
            ]
        )
        keys = text_indices.astype(np.uint64) << _HASH_BITS | hashes

        keys, counts = np.unique(keys, return_counts=True)
        text_indices = (keys >> _HASH_BITS).astype(np.int64)
        weights = 1 + np.log(counts)
        weights /= np.bincount(text_indices, weights)[text_indices]
        bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return cls(keys & ((1 << _HASH_BITS) - 1), weights, text_indices, bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def signatures(self, num_slots: int) -> np.ndarray:
        """Return one ProbMinHash signature row per text.

        Two signatures match in a given slot with probability equal to the texts' similarity.

        Each shingle generates arrivals as a Poisson process with its weight as the rate, and each
        arrival is assigned to a random slot. A slot stores the shingle with the earliest arrival.
        Sampling stops for a shingle once its arrival time passes the largest slot minimum of its
        text, because it can no longer update any slot.
        """
        min_times = np.full(len(self) * num_slots, np.inf)
        slot_hashes = np.zeros(len(self) * num_slots, np.uint64)
        hashes = self.hashes
        text_indices = self.owner
        rates = self.weights
        elapsed, num_draws = np.zeros(len(hashes)), 0
        while len(hashes):
            draw_ids = np.arange(
                num_draws + 1, num_draws + 2 + num_draws // 3, dtype=np.uint64
            )
            random_bits = mix64(hashes + (draw_ids * GOLDEN_RATIO_64)[:, None])
            times = (
                np.log(((random_bits >> 24).view(np.int64) + 0.5) * 2.0**-40) / -rates
            )
            for row in times:
                elapsed = np.add(row, elapsed, out=row)
            slot_indices = text_indices * num_slots + (
                (random_bits & 0xFFFFFF) * num_slots >> 24
            ).view(np.int64)
            np.minimum.at(min_times, slot_indices.ravel(), times.ravel())
            min_indices = np.flatnonzero(times == min_times[slot_indices])
            slot_hashes[slot_indices.ravel()[min_indices]] = hashes[
                min_indices % len(hashes)
            ]
            active = np.flatnonzero(
                elapsed < min_times.reshape(-1, num_slots).max(axis=1)[text_indices]
            )
            hashes = hashes[active]
            text_indices = text_indices[active]
            rates = rates[active]
            elapsed = elapsed[active]
            num_draws += len(draw_ids)
        return slot_hashes.reshape(-1, num_slots)

    def similarity(self, first: int, second: int) -> float:
        """Return the exact probability Jaccard index of two texts."""
        a, b = self._slice(first), self._slice(second)
        _, shared_a, shared_b = np.intersect1d(
            self.hashes[a], self.hashes[b], True, return_indices=True
        )
        x = self.weights[a][shared_a]
        y = self.weights[b][shared_b]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        # After sorting by x / y, max(x_j / x_i, y_j / y_i) is y_j / y_i for j <= i, else x_j / x_i.
        return float(
            np.sum(1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y))
        )

    def spanning_links(
        self, components: np.ndarray, threshold: float
    ) -> list[tuple[int, int]]:
        """Return the edges of a spanning forest of the similarity graph.

        Texts with the same label in ``components`` are already connected. Each component is
        expanded breadth-first, and its members are compared only with unvisited texts.
        """
        threshold -= TOLERANCE
        codes, unique_hashes = pd.factorize(self.hashes)
        cross_component_weights = self._weight_in_other_classes(
            codes, len(unique_hashes), components
        )
        unvisited = cross_component_weights >= threshold
        lengths = np.diff(self.bounds)
        weight_by_code = np.zeros(len(unique_hashes))
        edges, queue = [], deque()

        def enqueue_component(text_idx: int) -> None:
            members = np.flatnonzero(unvisited & (components == components[text_idx]))
            unvisited[members] = False
            queue.extend(members)

        while unvisited.any():
            if not queue:
                enqueue_component(np.argmax(cross_component_weights * unvisited))
                continue
            current = queue.popleft()
            candidates = np.flatnonzero(unvisited)
            current_shingles = self._slice(current)
            candidate_shingles = concat_ranges(
                self.bounds[candidates], lengths[candidates]
            )
            weight_by_code[codes[current_shingles]] = self.weights[current_shingles]
            matched_weights = weight_by_code[codes[candidate_shingles]]
            starts = np.cumsum(lengths[candidates]) - lengths[candidates]
            weight_by_code[codes[current_shingles]] = 0
            a = np.add.reduceat(matched_weights, starts)
            b = np.add.reduceat(
                self.weights[candidate_shingles] * (matched_weights > 0), starts
            )
            # If the shared shingles have total weights a and b in the two texts, the similarity
            # is at most ab / (a + b - ab).
            for candidate in candidates[
                (a > 0) & (a * b >= threshold * (a + b - a * b))
            ]:
                if (
                    unvisited[candidate]
                    and self.similarity(current, candidate) >= threshold
                ):
                    edges.append((current, candidate))
                    enqueue_component(candidate)
        return edges

    def _weight_in_other_classes(
        self, codes: np.ndarray, num_codes: int, components: np.ndarray
    ) -> np.ndarray:
        """Return each text's total weight of shingles that also occur in another component.

        This is an upper bound on its similarity to any text outside its own component.
        """
        component_by_code = np.empty(num_codes, components.dtype)
        is_shared = np.zeros(num_codes, bool)
        component_by_code[codes] = components[self.owner]
        is_shared[codes[component_by_code[codes] != components[self.owner]]] = True
        return np.bincount(self.owner, self.weights * is_shared[codes], len(self))

    def _slice(self, text_idx: int) -> slice:
        return slice(self.bounds[text_idx], self.bounds[text_idx + 1])
