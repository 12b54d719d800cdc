"""Exact top-k search by inner product, with MaxScore pruning (Turtle and Flood, 1995).

Rows are partitioned into shards and queries into blocks. Each task builds an inverted index of one
shard and runs one query block against it, and the per-shard results are merged. Weights are signed
integers, so quantised embeddings are supported as well as term frequencies or impact scores.
"""

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    greatest,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
)

from hourlake.llm.words import lengths_to_offsets, lengths_to_parent_indices

# Approximate number of postings per task, applied separately to rows and queries.
POSTINGS_PER_TASK = 600_000

# Limit on the squared norm that keeps inner products from overflowing 64 bits.
_MAX_SQUARED_LENGTH = 2.0**62


def quantise(embedding: Column, scale: int = 256) -> Column:
    """Return a map from dimension to ``floor(scale * x)``, or null unless every ``x`` is finite."""
    all_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    entries = transform(
        embedding,
        lambda x, i: struct(i.cast("bigint"), floor(x.cast("double") * scale)),
    )
    return when(all_finite, map_from_entries(entries))


def top_k(
    queries: DataFrame, rows: DataFrame, k: int, skip_own: bool = False
) -> DataFrame:
    """Return up to ``k`` top-scoring rows per query as ``query_id``, ``rank``, ``id``, ``score``.

    Both inputs have an integer ``id`` and a ``vector`` mapping integer terms to weights. Missing
    terms and null weights count as 0, and ties go to the smaller id. With ``skip_own``, a query
    never matches the row with the same id. Inputs are deduplicated by id. Null ids, null vectors
    and vectors whose norm is too large for 64-bit scores are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _build_postings(queries)
    rows = _build_postings(rows)
    num_blocks = _compute_partition_count(queries)
    num_shards = _compute_partition_count(rows)

    def group_by_task(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ):
        return (
            df.withColumn(partition_col, pmod(F.hash("id"), lit(num_partitions)))
            .withColumn(replica_col, explode(sequence(lit(0), lit(num_replicas - 1))))
            .withColumn("task", col("shard") * num_blocks + col("block"))
            .repartitionById(min(num_shards * num_blocks, 1 << 20), "task")
            .groupBy("task")
        )

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        index = InvertedIndex(*_unpack_vectors(shard))
        ids, bounds, terms, weights = _unpack_vectors(query_block)
        results = [np.empty((3, 0), np.int64)]
        for query_id, start, end in zip(ids, bounds, bounds[1:]):
            hits = index.search(
                terms[start:end], weights[start:end], k, query_id if skip_own else None
            )
            results.append(np.stack([np.full(len(hits[0]), query_id), *hits]))
        return pa.table(
            list(np.concatenate(results, axis=1)), ["query_id", "id", "score"]
        )

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
    return (
        group_by_task(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(group_by_task(rows, "shard", num_shards, "block", num_blocks))
        .applyInArrow(search_shard, "query_id bigint, id bigint, score bigint")
        .select("query_id", row_number().over(rank_window).alias("rank"), "id", "score")
        .where(col("rank") <= k)
    )


class InvertedIndex:
    """The posting lists of one shard. Input row ``r`` has ``terms[bounds[r]:bounds[r + 1]]``."""

    def __init__(
        self,
        ids: np.ndarray,
        bounds: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
    ):
        self.ids = ids
        order = np.argsort(terms, kind="stable")
        self.terms, lengths = np.unique(terms, return_counts=True)
        self.bounds = lengths_to_offsets(lengths)
        self.rows = lengths_to_parent_indices(np.diff(bounds))[order]
        self.weights = weights[order]
        self.keys = lengths_to_parent_indices(lengths) * len(ids) + self.rows
        self.highest = np.maximum.reduceat(self.weights, self.bounds[:-1])
        self.lowest = np.minimum.reduceat(self.weights, self.bounds[:-1])

    def search(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        k: int,
        exclude_id: int | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` rows other than ``exclude_id``."""
        candidates = (
            np.arange(len(self.ids))
            if exclude_id is None
            else np.flatnonzero(self.ids != exclude_id)
        )
        list_ids, weights, upper_bounds = self._by_bound(terms, weights)
        scores = np.zeros(len(self.ids), np.int64)

        # Pick seed rows from the highest-impact lists; their full scores set the pruning threshold.
        num_leading = sum(2 * bound > upper_bounds[0] for bound in upper_bounds)
        self._traverse(list_ids[:num_leading], weights[:num_leading], scores)
        seed_rows = candidates
        if len(candidates) > 8 * k:
            seed_rows = candidates[np.argpartition(-scores[candidates], 8 * k)[: 8 * k]]
        seed_scores = scores[seed_rows] + weights[num_leading:] @ self._probe(
            list_ids[num_leading:, None], seed_rows
        )
        threshold = min(np.sort(seed_scores)[-k:].tolist(), default=0)

        # A list is essential if it and the lower-impact lists alone could reach the threshold.
        num_essential = max(
            num_leading, sum(bound >= threshold for bound in upper_bounds[:-1])
        )
        self._traverse(
            list_ids[num_leading:num_essential],
            weights[num_leading:num_essential],
            scores,
        )
        scores = scores[candidates]
        for i in range(num_essential, len(list_ids)):
            competitive = np.flatnonzero(scores >= threshold - upper_bounds[i])
            candidates = candidates[competitive]
            scores = scores[competitive] + weights[i] * self._probe(
                list_ids[i], candidates
            )
        top_indices = np.lexsort((self.ids[candidates], -scores))[:k]
        return self.ids[candidates[top_indices]], scores[top_indices]

    def _by_bound(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """Return a query's list ids and weights by descending max score, and suffix upper bounds."""
        _, list_ids, query_indices = np.intersect1d(
            self.terms, terms, True, return_indices=True
        )
        weights = weights[query_indices]
        max_scores = np.maximum(
            weights * self.highest[list_ids], weights * self.lowest[list_ids]
        ).clip(0)
        order = np.argsort(-max_scores)
        suffix_sums = list(accumulate(max_scores[order[::-1]].tolist(), initial=0))
        return list_ids[order], weights[order], suffix_sums[::-1]

    def _traverse(
        self, list_ids: np.ndarray, weights: np.ndarray, scores: np.ndarray
    ) -> None:
        for start, end, weight in zip(
            self.bounds[list_ids], self.bounds[list_ids + 1], weights
        ):
            rows = slice(None) if end - start == len(scores) else self.rows[start:end]
            scores[rows] += weight * self.weights[start:end]

    def _probe(self, list_ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Look up the weights of ``rows`` in the posting lists by binary search; 0 if missing."""
        lookup_keys = list_ids * len(self.ids) + rows
        positions = np.minimum(
            np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1
        )
        return self.weights[positions] * (self.keys[positions] == lookup_keys)


def _build_postings(vectors: DataFrame) -> DataFrame:
    weights = transform(
        map_values("vector"), lambda w: coalesce(w.cast("bigint"), lit(0))
    )
    terms = map_keys("vector").cast("array<bigint>")
    return vectors.select(
        col("id").cast("bigint"), terms.alias("terms"), weights.alias("weights")
    ).dropna(subset="id")


def _compute_partition_count(postings: DataFrame) -> int:
    num_postings = postings.agg(F.sum(greatest(size("terms"), lit(1)))).first()[0]
    return math.ceil((num_postings or 1) / POSTINGS_PER_TASK)


def _unpack_vectors(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the ids, bounds, terms and weights of a table's valid vectors, deduplicated by id."""

    def flatten_column(name: str) -> tuple[np.ndarray, np.ndarray]:
        list_array = table[name].combine_chunks()
        return list_array.value_lengths().to_numpy(), list_array.flatten().to_numpy()

    table = table.drop_null()
    lengths, weights = flatten_column("weights")
    squared_norms = np.bincount(
        lengths_to_parent_indices(lengths), weights.astype(float) ** 2, len(lengths)
    )
    valid_indices = np.argsort(squared_norms, kind="stable")[
        : np.sum(squared_norms < _MAX_SQUARED_LENGTH)
    ]
    ids, first_indices = np.unique(
        table["id"].to_numpy()[valid_indices], return_index=True
    )
    table = table.take(valid_indices[first_indices])
    (lengths, terms), (_, weights) = flatten_column("terms"), flatten_column("weights")
    return ids, lengths_to_offsets(lengths), terms, weights
