"""Near-duplicate clustering with ProbMinHash signatures, LSH banding and exact verification.

1. Exact duplicates are collapsed: only the one with the smallest id goes on to the next steps.
2. Texts whose signatures match in a whole band share a bucket. Buckets with the same smallest id
   are merged into one *candidate group*, so a text is shuffled once per group, not once per band.
3. The texts of all groups are fetched in a single join with the corpus, which is not read again.
   Each task verifies a group on its full texts and returns only the edges needed to connect it.
4. A group too large for one task is verified in blocks, which connects a large cluster of near
   duplicates at linear cost. Texts with too many unique shingles, such as those that only share
   one passage, cannot match and are pruned. Only the remaining texts outside the group's largest
   component are compared with every block, so no edge is lost and pairs are never materialized.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    md5,
    octet_length,
    pmod,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
)

from hourlake.llm.crowds import join_totals, aggregate_duplicate_keys
from hourlake.llm.frames import broadcast_if_small, make_text_udf
from hourlake.llm.shingles import TOLERANCE, Shingles
from hourlake.llm.words import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    make_list_array,
    mix64,
    iter_slices,
)
from hourlake.operators.components import with_components
from hourlake.session import stored

# Approximate limits on the bytes and number of texts in a verification block.
BLOCK_BYTES = 4_000_000
BLOCK_TEXTS = 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` is missed with probability ``(1 - s ** band_slots) ** bands``:
    by default one in 20,000 at 0.8, and one in five billion at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_slots: int = 5

    def buckets(self, texts: pa.Array) -> pa.Array:
        """Return one LSH bucket key per band for each text that contains words."""
        shingles = Shingles.of(texts, self.shingle_words)
        num_slots = self.bands * self.band_slots
        has_words = np.diff(shingles.bounds) > 0
        signatures = shingles.signatures(num_slots)[has_words]
        slot_hashes = mix64(
            signatures + np.arange(num_slots, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        bucket_keys = (
            slot_hashes.reshape(-1, self.band_slots).sum(axis=1).view(np.int64)
        )
        return make_list_array(lengths_to_offsets(has_words * self.bands), bucket_keys)

    def links(self, block: pa.Table) -> pa.Table:
        """Return verified edges that span each connected component of a block's texts."""
        shingles = Shingles.of(block["text"].combine_chunks(), self.shingle_words)
        edges = shingles.spanning_links(block["component"].to_numpy(), self.threshold)
        a, b = block["doc_id"].to_numpy()[np.array(edges, np.int64).reshape(-1, 2).T]
        return pa.table({"a": a, "b": b})

    def shingles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches with one row per document and shingle."""
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                shingles = Shingles.of(batch["text"][chunk], self.shingle_words)
                columns = batch["doc_id"][chunk].take(
                    shingles.owner
                ), shingles.hashes.view(np.int64)
                yield pa.record_batch(
                    [*columns, shingles.weights], ["doc_id", "shingle", "weight"]
                )


def find_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id of its transitive duplicates.

    Words are split on whitespace, ignoring case and surrounding punctuation. Blank texts are
    duplicates only if identical, and null texts never match. Rows that share an id are assumed to
    be the same document. Rows with a null id are not matched and get a null ``class_id``.
    """
    sketches = stored(
        docs.select(
            "doc_id",
            unhex(md5("text")).alias("digest"),
            greatest(octet_length("text"), lit(BLOCK_BYTES // BLOCK_TEXTS)).alias(
                "size"
            ),
            make_text_udf(config.buckets, "array<bigint>")("text").alias("buckets"),
        )
    )
    valid_docs = sketches.dropna(subset=["doc_id", "digest"])
    exact_duplicates = aggregate_duplicate_keys(
        valid_docs, ["digest"], F.min("doc_id").alias("original")
    )
    valid_docs = _with_totals(valid_docs, exact_duplicates, "digest", "left")

    members = _build_candidate_groups(
        valid_docs.where(col("doc_id") == coalesce("original", "doc_id"))
    )
    texts = _get_member_texts(docs, members)
    links = _verify_candidates(texts, _partition_into_blocks(members), config)
    large_groups = members.where(col("blocks") > 1)
    if not large_groups.isEmpty():
        large_groups = stored(
            with_components(
                _prune_unmatchable_texts(texts, large_groups, config), "doc_id", links
            )
        )
        links = links.union(
            _verify_candidates(texts, _replicate_across_blocks(large_groups), config)
        )

    # Exact duplicates join to their cluster on digest; all other texts join on id.
    clusters = _find_connected_components(links)
    digest_clusters = exact_duplicates.join(
        clusters.toDF("original", "class_id"), "original", "left"
    ).select("digest", "count", coalesce("class_id", "original").alias("shared_class"))
    rows = _with_totals(
        sketches.dropna(subset="doc_id"), stored(digest_clusters), "digest", "left"
    )
    clustered = rows.join(clusters, "doc_id", "left").select(
        "doc_id", coalesce("shared_class", "class_id", "doc_id").alias("class_id")
    )
    return clustered.union(sketches.where(isnull("doc_id")).select("doc_id", "doc_id"))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row with the smallest id per cluster, plus all rows with a null id."""
    duplicate_ids = stored(
        find_duplicate_clusters(docs, config)
        .groupBy("doc_id")
        .agg(
            (F.min("class_id") < col("doc_id")).alias("copy"),
            F.count("*").alias("rows"),
        )
        .where(col("copy") | (col("rows") > 1))
    )
    unique_docs = docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")
    repeated_ids = duplicate_ids.where(~col("copy"))
    if repeated_ids.isEmpty():
        return unique_docs
    deduplicated = docs.join(
        broadcast_if_small(repeated_ids), "doc_id", "left_semi"
    ).dropDuplicates(["doc_id"])
    return unique_docs.union(deduplicated)


def _with_totals(
    rows: DataFrame, totals: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    return join_totals(rows, totals, [key], ["doc_id"], how)


def _find_connected_components(links: DataFrame) -> DataFrame:
    """Return each linked ``doc_id`` with the smallest id in its component as ``class_id``."""
    vertices = links.select(explode(array("a", "b")).alias("doc_id")).distinct()
    vertices = stored(with_components(vertices, "doc_id", links))
    min_ids = aggregate_duplicate_keys(
        vertices, ["component"], F.min("doc_id").alias("class_id")
    )
    return _with_totals(vertices, min_ids, "component").select("doc_id", "class_id")


def _block_count(size: Column) -> Column:
    return ceil(size / BLOCK_BYTES)


def _assign_block(count: str) -> Column:
    return pmod(xxhash64("leader", "doc_id"), col(count))


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return each group's members, including its ``leader``, and how many ``blocks`` it needs."""
    bucket_entries = sketches.select(
        "doc_id", "size", explode("buckets").alias("bucket")
    )
    leaders = aggregate_duplicate_keys(
        bucket_entries, ["bucket"], F.min("doc_id").alias("leader")
    )
    members = _with_totals(bucket_entries, leaders, "bucket")
    members = stored(members.select("leader", "doc_id", "size").distinct())
    block_counts = members.groupBy("leader").agg(
        F.count("*").alias("count"), _block_count(F.sum("size")).alias("blocks")
    )
    large_group_counts = stored(block_counts.where(col("blocks") > 1))
    return _with_totals(members, large_group_counts, "leader", "left").fillna(
        1, "blocks"
    )


def _get_member_texts(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Materialize the text of each group member, deduplicated by id."""
    member_ids = broadcast_if_small(members.select("doc_id"))
    member_texts = docs.select("doc_id", "text").join(member_ids, "doc_id", "left_semi")
    return stored(member_texts.dropDuplicates(["doc_id"]))


def _partition_into_blocks(members: DataFrame) -> DataFrame:
    """Assign each member to one block of its group, and replicate the leader to every block."""
    all_blocks = sequence(lit(0), col("blocks") - 1)
    is_leader = col("doc_id") == col("leader")
    tasks = when(is_leader, all_blocks).otherwise(array(_assign_block("blocks")))
    return members.select(
        "leader",
        "doc_id",
        col("doc_id").alias("component"),
        explode(tasks).alias("task"),
    )


def _prune_unmatchable_texts(
    texts: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop texts whose overlap with all other texts combined is too small to match any of them."""
    unmatchable = (
        texts.join(broadcast_if_small(members.select("doc_id")), "doc_id", "left_semi")
        .mapInArrow(config.shingles, "doc_id bigint, shingle bigint, weight double")
        .groupBy("shingle")
        .agg(
            *(F.min(name).alias(name) for name in ("doc_id", "weight")),
            F.count("*").alias("n"),
        )
        .where(col("n") == 1)
        .groupBy("doc_id")
        .agg(F.sum("weight").alias("private"))
        .where(col("private") > 1 - config.threshold + TOLERANCE)
    )
    return members.join(unmatchable, "doc_id", "left_anti")


def _replicate_across_blocks(members: DataFrame) -> DataFrame:
    """Assign tasks comparing each member outside its group's largest component with all others."""
    component_stats = members.groupBy("leader", "component").agg(
        F.count("*").alias("count"), F.sum("size").alias("size")
    )
    group_stats = component_stats.groupBy("leader").agg(
        F.sum("count").alias("count"),
        F.max(struct("size", "component"))["component"].alias("largest"),
        _block_count(F.max("size")).alias("inner"),
        _block_count(F.sum("size") - F.max("size")).alias("outer"),
    )
    in_largest = col("component") == col("largest")
    num_outer = col("outer")
    block = when(in_largest, num_outer + _assign_block("inner")).otherwise(
        _assign_block("outer")
    )
    num_partners = when(in_largest, num_outer).otherwise(num_outer + col("inner"))
    task = greatest(block, "partner") * num_outer + least(block, "partner")
    return stored(
        _with_totals(members, stored(group_stats.where(num_outer > 0)), "leader")
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .select("leader", "doc_id", "component", task.alias("task"))
    )


def _verify_candidates(
    texts: DataFrame, assignments: DataFrame, config: SimilarityConfig
) -> DataFrame:
    blocks = texts.join(broadcast_if_small(assignments), "doc_id").groupBy(
        "leader", "task"
    )
    return stored(
        blocks.applyInArrow(lambda block: config.links(block), "a bigint, b bigint")
    )
