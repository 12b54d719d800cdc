"""DataFrame helpers shared by the text operators."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from hourlake.llm.words import Words, lengths_to_parent_indices, iter_slices
from hourlake.operators.columns import computed_once

# Maximum number of fixed-width rows to broadcast (tens of megabytes).
MAX_BROADCAST_ROWS = 1_000_000

TextFunction = Callable[[Column | str], Column]


def broadcast_if_small(rows: DataFrame, entries: int | None = None) -> DataFrame:
    """Add a broadcast hint to materialized, narrow ``rows`` if small enough, to avoid a shuffle.

    If ``rows`` has array columns, pass the total element count as ``entries``.
    """
    size = rows.count() if entries is None else entries
    return broadcast(rows) if size <= MAX_BROADCAST_ROWS else rows


def get_unused_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of an expensive ``struct`` as a column, evaluating the struct only once."""
    name = get_unused_column_name(rows, "_fields")
    rows = computed_once(rows, name, struct)
    fields = rows.schema[name].dataType.names
    return rows.withColumns({field: col(name)[field] for field in fields}).drop(name)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> TextFunction:
    """Create an Arrow UDF that applies ``func`` to size-bounded slices of whole texts."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in iter_slices(texts)])

    return arrow_udf(apply_in_slices, return_type)


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudo-random number in [0, 1) that is deterministic across retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label: str, limit: int
) -> DataFrame:
    """Sample up to ``limit`` labelled ids by hash and return their ``text`` and ``label``.

    Null ids and labels are ignored, and an id with multiple labels takes the maximum. Each cluster
    (``family``) of exact and near duplicates is reduced to one text per label, so that large
    clusters do not dominate the sample.
    """
    labelled = labels.select("doc_id", col(label).alias("label")).dropna()
    labelled = labelled.groupBy("doc_id").agg(F.max("label").alias("label"))
    sample_key = uniform(lit("example"), "doc_id")
    candidates = labelled.where(
        sample_key < (2 * limit + 100) / max(labelled.count(), 1)
    )
    sampled = candidates.orderBy(sample_key, "doc_id").limit(limit)
    return (
        docs.select("doc_id", "text")
        .join(broadcast_if_small(sampled, limit), "doc_id")
        .withColumn("family", make_text_udf(_min_shingle_hash, "bigint")("text"))
        .groupBy("family", "label")
        .agg(F.min("text").alias("text"))
    )


def _min_shingle_hash(texts: pa.Array) -> pa.Array:
    """Return a MinHash for each text, which near duplicates usually share.

    Texts too short for a shingle use the sum of their word hashes.
    """
    words = Words.folded(texts)
    positions, shingles = words.ngrams(5)
    min_hashes = np.zeros(len(texts), np.uint64)
    np.add.at(min_hashes, lengths_to_parent_indices(words.counts), words.hashes)
    np.minimum.at(min_hashes, words.text_of(positions), shingles)
    return pa.array(min_hashes.view(np.int64))
