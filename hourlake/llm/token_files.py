"""Read and write tokenized documents in a file format with random access to any token.

Each task writes one file for its ``doc_id`` range. A file is a sequence of *sections*, each holding
complete documents: their ids, a null mask for the ids, their token offsets, and the tokens as a
directly addressable code (see ``direct_codes``)::

    part-00007-<attempt>.dac
    sections/       Parquet: each section's id, file, byte range and token count
    index/          the same columns plus ``start``, the section's global token offset

Each task attempt writes to a unique file name, and Spark commits the section metadata of only one
attempt. Readers locate files through the index, so orphaned files from lost executors are ignored.
"""

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence, shiftright

from hourlake.llm import direct_codes
from hourlake.llm.direct_codes import DirectCode
from hourlake.llm.frames import broadcast_if_small
from hourlake.llm.offsets import KeyRanges
from hourlake.llm.tokenizing import Encoder
from hourlake.llm.words import lengths_to_offsets, iter_slices
from hourlake.session import get_shuffle_partitions, stored
from hourlake.sources import files

# A section is flushed once it reaches this many tokens, which bounds memory usage per task.
SECTION_TOKENS = 1 << 20

_TEXT_BYTES_AT_ONCE = 4 << 20
_SECTIONS_PER_FILE = 1 << 24
_SECTION_SCHEMA = (
    "section bigint, file string, offset bigint, length bigint, n_tokens bigint"
)


@dataclass(frozen=True)
class Section:
    """A group of tokenized documents stored contiguously in a token file.

    Document ``d`` has the id ``doc_ids[d]`` and the token range ``bounds[d]:bounds[d + 1]``.
    """

    doc_ids: pa.Array
    bounds: np.ndarray
    tokens: DirectCode

    @classmethod
    def open(cls, path: str, offset: int, length: int) -> "Section":
        """Read the section at a byte range from the index. Local files are memory-mapped."""
        file_system, file_path = _resolve_file_system(path)
        opener = (
            pa.memory_map
            if file_system.type_name == "local"
            else file_system.open_input_file
        )
        with opener(file_path) as source:
            source.seek(offset)
            buffer = source.read_buffer(length)
        if buffer.size != length:
            raise OSError(f"{path} is cut short")
        arrays = direct_codes.unpack(buffer)
        doc_ids = pa.array(next(arrays).view("<i8"), mask=next(arrays).view(bool))
        return cls(doc_ids, next(arrays).view("<i8"), DirectCode.from_arrays(arrays))

    def to_bytes(self) -> bytes:
        """Serialize the section to its on-disk format."""
        ids = self.doc_ids.fill_null(0).to_numpy().astype("<i8")
        null_mask = self.doc_ids.is_null().to_numpy(zero_copy_only=False)
        return direct_codes.pack(
            [ids, null_mask, self.bounds.astype("<i8"), *self.tokens.arrays()]
        )


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def write_token_files(
    docs: DataFrame, folder: str, vocabulary_path: str, end_id: int
) -> None:
    """Tokenize each text in full, append ``end_id`` and write the token ids to a new ``folder``.

    ``vocabulary_path`` points to a ``tokenizers`` file, which only needs to exist on the driver.
    Documents are sorted by ``doc_id`` (nulls first), then by text; duplicate rows are preserved.
    A null or empty text is encoded as just ``end_id``, and empty input produces an empty index.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(vocabulary_path).read_text(encoding="utf-8")
    folder, section_tokens = files.qualify_path(spark, folder), SECTION_TOKENS

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_file(
            _encode_sections(batches, Encoder(tokenizer_json), end_id, section_tokens),
            folder,
        )

    files.make_dirs(spark, folder)
    sorted_docs = (
        docs.select(col("doc_id").cast("bigint"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    sections = stored(
        sorted_docs.mapInArrow(write_partition, _SECTION_SCHEMA), f"{folder}/sections"
    )
    ranges = KeyRanges.measure(sections, "section", "n_tokens")
    index = ranges.with_totals(sections, "start", "section", "n_tokens")
    index = index.withColumn("start", col("start.size"))
    index.hint("rebalance").write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per section with its file location, token count and global token offset."""
    return spark.read.schema(f"{_SECTION_SCHEMA}, start bigint").parquet(
        files.escape_glob(f"{folder}/index")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32) per document."""
    folder = files.qualify_path(spark, folder)

    def read_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            section = Section.open(
                f"{folder}/{entry['file']}", entry["offset"], entry["length"]
            )
            arrays = (4 * section.bounds).astype(np.int32), section.tokens.decode()
            buffers = [None, *map(pa.py_buffer, arrays)]
            yield pa.record_batch(
                {
                    "doc_id": section.doc_ids,
                    "start": entry["start"] + section.bounds[:-1],
                    "n_tokens": np.diff(section.bounds),
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(section.doc_ids), buffers
                    ),
                }
            )

    index = read_index(spark, folder).repartition(
        get_shuffle_partitions(spark), "section"
    )
    return index.mapInArrow(
        read_sections, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_tokens_at(positions: DataFrame, folder: str) -> DataFrame:
    """Look up the ``token`` at each global ``position``, decoding only the requested tokens.

    Null and out-of-range positions are dropped.
    """
    spark = positions.sparkSession
    folder = files.qualify_path(spark, folder)

    def lookup_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_section = batch.to_pandas().groupby(
                ["file", "offset", "length", "start"]
            )
            for (file, offset, length, start), requested_positions in by_section[
                "position"
            ]:
                encoded_tokens = Section.open(f"{folder}/{file}", offset, length).tokens
                tokens = encoded_tokens.take(
                    requested_positions.to_numpy() - start
                ).astype(np.int64)
                yield pa.record_batch(
                    {"position": requested_positions.to_numpy(), "token": tokens}
                )

    start = col("start")
    position = col("position").cast("bigint")
    last = start + col("n_tokens") - 1
    bucket_bits = SECTION_TOKENS.bit_length()
    buckets = explode(
        sequence(shiftright(start, bucket_bits), shiftright(last, bucket_bits))
    )
    index = read_index(spark, folder).withColumn("stretch", buckets)
    return (
        positions.select(position, shiftright(position, bucket_bits).alias("stretch"))
        .join(broadcast_if_small(index), "stretch")
        .where(position.between(start, last))
        .sortWithinPartitions("section")
        .mapInArrow(lookup_tokens, "position bigint, token bigint")
    )


def _resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path (not percent-encoded) to an Arrow file system and path."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _encode_sections(
    batches: Iterator[pa.RecordBatch],
    encoder: Encoder,
    end_id: int,
    section_tokens: int,
) -> Iterator[Section]:
    buffered_chunks, token_count = [], 0

    def build_section() -> Section:
        doc_ids, lengths, ids = zip(*buffered_chunks)
        bounds = lengths_to_offsets(np.concatenate(lengths))
        return Section(
            pa.concat_arrays(doc_ids), bounds, DirectCode.of(np.concatenate(ids))
        )

    for batch in batches:
        for row_slice in iter_slices(batch["text"], _TEXT_BYTES_AT_ONCE):
            ids, bounds = encoder.encode(batch["text"][row_slice])
            ids = np.insert(ids, bounds[1:], end_id)
            buffered_chunks.append(
                (batch["doc_id"][row_slice], np.diff(bounds) + 1, ids)
            )
            token_count += len(ids)
            if token_count >= section_tokens:
                yield build_section()
                buffered_chunks, token_count = [], 0
    if buffered_chunks:
        yield build_section()


def _write_file(sections: Iterator[Section], folder: str) -> Iterator[pa.RecordBatch]:
    """Write one partition's sections to a file and yield their metadata after closing it."""
    partition_id = TaskContext.get().partitionId()
    file_name = f"part-{partition_id:05d}-{uuid.uuid4().hex}.dac"
    entries = []
    file_system, path = _resolve_file_system(f"{folder}/{file_name}")
    with file_system.open_output_stream(path) as sink:
        for section_id, section in enumerate(
            sections, partition_id * _SECTIONS_PER_FILE
        ):
            entry = {"section": section_id, "file": file_name, "offset": sink.tell()}
            length = sink.write(section.to_bytes())
            entries.append(entry | {"length": length, "n_tokens": len(section.tokens)})
    if entries:
        yield pa.RecordBatch.from_pylist(entries)
