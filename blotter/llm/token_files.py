"""Read and write a tokenised corpus as Simple-8b files, sorted by `doc_id` ascending.

A directory contains `*.s8b` files and a Parquet table, `manifest`, which lists the committed files and the global
token offset of each. Tasks write to unique file names and the manifest is written last, so orphaned files from failed
or retried tasks are never read. The file layout is little-endian throughout:

    MAGIC | the length of each section in SECTION_DTYPES, as 64-bit integers | the sections

The directory can be on any file system accessible to both Spark and `pyarrow.fs`.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import simple8b
from blotter.llm.batches import (
    map_batches,
    lengths_to_offsets,
    slices,
    split_batches_by_bytes,
    to_utf8_bytes,
)
from blotter.llm.corpus import select_id_and_text
from blotter.llm.tokenizing import BYTES_PER_ID, pack_ids, broadcast_encoder
from blotter.operators.ordering import sort_rows
from blotter.operators.skew import get_shuffle_partitions
from blotter.sources.files import qualify_path, path_exists

MAGIC = b"S8BIDS01"
# File sections in on-disk order, with their element types.
SECTION_DTYPES = {
    "doc_ids": np.dtype("<i8"),
    "doc_offsets": np.dtype("<i8"),
    "word_offsets": np.dtype("<i8"),
    "escape_offsets": np.dtype("<i8"),
    "words": np.dtype("<u8"),
    "escapes": np.dtype("<u4"),
    "doc_id_is_null": np.dtype("?"),
}
_DECODE_BATCH_SIZE = 2**19


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    ids_per_file: int = 2**24,
) -> None:
    """Tokenise each document, append `end_id`, and write the token ids to a new `output_dir`.

    A file rolls over once it holds at least `ids_per_file` ids, which bounds task memory; documents are never split
    across files. Null or empty text produces only `end_id`. Rows with a duplicate `doc_id` are all written, ordered by
    text hash, and null ids sort last. Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs_df.sparkSession
    if path_exists(spark, f"{output_dir}/manifest"):
        raise FileExistsError(f"{output_dir} already holds token files")
    encoder = broadcast_encoder(spark, tokenizer_path)
    uri = qualify_path(spark, output_dir)
    end_bytes = pack_ids([end_id])

    def encode_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list[int | None], list[int], bytearray]]:
        doc_ids = []
        lengths = []
        token_buffer = bytearray()
        for batch in split_batches_by_bytes(batches):
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), to_utf8_bytes(batch["text"])
            ):
                encoded = encoder.value.encode(text) + end_bytes
                doc_ids.append(doc_id)
                lengths.append(len(encoded) // BYTES_PER_ID)
                token_buffer += encoded
                if len(token_buffer) >= ids_per_file * BYTES_PER_ID:
                    yield doc_ids, lengths, token_buffer
                    doc_ids = []
                    lengths = []
                    token_buffer = bytearray()
        if doc_ids:
            yield doc_ids, lengths, token_buffer

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_index, (doc_ids, lengths, token_buffer) in enumerate(
            encode_chunks(batches)
        ):
            file_name = f"ids-{TaskContext.get().partitionId():08d}-{file_index:06d}-{uuid.uuid4().hex[:12]}.s8b"
            _write_file(
                uri, file_name, doc_ids, lengths, np.frombuffer(token_buffer, "<u4")
            )
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "n_documents": [len(doc_ids)],
                    "n_tokens": [sum(lengths)],
                }
            )

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_df = (
        select_id_and_text(docs_df)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    files_df = map_batches(
        sorted_df, write_partition, "file string, n_documents bigint, n_tokens bigint"
    )
    manifest_df = (
        sort_rows(files_df, ["file"])
        .with_running_total("start", F.col("n_tokens"))
        .to_frame()
    )
    manifest_df.withColumn("start", F.col("start") - F.col("n_tokens")).write.parquet(
        f"{output_dir}/manifest"
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return `(doc_id, start, n_tokens, ids)` for each document in `input_dir`.

    `start` is the document's global token offset, and `ids` holds little-endian unsigned 32-bit integers.
    """
    uri = qualify_path(spark, input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with TokenFile(f"{uri}/{entry['file']}") as file:
                yield from file.documents(entry["start"])

    manifest_df = spark.read.parquet(f"{input_dir}/manifest")
    repartitioned_df = manifest_df.repartition(get_shuffle_partitions(manifest_df))
    return map_batches(
        repartitioned_df,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


class TokenFile:
    """Random-access reader for one file, used as a context manager. Training loaders can use it without Spark."""

    def __init__(self, uri: str):
        file_system, path = _resolve_filesystem(uri)
        self._file = file_system.open_input_file(path)
        header_size = len(MAGIC) + 8 * len(SECTION_DTYPES)
        header = self._file.read(header_size).ljust(header_size, b"\0")
        self._lengths = dict(
            zip(
                SECTION_DTYPES, np.frombuffer(header, "<i8", offset=len(MAGIC)).tolist()
            )
        )
        section_sizes = (
            self._lengths[name] * dtype.itemsize
            for name, dtype in SECTION_DTYPES.items()
        )
        section_offsets = list(accumulate(section_sizes, initial=header_size))
        self._starts = dict(zip(SECTION_DTYPES, section_offsets))
        if not header.startswith(MAGIC) or section_offsets[-1] != self._file.size():
            self._file.close()
            raise ValueError(f"{uri} is not a whole Simple-8b token file")

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_: object) -> None:
        self._file.close()

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions `[start, end)`, reading only the blocks that contain them."""
        start_block = start // simple8b.IDS_PER_BLOCK
        end_block = -(-end // simple8b.IDS_PER_BLOCK)
        words, escapes = (
            self._section(
                data_section,
                *self._section(offset_section, start_block, end_block + 1)[
                    [0, -1]
                ].tolist(),
            )
            for data_section, offset_section in (
                ("words", "word_offsets"),
                ("escapes", "escape_offsets"),
            )
        )
        block_offset = start_block * simple8b.IDS_PER_BLOCK
        return simple8b.decode(words, escapes)[
            start - block_offset : end - block_offset
        ]

    def documents(self, start: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield batches in the `read_token_files` schema. `start` is this file's global token offset."""
        doc_ids = pa.array(
            self._section("doc_ids"), mask=self._section("doc_id_is_null")
        )
        offsets = self._section("doc_offsets")
        for batch_slice in slices(np.diff(offsets), _DECODE_BATCH_SIZE):
            bounds = offsets[batch_slice.start : batch_slice.stop + 1]
            token_arrays = np.split(
                self.ids(int(bounds[0]), int(bounds[-1])), bounds[1:-1] - bounds[0]
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[batch_slice],
                    "start": start + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": [token_ids.tobytes() for token_ids in token_arrays],
                }
            )

    def _section(self, name: str, start: int = 0, end: int | None = None) -> np.ndarray:
        dtype = SECTION_DTYPES[name]
        count = (self._lengths[name] if end is None else end) - start
        buffer = self._file.read_at(
            count * dtype.itemsize, self._starts[name] + start * dtype.itemsize
        )
        return np.frombuffer(buffer, dtype)


def _write_file(
    dir_uri: str,
    file_name: str,
    doc_ids: list[int | None],
    lengths: list[int],
    token_ids: np.ndarray,
) -> None:
    section_data = {
        "doc_ids": [doc_id or 0 for doc_id in doc_ids],
        "doc_id_is_null": [doc_id is None for doc_id in doc_ids],
        "doc_offsets": lengths_to_offsets(lengths),
        **simple8b.encode(token_ids)._asdict(),
    }
    sections = [
        np.asarray(section_data[section], dtype)
        for section, dtype in SECTION_DTYPES.items()
    ]
    file_system, path = _resolve_filesystem(dir_uri)
    file_system.create_dir(path)
    with file_system.open_output_stream(f"{path}/{file_name}") as file:
        for buffer in (
            MAGIC,
            np.array([len(section) for section in sections], "<i8"),
            *sections,
        ):
            file.write(buffer)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and path."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
