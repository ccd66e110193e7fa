"""Run Python kernels on executors over size-bounded slices of Arrow batches."""

from __future__ import annotations

import ctypes
import io
import re
import sys
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import zip_longest
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import blotter
from blotter.llm.corpus import sanitized_text
from blotter.sources.files import qualify_path, write_file
from blotter.workspace import new_scratch_path

# A kernel needs tens of bytes of working memory per byte of input text.
SLICE_BYTES = PART_CHARS = 2**20
# A batch sent to Python is held in several off-heap buffers that grow by doubling. It includes the row that crosses
# this limit, so it usually fits in 4 MB.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 * SLICE_BYTES

Kernel = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so they can import it even if it is not installed there."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(blotter.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    path = qualify_path(spark, f"{new_scratch_path(spark, 'package')}.zip")
    write_file(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def map_batches(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Run `mapInArrow` with a kernel that depends on this package."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(
        lambda batches: _iter_and_release_memory(kernel(batches)), schema
    )


def map_groups(
    df: DataFrame, key: str, kernel: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run `applyInArrow` with a kernel that depends on this package. The caller must keep the groups small."""
    _prepare_session(df.sparkSession)

    def apply(group: pa.Table) -> pa.Table:
        result = kernel(group)
        if group.nbytes > SLICE_BYTES:
            release_memory()
        return result

    return df.groupBy(key).applyInArrow(apply, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, but for two DataFrames cogrouped by `key`."""
    _prepare_session(left.sparkSession)

    def apply(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        result = kernel(left_group, right_group)
        if left_group.nbytes + right_group.nbytes > SLICE_BYTES:
            release_memory()
        return result

    return left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(apply, schema)


def map_texts(
    docs: DataFrame,
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `kernel` to the sanitized text of `docs` as an Arrow UDF. No other column is sent to Python."""
    _prepare_session(docs.sparkSession)

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        text_slices = (
            texts[row_slice]
            for texts in batches
            for row_slice in slice_texts_by_bytes(texts, slice_bytes)
        )
        return _iter_and_release_memory(map(kernel, text_slices))

    return F.arrow_udf(apply_in_slices, result_type)(sanitized_text(docs))


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `SLICE_BYTES` in its `text` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts_by_bytes(batch["text"])
    )


def slice_texts_by_bytes(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Return `slices` over the texts, sized by byte length."""
    return slices(pc.binary_length(texts).to_numpy(), max_bytes)


def slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose item sizes sum to at most `max_size`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def iter_text_chunks(texts: pa.Array) -> Iterator[list[str]]:
    """Yield the first chunk of every text, then the second, and so on, padding exhausted texts with empty strings.

    A chunk has at most `PART_CHARS` characters, so most texts fit in one. Chunks end at a line or word boundary
    where possible.
    """

    def split_text(text: str) -> Iterator[str]:
        start = 0
        while (limit := start + PART_CHARS) < len(text):
            end = (
                text.rfind("\n", start, limit) + 1
                or text.rfind(" ", start, limit) + 1
                or limit
            )
            yield text[start:end]
            start = end
        yield text[start:]

    return map(list, zip_longest(*map(split_text, texts.to_pylist()), fillvalue=""))


def split_at_whitespace(text: str) -> Iterator[str]:
    """Split `text` into chunks, ending each at the first whitespace after `PART_CHARS` characters."""
    start, whitespace = 0, re.compile(r"\s")
    while match := whitespace.search(text, start + PART_CHARS):
        yield text[start : match.end()]
        start = match.end()
    yield text[start:]


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the texts as raw UTF-8 bytes, without decoding them."""
    return texts.cast(pa.large_binary()).to_pylist()


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each item's index within its run, given the lengths of consecutive runs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def release_memory() -> None:
    """Return freed memory to the OS. Spark keeps idle Python workers alive, and the JVM may need the memory."""
    pa.default_memory_pool().release_unused()
    # NumPy and the tokenizers use the C heap, where glibc retains freed memory. Arrow's memory pools do not trim it.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def _iter_and_release_memory(results: Iterable) -> Iterator:
    yield from results
    release_memory()


def _prepare_session(spark: SparkSession) -> None:
    """Ship this package and cap the Arrow batch size, unless the session already sets a limit."""
    ship_package(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
