"""Incremental line counts for a growing corpus, stored as an LSM tree of sorted runs (O'Neil et al., 1996).

A *run* is a Parquet table of `(line_hash, documents, keeper)` entries: the number of documents containing the line and
the largest id among them. All runs are bucketed and sorted by hash in the same way, so joins and merges work bucket by
bucket without a shuffle. Each batch's entries are sort-merge anti-joined with every run to drop those the run makes
redundant, and the rest are written as a level 0 run. A full level is compacted into a single run on the next level,
so both the number of runs and the write amplification grow logarithmically with the number of batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.schemas import create_local_df
from blotter.sources.buckets import BucketSpec, read_bucketed, write_bucketed
from blotter.sources.files import list_folder, read_metadata, write_note

ENTRY = {"line_hash": "binary", "documents": "bigint", "keeper": "bigint"}


class LineCountStore:
    """Single-writer store of line counts in `folder`. A line is *common* once it appears in `min_documents` documents.

    A manifest lists the runs on each level and the committed batches, and is replaced only after a run is fully
    written. A job that fails at any point therefore leaves the store usable, and a retried batch is not counted twice.
    `buckets` is fixed by the first batch and defaults to the session's number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int,
        runs_per_level: int = 3,
        buckets: int | None = None,
    ):
        if runs_per_level < 2:
            raise ValueError("A level must take at least two runs")
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.runs_per_level = runs_per_level
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._settings = {"min_documents": min_documents, "buckets": buckets}
        if (stored_min_documents := self._manifest()["min_documents"]) != min_documents:
            raise ValueError(
                f"The runs in {folder} count lines up to {stored_min_documents} documents, not {min_documents}"
            )
        self._is_common = F.col("documents") >= min_documents

    def levels(self) -> list[list[str]]:
        """Return the run names on each level, starting at level 0."""
        return self._manifest()["levels"]

    def add(self, batch_id: str, occurrences_df: DataFrame) -> None:
        """Count `(line_hash, doc_id)` rows, one per document and distinct line, unless `batch_id` was already added."""
        manifest = self._manifest()
        if batch_id not in manifest["batches"]:
            entries_df = _merge_entries(
                occurrences_df.selectExpr(
                    "line_hash", "1L AS documents", "doc_id AS keeper"
                )
            )
            new_entries_df = reduce(
                self._unsettled_by, self._read(_list_run_names(manifest)), entries_df
            )
            manifest["levels"][0].append(self._write(new_entries_df, manifest))
            manifest["batches"].append(batch_id)
            self._commit(manifest)
        self._compact(manifest)

    def common_lines(self) -> DataFrame:
        """Return `(line_hash, keeper)` for each common line."""
        run_dfs = self._read(_list_run_names(self._manifest())) or [
            create_local_df(self.spark, ENTRY)
        ]
        return (
            _merge_entries(reduce(DataFrame.union, run_dfs))
            .filter(self._is_common)
            .drop("documents")
        )

    def superseded(self) -> list[str]:
        """Return the paths of compacted and uncommitted runs, which a retention policy may delete."""
        written_runs = {
            name
            for name in list_folder(self.spark, self.folder)
            if name.startswith("run-")
        }
        return [
            f"{self.folder}/{name}"
            for name in sorted(
                written_runs.difference(_list_run_names(self._manifest()))
            )
        ]

    def _unsettled_by(self, entries_df: DataFrame, run: DataFrame) -> DataFrame:
        """Drop entries whose line is already common in `run`, unless they would replace its `keeper`."""
        common_df = run.filter(self._is_common).selectExpr(
            "line_hash AS known_hash", "keeper AS known_keeper"
        )
        is_redundant = F.expr(
            "line_hash = known_hash AND (keeper IS NULL OR keeper <= known_keeper)"
        )
        return entries_df.join(common_df.hint("merge"), is_redundant, "left_anti")

    def _compact(self, manifest: dict) -> None:
        levels = manifest["levels"]
        while full_levels := [
            level
            for level, names in enumerate(levels)
            if len(names) >= self.runs_per_level
        ]:
            level = full_levels[0]
            compacted_run = self._write(
                _merge_entries(reduce(DataFrame.union, self._read(levels[level]))),
                manifest,
            )
            if level + 1 == len(levels):
                levels.append([])
            levels[level], levels[level + 1] = [], [*levels[level + 1], compacted_run]
            self._commit(manifest)

    def _read(self, names: Sequence[str]) -> list[DataFrame]:
        return [read_bucketed(self.spark, f"{self.folder}/{name}") for name in names]

    def _write(self, entries_df: DataFrame, manifest: dict) -> str:
        name = f"run-{uuid.uuid4().hex}"
        write_bucketed(
            entries_df,
            f"{self.folder}/{name}",
            BucketSpec("line_hash", manifest["buckets"]),
        )
        return name

    def _manifest(self) -> dict:
        return read_metadata(self.spark, f"{self.folder}/_runs.json") or {
            **self._settings,
            "batches": [],
            "levels": [[]],
        }

    def _commit(self, manifest: dict) -> None:
        write_note(self.spark, f"{self.folder}/_runs.json", manifest)


def _list_run_names(manifest: dict) -> list[str]:
    """List all runs, highest level first, since the largest runs filter out the most entries."""
    return [name for level in reversed(manifest["levels"]) for name in level]


def _merge_entries(entries_df: DataFrame) -> DataFrame:
    return entries_df.groupBy("line_hash").agg(
        F.sum("documents").alias("documents"), F.max("keeper").alias("keeper")
    )
