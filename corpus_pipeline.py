"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. `sf_dir` is the source of
the other tables: `labels` and `benchmark`. All stages but the last return rows of `docs` with their columns unchanged.

The first stage drops null, empty and blank texts, and the second drops texts without letters. Duplicate rows are
reduced to one. Null ids, null languages and extra columns pass through, texts are never truncated, and an empty input
produces an empty result.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.corpus import is_in_fold
from blotter.llm.decontamination import drop_contaminated
from blotter.llm.language import fit_language_identifier, filter_known_languages
from blotter.llm.near_duplicates import drop_near_duplicates
from blotter.llm.quality import fit_quality_model, filter_good_documents
from blotter.llm.queries import QUALITY_HELD_OUT, build_packing_manifest
from blotter.sources.digests import fingerprint
from blotter.sources.files import path_exists, read_metadata, write_note
from blotter.sources.stores import read_source
from blotter.workspace import new_scratch_path

log = logging.getLogger(__name__)

# Columns that the stages read from each input table.
INPUTS = {
    "documents": ("doc_id", "text", "lang"),
    "labels": ("doc_id", "quality"),
    "benchmark": ("item_id", "text"),
}


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below 0.5 on the line-level quality model trained on `labels`."""
    labels = read_source(spark, sf_dir, "labels").filter(
        ~is_in_fold(F.col("doc_id"), *QUALITY_HELD_OUT)
    )
    return filter_good_documents(
        docs, fit_quality_model(read_source(spark, sf_dir, "documents"), labels)
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the languages in the `lang` column of `docs`.

    If `docs` has no language labels, train on the source `documents` table. If that has none either, drop nothing.
    """
    identifier = fit_language_identifier(docs)
    if not identifier.models.languages:
        identifier = fit_language_identifier(read_source(spark, sf_dir, "documents"))
    if not identifier.models.languages:
        log.warning(
            "No document names its language, so the language stage keeps them all"
        )
        return docs
    return filter_known_languages(docs, identifier)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps with `benchmark` items."""
    return drop_contaminated(docs, read_source(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return build_packing_manifest(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the output of the last one.

    Each stage writes Parquet to a directory named after it in `target`, which the next stage reads. `target` defaults
    to a new path in the shared checkpoint directory. A rerun with the same target resumes after the last completed
    stage, unless the `INPUTS` have changed. Existing output is never overwritten: a directory name already in use gets
    a numeric suffix, and `_progress.json` records each stage's output location.
    """
    docs = read_source(spark, sf_dir, "documents")
    folder = target or new_scratch_path(spark, "corpus")
    fingerprints = target and [
        fingerprint(read_source(spark, sf_dir, name).select(*cols))
        for name, cols in INPUTS.items()
    ]
    progress = read_metadata(spark, f"{folder}/_progress.json")
    stage_dirs = (
        progress["finished"] if progress and progress["inputs"] == fingerprints else {}
    )
    for name, stage in STAGES:
        if name not in stage_dirs:
            candidates = chain([name], (f"{name}-{suffix}" for suffix in count(2)))
            stage_dirs[name] = next(
                subdir
                for subdir in candidates
                if not path_exists(spark, f"{folder}/{subdir}")
            )
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{stage_dirs[name]}")
            write_note(
                spark,
                f"{folder}/_progress.json",
                {"inputs": fingerprints, "finished": stage_dirs},
            )
        docs = spark.read.parquet(f"{folder}/{stage_dirs[name]}")
    return docs
