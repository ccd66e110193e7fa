"""Tests for the query entry points and the corpus pipeline on the sample tables."""

from __future__ import annotations

import math
import random
import zlib

import pandas as pd
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from blotter.llm import queries, queries_sql
from blotter.llm.language import fit_language_identifier, identify_languages
from blotter.llm.tokenizing import pack_ids
from blotter.schemas import create_local_df
from tests.comparison import run_sql
from tests.llm.made_up import documents, junk, make_edge_case_rows, prose


@pytest.fixture(scope="module")
def docs(sample) -> pd.DataFrame:
    return (
        pd.read_parquet(f"{sample}/documents.parquet").set_index("doc_id").sort_index()
    )


@pytest.fixture(scope="module")
def ids(docs, library_ids) -> pd.Series:
    return docs["text"].map(library_ids)


@pytest.fixture
def result(spark, sample):
    return (
        lambda query: query(spark, sample).toPandas().set_index("doc_id").sort_index()
    )


@pytest.mark.parametrize(
    "name", [name.lower() for name in vars(queries_sql) if name.isupper()]
)
def test_query_matches_reference_sql(spark, sample, name):
    tables = {
        table: pq.read_table(f"{sample}/{table}.parquet")
        for table in ("documents", "benchmark", "embeddings")
    }
    expected = run_sql(getattr(queries_sql, name.upper()), sample, **tables)
    actual = (
        getattr(queries, name)(spark, sample).select(expected.column_names).toArrow()
    )
    sort_keys = [(column, "ascending") for column in expected.column_names]
    assert actual.schema.types == expected.schema.types
    assert (
        actual.sort_by(sort_keys).to_pylist() == expected.sort_by(sort_keys).to_pylist()
    )


def test_quality_accuracy_on_held_out_documents(result, sample, docs):
    scored = result(queries.document_quality)
    assert list(scored["held_out"]) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in docs.index
    ]
    held_out = (
        pd.read_parquet(f"{sample}/labels.parquet")
        .join(scored, on="doc_id")
        .query("held_out")
    )
    assert (held_out["predicted"] == held_out["quality"]).groupby(
        held_out["quality"]
    ).mean().min() >= 0.9


def test_language_accuracy_on_held_out_documents(result, docs):
    identified = result(queries.document_languages)
    assert list(identified["held_out"]) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in docs.index
    ]
    held_out = identified.join(docs).query("held_out")
    assert (held_out["lang_pred"] == held_out["lang"]).mean() >= 0.98 and held_out[
        "rejected"
    ].mean() <= 0.01


def test_rejects_language_excluded_from_training(spark, sample):
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    identified = identify_languages(
        docs, fit_language_identifier(docs.where("lang != 'es'"))
    ).select("lang", "rejected")
    rejection_rates = identified.toPandas().groupby("lang")["rejected"].mean()
    assert (
        rejection_rates["es"] >= 0.9 and rejection_rates.drop("es").max() <= 0.02
    ), rejection_rates


def test_token_counts_match_reference_tokenizer(result, ids):
    counts = result(queries.document_token_counts)
    assert counts["n_tokens"].equals(ids.map(len)) and counts["over_limit"].equals(
        ids.map(len) > 2048
    )


def test_stored_token_ids_match_reference_tokenizer(result, ids):
    stored = result(queries.stored_token_ids)
    lengths = ids.map(len) + 1
    assert stored["n_tokens"].equals(lengths) and stored["start"].equals(
        lengths.cumsum() - lengths
    )
    assert list(stored["ids_crc32"]) == [
        zlib.crc32(pack_ids([*token_ids, 2])) for token_ids in ids
    ]


def test_packing_is_within_one_sequence_of_lower_bound(result, ids):
    pieces = result(queries.packed_sequences).sort_values(["doc_id", "piece"])
    expected = [
        [*token_ids, 1][start : start + 4096]
        for token_ids in ids
        for start in range(0, len(token_ids) + 1, 4096)
    ]
    assert list(pieces["ids_crc32"]) == [
        zlib.crc32(pack_ids(piece)) for piece in expected
    ]
    assert (
        pieces["sequence_id"].nunique() <= math.ceil(sum(map(len, expected)) / 4096) + 1
    )


def test_shards_are_complete_and_balanced(result, docs):
    shards = result(queries.balanced_shards)
    assert list(shards["text_crc32"]) == [
        zlib.crc32(text.encode()) for text in docs["text"]
    ]
    sizes = shards.groupby("shard")["size"].sum()
    assert (
        len(sizes) == 8 and (sizes - sizes.mean()).abs().max() <= shards["size"].max()
    )


def test_detects_license_notices(result, docs):
    licenses = result(queries.document_licenses)["license"]
    assert licenses.notna().equals(
        docs["text"].str.contains("License|All rights reserved")
    )
    assert (licenses == "MIT").equals(docs["text"].str.contains("MIT License"))


def write_source(
    spark, source_dir, rows: list[tuple], labels: list[tuple], items: list[tuple]
) -> str:
    documents(spark, rows, lang="string").write.parquet(f"{source_dir}/documents")
    create_local_df(
        spark, {"doc_id": "bigint", "quality": "int"}, labels
    ).write.parquet(f"{source_dir}/labels")
    create_local_df(
        spark, {"item_id": "bigint", "text": "string"}, items
    ).write.parquet(f"{source_dir}/benchmark")
    return str(source_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    clean = {doc_id: prose(rng, rng.randint(6, 9), "aa") for doc_id in range(100, 300)}
    low_quality = {doc_id: junk(rng, 4) for doc_id in range(300, 360)}
    item = prose(rng, 3)
    rows = [
        (doc_id, text, "aa") for doc_id, text in (*clean.items(), *low_quality.items())
    ]
    rows += [
        (400, prose(rng, 8, "dd"), None),
        (401, clean[100], "aa"),
        (402, f"{clean[101]} Kalo.", "aa"),
    ]
    rows += [
        (403, f"{prose(rng, 4)}\n{item}", "aa"),
        *((doc_id, text, None) for doc_id, text in make_edge_case_rows()),
    ]
    source = write_source(
        spark,
        tmp_path,
        rows,
        [(n, int(n in clean)) for n in range(100, 360)],
        [(1, item)],
    )

    pieces = corpus_pipeline.run(spark, source, f"{tmp_path}/out")
    before = spark.read.parquet(f"{source}/documents")
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, (set(low_quality), {400}, {401, 402}, {403})
    ):
        after = spark.read.parquet(f"{tmp_path}/out/{name}")
        assert after.columns == before.columns
        assert {
            row.doc_id
            for row in before.exceptAll(after)
            .where("doc_id BETWEEN 100 AND 999")
            .collect()
        } == dropped_ids
        before = after
    assert (
        before.where("doc_id = 5").count() == 2
        and before.where("doc_id IN (1, 2, 3, 4)").count() == 0
    )
    assert (
        pieces.where("piece = 0").count() == before.count()
        and pieces.where("doc_id = 7").count() > 1
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_source(spark, tmp_path, [], [], [])).count()
        == 0
    )


def test_missing_language_labels_do_not_drop_all_documents(spark, tmp_path):
    rng = random.Random(2)
    labeled = [(doc_id, prose(rng, 6), "aa") for doc_id in range(100)]
    unlabeled = [(1, prose(rng, 6), None), (2, prose(rng, 6, "dd"), None)]
    for source_dir, rows, expected_ids in (
        (tmp_path / "named", labeled, {1}),
        (tmp_path / "unnamed", unlabeled, {1, 2}),
    ):
        source, docs = write_source(spark, source_dir, rows, [], []), documents(
            spark, unlabeled, lang="string"
        )
        assert {
            row.doc_id
            for row in corpus_pipeline.filter_language(spark, docs, source).collect()
        } == expected_ids


def test_failed_run_resumes_unless_inputs_changed(spark, tmp_path, monkeypatch):
    calls = []

    def run_pipeline(source: str, last_condition: str) -> int:
        def make_stage(name: str, condition: str) -> tuple:
            return name, lambda spark, docs, source: calls.append(name) or docs.where(
                condition
            )

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [make_stage("first", "doc_id > 0"), make_stage("last", last_condition)],
        )
        return corpus_pipeline.run(spark, source, f"{tmp_path}/out").count()

    small, large = (
        write_source(spark, tmp_path / f"{n}", [(i, "", "") for i in range(n)], [], [])
        for n in (3, 5)
    )
    with pytest.raises(Exception, match="stopped"):
        run_pipeline(small, "isnull(raise_error('stopped'))")
    assert (run_pipeline(small, "true"), run_pipeline(small, "true"), calls) == (
        2,
        2,
        ["first", "last", "last"],
    )
    assert (run_pipeline(large, "true"), calls[3:]) == (4, ["first", "last"])
