"""Query entry points: each applies one operator, with production settings, to the full tables of a source.

All take `(spark, source)`. The source holds `documents (doc_id, text, lang)` and, as needed, `labels (doc_id, quality)`,
`benchmark (item_id, text)`, `embeddings (vec_id, embedding, label)` and `conversations (conv_id, turn, role, text)`.
Queries that write files also take `target`, which defaults to a new directory under the shared checkpoint directory.
Queries that tokenize also take `tokenizer_path`, which defaults to `TOKENIZER` in the `TOKENIZER_DIR` directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.conversations import repair_conversations, explode_repaired_turns
from blotter.llm.corpus import is_in_fold
from blotter.llm.decontamination import build_contamination_report
from blotter.llm.grid_join import find_near_duplicate_vectors
from blotter.llm.language import fit_language_identifier, identify_languages
from blotter.llm.licenses import scan_licenses
from blotter.llm.line_dedup import drop_repeated_lines
from blotter.llm.near_duplicates import near_duplicates
from blotter.llm.packing import tokenize_into_pieces, pack_pieces
from blotter.llm.postings import build_index
from blotter.llm.quality import fit_quality_model, score_quality
from blotter.llm.ranked_search import search
from blotter.llm.sharding import document_size, write_document_shards
from blotter.llm.token_counts import count_tokens
from blotter.llm.token_files import read_token_files, write_token_files
from blotter.llm.tokenizing import get_tokenizer_path
from blotter.sources.stores import read_source
from blotter.workspace import new_scratch_path

TOKENIZER = "word_bpe_49k.json"
# End-of-document token ids for token files and packed sequences, respectively.
FILE_END_ID, SEQUENCE_END_ID = 2, 1
SEQUENCE_TOKENS = 4096
CONTEXT_TOKENS = 2048
SHARDS = 8
DUPLICATE_COSINE = 0.98
# Each classifier's holdout split as `(fold, folds)`, excluded from training so that accuracy can be measured.
QUALITY_HELD_OUT = (1, 3)
LANGUAGE_HELD_OUT = (2, 4)


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Score every document's quality with a model trained on the labels outside the holdout split."""
    docs = read_source(spark, source, "documents")
    is_held_out = is_in_fold(F.col("doc_id"), *QUALITY_HELD_OUT)
    model = fit_quality_model(
        docs, read_source(spark, source, "labels").filter(~is_held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def stored_token_ids(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all token ids as Simple-8b files, then read back each document's offset, length and checksum."""
    docs = read_source(spark, source, "documents")
    output_dir = target or new_scratch_path(spark, "token-files")
    write_token_files(
        docs, output_dir, tokenizer_path or get_tokenizer_path(TOKENIZER), FILE_END_ID
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Index all documents and report how much each overlaps the benchmark and which items it matches."""
    index = build_index(
        read_source(spark, source, "documents"),
        target or new_scratch_path(spark, "postings"),
    )
    return build_contamination_report(
        index, read_source(spark, source, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        F.size("near_items").cast("bigint").alias("n_near_items"),
    )


def balanced_shards(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all documents to shards of near-equal byte size, then read back each document's location and checksum.

    The sharding strategy (`law`) is `bytes`. Adding a shard would move every boundary, so `grown_shard` is null.
    """
    docs = read_source(spark, source, "documents")
    shards = write_document_shards(
        docs, target or new_scratch_path(spark, "shards"), SHARDS
    )
    return shards.select(
        "doc_id",
        document_size(shards).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the canonical document."""
    return near_duplicates(read_source(spark, source, "documents"))


def document_token_counts(
    spark: SparkSession, source: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context length."""
    counts = count_tokens(
        read_source(spark, source, "documents"),
        tokenizer_path or get_tokenizer_path(TOKENIZER),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict every document's language with a model trained on the documents outside the holdout split."""
    docs = read_source(spark, source, "documents")
    is_held_out = is_in_fold(F.col("doc_id"), *LANGUAGE_HELD_OUT)
    predictions = identify_languages(
        docs, fit_language_identifier(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def packed_sequences(
    spark: SparkSession, source: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return each piece's location and checksum."""
    return build_packing_manifest(
        read_source(spark, source, "documents"), tokenizer_path
    )


def near_duplicate_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Return each vector's near-duplicate matches and cluster within its label, and whether it is canonical."""
    return find_near_duplicate_vectors(
        read_source(spark, source, "embeddings"), DUPLICATE_COSINE, by=["label"]
    )


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's primary license with its Dice score and matched passage, plus all detected licenses."""
    scanned = scan_licenses(
        read_source(spark, source, "documents").select("doc_id", "text")
    )
    passage = F.get("matches", 0)["passage"]
    licenses = F.array_join("licenses", ",")
    return scanned.select(
        "doc_id",
        "license",
        "dice",
        passage.alias("passage"),
        licenses.alias("licenses"),
    )


def benchmark_search(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 10 documents by BM25 for each benchmark item, for reviewing non-verbatim overlap."""
    return search(
        read_source(spark, source, "documents"), read_source(spark, source, "benchmark")
    )


def repaired_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Return all conversation turns after the minimum-cost edits that make user and assistant roles alternate."""
    return explode_repaired_turns(
        repair_conversations(read_source(spark, source, "conversations"))
    )


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of boilerplate lines dropped from each document and a digest of the remaining text."""
    cleaned = drop_repeated_lines(read_source(spark, source, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the sequence and offset assigned to each piece of `docs`, with a checksum in place of its token ids."""
    pieces = tokenize_into_pieces(
        docs,
        tokenizer_path or get_tokenizer_path(TOKENIZER),
        SEQUENCE_END_ID,
        SEQUENCE_TOKENS,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
