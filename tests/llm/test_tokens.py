"""Tests for token encoding, counting and storage, using the `tokenizers` library and exact round trips."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm import simple8b
from blotter.llm.token_counts import count_tokens
from blotter.llm.token_files import TokenFile, read_token_files, write_token_files
from blotter.llm.tokenizing import Encoder, pack_ids, get_tokenizer_path
from tests.llm.made_up import bag, documents, make_edge_case_rows, prose

# Fragments that exercise tokenizer edge cases: contractions, special tokens, combining marks and whitespace variants.
FRAGMENTS = [
    *"aB's1.!<|>_ \n\t\x0b\x1c\x85\xa0\u2003éJİΣ漢😀\u0301\u030c\u1100\u1161",
    *(
        "'ll",
        "'RE",
        "The",
        "word",
        "   ",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "endoftext",
    ),
]
ID_RUNS = st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=8)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def any_tokenizer(request) -> tuple[str, Tokenizer, Encoder]:
    tokenizer = Tokenizer.from_file(path := get_tokenizer_path(request.param))
    return path, tokenizer, Encoder(tokenizer.to_str())


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text())
def test_encoder_matches_reference_tokenizer(any_tokenizer, text):
    path, tokenizer, encoder = any_tokenizer
    assert encoder.word_by_word == ("word_bpe" in path)
    assert encoder.encode(text.encode()) == pack_ids(
        tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_encoder_matches_reference_tokenizer_across_code_points(any_tokenizer):
    _, tokenizer, encoder = any_tokenizer
    text = " ".join(
        f"{char} a{char}, {char}{char}B's" for char in map(chr, range(0x600))
    )
    assert encoder.encode(text.encode()) == pack_ids(
        tokenizer.encode(text, add_special_tokens=False).ids
    )


def reference_simple8b_encode(ids: list[int]) -> list[int]:
    """Encode a single block with Simple-8b, one word at a time."""
    codes, words = [
        0 if value >= simple8b.FIRST_ESCAPED_ID else value + 1 for value in ids
    ], []
    while codes:
        for selector, (count, width) in enumerate(
            zip(simple8b.SELECTOR_COUNTS.tolist(), simple8b.SELECTOR_WIDTHS.tolist())
        ):
            if count <= len(codes) and max(codes[:count]) < 2**width:
                words.append(
                    selector << 60
                    | sum(
                        code << width * slot for slot, code in enumerate(codes[:count])
                    )
                )
                codes = codes[count:]
                break
    return words


@settings(deadline=None)
@given(ID_RUNS)
def test_simple8b_blocks_are_packed_greedily_and_decode_independently(runs):
    rng = random.Random(0)
    values = [
        rng.choice([2**bits - 1, rng.getrandbits(bits)])
        for bits, count in runs
        for _ in range(count)
    ]
    packed = simple8b.encode(np.array(values, dtype=np.uint32))
    assert simple8b.decode(packed.words, packed.escapes).tolist() == values
    for block, start in enumerate(range(0, len(values), simple8b.IDS_PER_BLOCK)):
        words = packed.words[slice(*packed.word_offsets[block : block + 2])]
        escapes = packed.escapes[slice(*packed.escape_offsets[block : block + 2])]
        assert words.tolist() == reference_simple8b_encode(
            values[start : start + simple8b.IDS_PER_BLOCK]
        )
        assert (
            simple8b.decode(words, escapes).tolist()
            == values[start : start + simple8b.IDS_PER_BLOCK]
        )


def test_simple8b_round_trips_long_stream():
    ids = np.random.default_rng(0).zipf(1.2, 1_200_000).astype(np.uint32)
    packed = simple8b.encode(ids)
    assert len(packed.escapes) and np.array_equal(
        simple8b.decode(packed.words, packed.escapes), ids
    )


def test_token_files_contain_all_documents_in_order(
    spark, tmp_path, tokenizer_path, library_ids, at_any_size
):
    rng = random.Random(1)
    output_dir = tmp_path / "with space"
    rows = [*make_edge_case_rows(), *((100 - i, prose(rng, 3)) for i in range(60))]
    write_token_files(
        documents(spark, rows),
        str(output_dir),
        tokenizer_path,
        end_id=2**31,
        ids_per_file=500,
    )
    # Simulate a partial file left behind by a failed task.
    (output_dir / "ids-00000000-000000-unfinished.s8b").write_bytes(
        b"S8BIDS01 cut short"
    )

    stored_rows = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    expected = Counter(
        (doc_id, pack_ids([*library_ids(text), 2**31])) for doc_id, text in rows
    )
    assert Counter((row.doc_id, row.ids) for row in stored_rows) == expected
    assert [row.doc_id for row in stored_rows] == sorted(
        (row[0] for row in rows), key=lambda id_: (id_ is None, id_)
    )
    assert [row.start for row in stored_rows] == np.cumsum(
        [0] + [len(row.ids) // 4 for row in stored_rows]
    )[:-1].tolist()

    stream = np.frombuffer(b"".join(row.ids for row in stored_rows), "<u4")
    largest_entry = (
        spark.read.parquet(str(output_dir / "manifest"))
        .orderBy(F.desc("n_tokens"))
        .first()
    )
    with TokenFile((output_dir / largest_entry.file).as_uri()) as file:
        assert np.array_equal(
            file.ids(1_000, 3_333),
            stream[largest_entry.start + 1_000 : largest_entry.start + 3_333],
        )
    with pytest.raises(ValueError, match="not a whole"):
        TokenFile((output_dir / "ids-00000000-000000-unfinished.s8b").as_uri())


def test_empty_table_writes_empty_output_and_rejects_overwrite(
    spark, tmp_path, tokenizer_path
):
    write_token_files(documents(spark), str(tmp_path), tokenizer_path, end_id=2)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark), str(tmp_path), tokenizer_path, end_id=2)


def test_chunked_token_counts_match_full_text_counts(spark, any_tokenizer):
    path, tokenizer, _ = any_tokenizer
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(40, 600))) for _ in range(300)
    ]
    # Runs longer than the overlap leave no token boundary at which to stitch adjacent chunks.
    runs = [
        "a" * 700,
        " " * 700,
        "!" * 701,
        "e" + "\u0301\u0323" * 350,
        "<|endoftext|>" * 60,
        "'s" * 351,
    ]
    texts += [f"{prose(rng, 9)}{run}{prose(rng, 30)}" for run in runs]
    counts = count_tokens(
        documents(spark, enumerate(texts)), path, chunk_chars=101, overlap=40
    ).collect()

    assert {row.doc_id: row.n_tokens for row in counts} == {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False))
        for doc_id, text in enumerate(texts)
    }
    assert sum(row.overlap == 40 and row.n_chunks > 3 for row in counts) > 100
    assert any(row.overlap > 40 and row.n_chunks > 1 for row in counts)


def test_counts_tokens_in_edge_case_rows(spark, tokenizer_path, library_ids):
    rows = make_edge_case_rows() * 2
    expected = Counter(
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in rows
    )
    assert (
        bag(
            count_tokens(documents(spark, rows), tokenizer_path),
            "doc_id",
            "n_bytes",
            "n_tokens",
        )
        == expected
    )
    assert count_tokens(documents(spark), tokenizer_path).count() == 0


def test_invalid_utf8_is_decoded_as_replacement_characters(
    spark, tokenizer_path, library_ids
):
    # The bytes are deliberately corrupted for the test.
    docs_df = spark.range(1).selectExpr("id AS doc_id", "string(X'61FF62') AS text")
    assert count_tokens(docs_df, tokenizer_path).first().n_tokens == len(
        library_ids("a\ufffdb")
    )
