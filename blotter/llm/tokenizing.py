"""Encode text as token ids, exactly matching the `tokenizers` library with `add_special_tokens=False`."""

from __future__ import annotations

import json
import os
import re
import string
import struct
from functools import cached_property
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from blotter.llm.batches import release_memory, ship_package
from blotter.workspace import ConfigurationError

# Token ids are serialised as little-endian unsigned 32-bit integers.
BYTES_PER_ID = 4
# Maximum entry count and word length for each Python worker's cache. A full cache uses about 70 MB.
REMEMBERED_WORDS = 500_000
LONGEST_REMEMBERED_WORD = 32

# Preprocessing config of a lowercasing word BPE. Tokens never span whitespace or a letter-to-punctuation boundary.
WORD_BPE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_BPE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Latin, Greek and Cyrillic letters never compose with each other, and all but U+0130 and U+03A3 have one lowercase letter.
_END_OF_CYRILLIC = 0x530


def get_tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer JSON file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ConfigurationError(
            "Give the folder of the tokenizer files, or set TOKENIZER_DIR"
        )
    return os.path.join(tokenizer_dir, file_name)


def broadcast_encoder(spark: SparkSession, tokenizer_path: str) -> Broadcast[Encoder]:
    """Broadcast an `Encoder` that each Python worker reuses across tasks. Only the driver needs the file."""
    ship_package(spark)
    return spark.sparkContext.broadcast(
        Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )


class Encoder:
    """Encodes text using a JSON tokenizer `definition`, with truncation and padding disabled."""

    def __init__(self, definition: str):
        self.definition = definition
        self.word_by_word = _is_word_bpe(json.loads(definition))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, built lazily in the process that uses it."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Parsing the definition uses about three times the memory that the tokenizer retains.
        release_memory()
        return tokenizer

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text as packed token ids, caching common words if words are tokenised independently."""
        if self.word_by_word:
            return b"".join(map(self._words.__getitem__, text.split()))
        return _encode_full_text(self.tokenizer, text)

    @cached_property
    def _words(self) -> _WordIdCache:
        return _WordIdCache(self.tokenizer)


def pack_ids(token_ids: list[int]) -> bytes:
    """Pack `token_ids` as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


class _WordIdCache(dict[bytes, bytes]):
    """Bounded cache of packed token ids by word. It never evicts, since common words tend to appear early."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__({b"": b""})
        self.tokenizer = tokenizer
        self.merge = tokenizer.model.tokenize
        # Disable the model's own cache: it would duplicate this one, and it outlives the tokenizer in the worker.
        if resize_cache := getattr(tokenizer.model, "_resize_cache", None):
            resize_cache(0)
        letters = [
            letter
            for letter in map(chr, range(_END_OF_CYRILLIC))
            if letter.isalpha()
            and letter not in "İΣ"
            and tokenizer.normalizer.normalize_str(letter) == letter.lower()
        ]
        self.spelling = {
            ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in letters
        }
        self.letters_and_signs = re.compile(
            f"([{''.join(letters)}]+)([{re.escape(string.punctuation)}]*)"
        ).fullmatch

    def __missing__(self, word: bytes) -> bytes:
        match = self.letters_and_signs(word.decode())
        cache_limit = REMEMBERED_WORDS
        if not match:
            packed_ids = _encode_full_text(self.tokenizer, word)
        elif (stem := match[1].lower()) == match[0]:
            packed_ids = pack_ids(
                [token.id for token in self.merge(stem.translate(self.spelling))]
            )
        else:
            # Rebuilding a word from its stem and punctuation is cheap, so reserve most of the cache for stems.
            packed_ids = self[stem.encode()] + self[match[2].encode()]
            cache_limit = REMEMBERED_WORDS // 5
        if len(self) < cache_limit and len(word) <= LONGEST_REMEMBERED_WORD:
            self[word] = packed_ids
        return packed_ids


def _encode_full_text(tokenizer: Tokenizer, text: bytes) -> bytes:
    return pack_ids(tokenizer.encode(text.decode(), add_special_tokens=False).ids)


def _is_word_bpe(definition: dict) -> bool:
    return (
        (definition["normalizer"] or {}).get("normalizers") == WORD_BPE_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == WORD_BPE_PRE_TOKENIZERS
        and not definition["model"].get("dropout")
        and all(
            re.fullmatch(r"<\|[a-z]+\|>", token["content"])
            for token in definition["added_tokens"]
        )
    )
