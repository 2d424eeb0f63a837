"""BPE tokenizers that encode one pre-token at a time, so the result for each distinct pre-token can be cached.

A pre-token is a word with its leading whitespace. A newline before a word, and a period or comma after a word, are
separate pre-tokens. Neither SentencePiece BPE nor byte-level BPE merges across these boundaries, so a text's token IDs
are the concatenated IDs of its pre-tokens. Tokenizers that violate this assumption are rejected at load time.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from millrace.llm.batches import build_binary_array, distinct, flatten_binary_array

# Non-ASCII characters that a tokenizer may treat as whitespace. The last is SentencePiece's whitespace marker.
_MULTIBYTE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
    0x2581,
]
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(space).encode()[-2:]) for space in _MULTIBYTE_SPACES
]

# Serialized protobuf for normalizer_spec.add_dummy_prefix = false. Appending it to a model overrides that setting.
_DISABLE_DUMMY_PREFIX = b"\x1a\x02\x18\x00"

# A token containing this pattern would span two pre-tokens.
_PRETOKEN_BOUNDARY = re.compile("[^\\s▁][ ▁\n]|\n[A-Za-z]|[A-Za-z][.,]")

_PRETOKENS_PER_CALL = 4096

# A word of Latin, Greek or Cyrillic letters, which a byte-level tokenizer never splits before applying BPE merges.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ſΑ-ΡΣ-ώЀ-џ]+")

# Byte-level BPE maps printable bytes to themselves and the rest to consecutive code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_LEVEL_ALPHABET = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


class SentencePieceEncoder:
    """Encoder for a SentencePiece model that applies no normalization other than an optional leading space."""

    def __init__(self, model: bytes):
        self.prefix = (
            b" "
            if SentencePieceProcessor(model_proto=model).normalize("a") != "a"
            else b""
        )
        self.processor = SentencePieceProcessor(
            model_proto=model + _DISABLE_DUMMY_PREFIX
        )
        sample_text = " A  ﬁ\t\n"
        preserves_text = self.processor.normalize(sample_text) == sample_text.replace(
            " ", "▁"
        )
        pieces = self.processor.id_to_piece(list(range(len(self.processor))))
        if (
            not preserves_text
            or "<0x0A>" not in pieces
            or any(map(_PRETOKEN_BOUNDARY.search, pieces))
        ):
            raise ValueError(
                "The model must fall back on bytes, and neither normalize text nor merge across words"
            )

    def encode(self, pretokens: list[bytes]) -> Iterator[list[int]]:
        """Yield the token IDs of each pre-token."""
        for batch in batched(pretokens, _PRETOKENS_PER_CALL):
            yield from self.processor.encode(
                [pretoken.decode(errors="replace") for pretoken in batch], num_threads=1
            )


class ByteLevelBPEEncoder:
    """Encoder for a byte-level BPE ``tokenizers`` model. Special tokens in the text are encoded as their special IDs."""

    prefix = b""

    def __init__(self, model: bytes):
        config = json.loads(model)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_standard_byte_level = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        has_unsupported_tokens = any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].strip().isalpha()
            or _PRETOKEN_BOUNDARY.search(token["content"])
            for token in config["added_tokens"]
        )
        if (
            not is_standard_byte_level
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or has_unsupported_tokens
        ):
            raise ValueError(
                "The tokenizer must be byte-level, and neither normalize text nor merge across words"
            )
        self.tokenizer = Tokenizer.from_buffer(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, pretokens: list[bytes]) -> Iterator[list[int]]:
        """Yield the token IDs of each pre-token."""
        apply_bpe = self.tokenizer.model.tokenize
        for pretoken in pretokens:
            text = pretoken.decode(errors="replace")
            if _PLAIN_WORD.fullmatch(text):
                yield [
                    token.id
                    for token in apply_bpe(
                        codecs.charmap_decode(pretoken, "strict", _BYTE_LEVEL_ALPHABET)[
                            0
                        ]
                    )
                ]
            else:
                yield self.tokenizer.encode(text, add_special_tokens=False).ids


Encoder = SentencePieceEncoder | ByteLevelBPEEncoder


def read_model(path: str) -> bytes:
    """Read a tokenizer file. Relative paths are resolved against the TOKENIZER_DIR environment variable."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


def load_encoder(model: bytes) -> Encoder:
    """Build an encoder from the contents of a ``.json`` or ``.model`` file."""
    return (
        ByteLevelBPEEncoder(model)
        if model.lstrip().startswith(b"{")
        else SentencePieceEncoder(model)
    )


def split_pretokens(
    texts: pa.Array, prefix: bytes
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into dictionary-encoded pre-tokens, returning the distinct values, indices and per-text offsets."""
    if prefix:
        texts = pa.array(
            [text and prefix + text for text in texts.to_pylist()], pa.large_binary()
        )
    data, text_offsets = flatten_binary_array(texts)
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    multibyte_ends = np.flatnonzero(boundaries[1:] & (data >= 0x80)) + 1
    suffixes = (
        data[multibyte_ends - 2].astype(np.uint16) << 8 | data[multibyte_ends - 1]
    )
    boundaries[multibyte_ends[np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)]] = False
    is_letter = (data | 0x20) - ord("a") < 26
    boundaries[1:-1] |= boundaries[:-2] & (data[:-1] == 0x0A) & is_letter[1:]
    boundaries[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    boundaries[text_offsets] = True
    boundaries = np.flatnonzero(boundaries)
    return *distinct(build_binary_array(data, boundaries)), np.searchsorted(
        boundaries, text_offsets
    )
