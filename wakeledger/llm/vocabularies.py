"""Tokenizer wrappers that speed up corpus encoding by encoding each distinct word once per task.

A vocabulary is loaded on the driver and serialized with the tasks. Its ``encoder`` takes
concatenated texts, as returned by ``to_byte_buffer``, and produces the same ids as the underlying
library would for each full text. Texts are split only at boundaries that no token can span.
"""

import json
import re
from collections.abc import Callable
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format
from tokenizers import Tokenizer

from wakeledger.llm.tables import resolve_tokenizer_path
from wakeledger.llm.unigram import read_pieces
from wakeledger.llm.words import MemoizedFunction, to_list_array, to_byte_buffer

Encoder = Callable[[np.ndarray, np.ndarray], pa.ListArray]

# Characters allowed after a special token's opening bracket. Any other ASCII character ends a word.
_SPECIAL_TOKEN_CHAR_PATTERN = r"[\w>|/\]]"
_DELIMITER_BYTES = [
    byte for byte in range(128) if not re.match(_SPECIAL_TOKEN_CHAR_PATTERN, chr(byte))
]

# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(33), 0xC2, 0xE1, 0xE2, 0xE3]


class Vocabulary(Protocol):
    def encoder(self) -> Encoder:
        """Return an encoder to reuse across the batches of one task."""

    def surfaces(self) -> pa.Array:
        """Return the surface form of each token id as bytes."""


def _splits_at_words(definition: dict) -> bool:
    """Check for plain byte-level BPE, which is safe to split with ``_find_word_boundaries``."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(
            re.fullmatch(rf"[<\[]{_SPECIAL_TOKEN_CHAR_PATTERN}+", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition.get("added_tokens", [])
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that precede a word and the delimiters after an ASCII letter."""
    is_delimiter = np.zeros(256, bool)
    is_word = np.ones(256, bool)
    is_delimiter[_DELIMITER_BYTES], is_word[_WHITESPACE_LEAD_BYTES] = True, False
    follows_letter = (np.roll(data, 1) | 32) - np.uint8(ord("a")) < 26
    return (data == 32) & is_word[np.roll(data, -1)] | follows_letter & is_delimiter[
        data
    ]


def _byte_alphabet() -> np.ndarray:
    """Map each byte to its byte-level BPE code point: itself if printable, else the next unused."""
    printable = np.array(
        [chr(byte).isprintable() and byte != 32 for byte in range(256)]
    )
    return np.where(printable, np.arange(256), 255 + np.cumsum(~printable)).astype(
        "<u4"
    )


def _encode_chunks(chunks: pa.Array, tokenizer: Tokenizer, by_word: bool) -> pa.Array:
    """Return each chunk's token ids. With ``by_word``, alphabetic words skip pre-tokenization."""
    data, offsets = to_byte_buffer(chunks)
    byte_level_text = _byte_alphabet()[data].tobytes().decode("utf-32-le")
    tokenize_word = tokenizer.model.tokenize
    ids = []
    id_offsets = [0]
    texts = chunks.cast(pa.large_string()).to_numpy(zero_copy_only=False)
    for text, (start, end) in zip(texts, pairwise(offsets.tolist())):
        if by_word and text.removeprefix(" ").isalpha():
            ids += [token.id for token in tokenize_word(byte_level_text[start:end])]
        else:
            ids += tokenizer.encode(text, add_special_tokens=False).ids
        id_offsets.append(len(ids))
    return to_list_array(np.array(ids, np.uint32), id_offsets)


class JsonVocabulary:
    """A ``tokenizers`` JSON vocabulary. With ``plain``, special tokens encode as ordinary text."""

    def __init__(self, path: str, plain: bool = False):
        self._definition = Path(resolve_tokenizer_path(path)).read_text(
            encoding="utf-8"
        )
        self._by_word = _splits_at_words(json.loads(self._definition))
        self._plain = plain

    def encoder(self) -> Encoder:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        tokenizer.encode_special_tokens = self._plain
        memo = MemoizedFunction(
            partial(_encode_chunks, tokenizer=tokenizer, by_word=self._by_word)
        )

        def encode(data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
            split_mask = (
                _find_word_boundaries(data)
                if self._by_word
                else np.zeros(len(data), bool)
            )
            return memo.token_ids(data, offsets, split_mask)

        return encode

    def surfaces(self) -> pa.Array:
        """Decode each token from the byte-level BPE alphabet, keeping other characters as UTF-8."""
        char_to_byte = {
            chr(code): bytes([byte]) for byte, code in enumerate(_byte_alphabet())
        }
        tokenizer = Tokenizer.from_str(self._definition)
        tokens = map(
            tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1)
        )
        decoded = (
            b"".join(char_to_byte.get(c) or c.encode() for c in token or "")
            for token in tokens
        )
        return pa.array(decoded, pa.large_binary())


class PieceVocabulary:
    """A SentencePiece vocabulary. Texts must already start with the model's dummy prefix space."""

    def __init__(self, path: str):
        model = model_format.ModelProto.FromString(
            Path(resolve_tokenizer_path(path)).read_bytes()
        )
        pieces, _ = read_pieces(path)
        self._surfaces = pa.array(
            [piece.surface() for piece in pieces], pa.large_binary()
        )

        # Splitting between two bytes is safe if no piece contains that pair, unless the model
        # normalizes the text.
        normalizer = model.normalizer_spec
        normalizes_text = bool(
            normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
        )
        self._apart = np.full((256, 256), not normalizes_text)
        self._apart[:, 0x80:0xC0] = False
        for piece in pieces:
            for byte_pair in pairwise(piece.surface()):
                self._apart[byte_pair] = False
        self._adds_space = normalizer.add_dummy_prefix = (
            normalizer.add_dummy_prefix and normalizes_text
        )
        self._model = model.SerializeToString()

    def encoder(self) -> Encoder:
        processor = SentencePieceProcessor(model_proto=self._model)

        def encode_chunks(chunks: pa.Array) -> pa.Array:
            texts = [
                text[self._adds_space :]
                for text in chunks.cast(pa.string()).to_pylist()
            ]
            return pa.array(
                texts and processor.encode(texts, num_threads=1), pa.list_(pa.uint32())
            )

        memo = MemoizedFunction(encode_chunks)
        return lambda data, offsets: memo.token_ids(
            data, offsets, self._apart[np.roll(data, 1), data]
        )

    def surfaces(self) -> pa.Array:
        return self._surfaces
