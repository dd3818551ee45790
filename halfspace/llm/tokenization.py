"""Batch tokenization using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from halfspace.llm.arrays import (
    lengths_to_offsets,
    pack_bytes,
    pack_lists,
    iter_text_chunks,
    unpack_bytes,
)

_CHUNK_BYTES = 4 << 20
_MOST_REMEMBERED = 250_000
_WORDS_PER_CALL = 4096

# "Plain" words contain no special tokens, no consecutive whitespace, and only characters whose
# Unicode categories are stable across versions. For these words the byte-level regex reduces to
# _PLAIN_PATTERN, with NUL as the word separator.
_NOT_PLAIN = r"[^\t\n\r -;=-~\x{a1}-\x{24f}\x{400}-\x{4ff}]|\s\s"
_PLAIN_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}\x00]+|[\s\x00]"
)


def _build_byte_mask(pattern: bytes) -> np.ndarray:
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


_ALPHANUMERIC = _build_byte_mask(rb"[A-Za-z0-9]")
# Leading bytes of UTF-8 characters that are neither whitespace nor the "<" of a special token.
_OPENS_WORD = _build_byte_mask(rb"[!-;=-~\xc3-\xe0\xe4-\xf4]")


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """A tokenizer definition. It is serialized with tasks, so only the driver needs the file."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self.n_ids = max(self._tokenizer().get_vocab().values()) + 1
        definition = json.loads(self._definition)
        self._ranks = (
            _extract_merge_ranks(definition["model"])
            if _splits_at_words(definition)
            else None
        )

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize the ``text`` column, yielding ``(chunk, token_ids, row_offsets)`` per chunk.

        No special tokens are added, nothing is truncated, and null texts are treated as empty. If
        tokens never span words, each distinct word is encoded once, which is several times faster.
        """
        get_tokenizer = cache(self._tokenizer)
        word_cache = self._ranks and _WordCache(get_tokenizer, self._ranks)
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            if word_cache:
                yield chunk, *word_cache.encode(chunk["text"])
            else:
                texts = chunk["text"].fill_null("").to_pylist()
                ids = (
                    get_tokenizer().encode(text, add_special_tokens=False).ids
                    for text in texts
                )
                id_lists = pa.array(ids, pa.list_(pa.uint32()), size=len(texts))
                yield chunk, id_lists.values.to_numpy(), id_lists.offsets.to_numpy().astype(
                    np.int64
                )

    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _splits_at_words(definition: dict) -> bool:
    """Check for standard byte-level BPE, which splits wherever ``_find_word_boundaries`` does."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and all(
            re.fullmatch(r"<[^\s.,]*", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition["added_tokens"]
        )
    )


def _extract_merge_ranks(model: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids; return None if a byte has no id or ids are not in merge order."""
    # Byte-level vocabularies map visible bytes to themselves and the rest to U+0100 onwards.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_tokens = [
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    vocab = model["vocab"]
    if not set(byte_tokens) <= vocab.keys() or any(
        vocab[a] >= vocab[b] for a, b in pairwise(merged_tokens)
    ):
        return None
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    return {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in byte_tokens + merged_tokens
    }


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: between texts and before a word's leading space or end punctuation."""
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = _OPENS_WORD[data[spaces + 1]]
    # A trailing space in one text must not attach to the first word of the next.
    is_boundary[text_offsets - 1] = False
    terminators = np.flatnonzero(
        (data == ord(".")) | (data == ord(",")) | (data == ord("\n"))
    )
    is_boundary[terminators] = _ALPHANUMERIC[data[terminators - 1]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class _WordCache:
    """Per-task cache of token ids by word. Retains the earliest words, usually the most common."""

    def __init__(self, get_tokenizer: Callable[[], Tokenizer], ranks: dict[bytes, int]):
        self._tokenizer = get_tokenizer
        self._separator = ranks[b"\0"]
        self._merger = tiktoken.Encoding(
            "plain-words",
            pat_str=_PLAIN_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = unpack_bytes(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        cached_words = self._words[:_MOST_REMEMBERED]
        dict_encoded = pa.concat_arrays(
            [cached_words, pack_bytes(data, word_offsets)]
        ).dictionary_encode()
        self._words = dict_encoded.dictionary
        new_ids = self._learn(self._words[len(cached_words) :].view(pa.string()))
        self._ids = pa.concat_arrays([self._ids[: len(cached_words)], new_ids])
        id_lists = self._ids.take(dict_encoded.indices[len(cached_words) :])
        row_offsets = id_lists.offsets.to_numpy()[
            word_offsets.searchsorted(text_offsets)
        ]
        return id_lists.values.to_numpy(), row_offsets.astype(np.int64)

    def _learn(self, words: pa.Array) -> pa.Array:
        needs_fallback = pc.match_substring_regex(words, _NOT_PLAIN).to_numpy(
            zero_copy_only=False
        )
        id_lists = [
            self._plain_ids(words.filter(~needs_fallback)),
            *self._general_ids(words.filter(needs_fallback)),
        ]
        indices = (
            np.where(
                needs_fallback,
                len(id_lists[0]) + needs_fallback.cumsum(),
                (~needs_fallback).cumsum(),
            )
            - 1
        )
        return pa.concat_arrays(id_lists).take(indices)

    def _plain_ids(self, words: pa.Array) -> pa.Array:
        """Apply the same BPE merges with tiktoken, which is much faster as it tracks no offsets."""
        data, offsets = unpack_bytes(words)
        joined = np.insert(data, offsets[1:], 0).tobytes().decode()
        ids = np.array(self._merger.encode_ordinary(joined), np.uint32)
        counts = np.diff(np.flatnonzero(ids == self._separator), prepend=-1) - 1
        return pack_lists(ids[ids != self._separator], lengths_to_offsets(counts))

    def _general_ids(self, words: pa.Array) -> Iterator[pa.Array]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            encoded = self._tokenizer().encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            counts = np.bincount(
                np.array(encoded.word_ids, np.int64), minlength=len(batch)
            )
            yield pack_lists(
                np.array(encoded.ids, np.uint32), lengths_to_offsets(counts)
            )
