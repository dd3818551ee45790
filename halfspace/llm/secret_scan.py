"""Detect credentials using known patterns and a characters-per-token heuristic.

A vocabulary trained on text encodes words and identifiers as a few long tokens, but encodes random
strings almost character by character. A low characters-per-token ratio therefore identifies keys
from any provider. Digests and generated identifiers are equally random, so they are excluded first.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfspace.llm.frames import select_id_and_text

# Each entry is (kind, regex whose first group captures the secret, minimum secret length).
_SECRET_PATTERNS = (
    (
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 16),
    ("hex", r"([0-9a-f]{32,})", 32),
)

# Strings that look random but are not credentials: hexadecimal digests, UUIDs, numbers and dates;
# ULIDs; integrity hashes of web resources and packages; content addresses; and names or paths
# made of single-case or capitalized words, numbers and hexadecimal parts.
_ALLOWLIST_PATTERN = re.compile(
    r"""(?:0x)?[0-9a-fA-F_/+-]+
      | [0-7][0-9A-HJKMNP-TV-Z]{25}
      | (?:md5|sha1|sha256|sha384|sha512)[-=].+
      | Qm[1-9A-HJ-NP-Za-km-z]{44} | baf[a-z2-7]{56}
      | [_/+-]*+(?:(?:[A-Z]?[a-z]++\d*+|[A-Z]++\d*+|[0-9a-f]++)(?:[_/+-]++|=*+\Z))++""",
    re.VERBOSE,
)
_DIGEST_PREFIX_PATTERN = re.compile(
    r"(?i)(?:md5|sha-?\d+|h1|checksum|digest|etag)\W{1,4}\Z"
)

# Pre-tokenization regex used by the public byte-level BPE vocabularies.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging is quadratic in the input length, so long strings are tokenized in segments.
_SEGMENT_LENGTH = 256
_SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class SecretScanner:
    """Detects known secret patterns and reports other random-looking strings as kind ``random``.

    A string looks random if it has at least ``min_length`` characters from the Base64 alphabets and
    averages at most ``max_chars_per_token`` under the tiktoken ranks at ``ranks_path``. With the
    public 50,000-token vocabulary, random keys average about 1.4 and identifiers 2.5 or more.
    """

    def __init__(
        self, ranks_path: str, *, min_length: int = 20, max_chars_per_token: float = 2.0
    ):
        self._ranks = Path(ranks_path).read_bytes()
        self._max_chars_per_token = max_chars_per_token
        self._shapes = [
            (kind, re.compile(pattern, re.ASCII), n)
            for kind, pattern, n in _SECRET_PATTERNS
        ]
        self._runs = re.compile(rf"[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}")

    def scan(self, text: str, *, with_names: bool = False) -> list[Span]:
        """Return secret spans as code point offsets, sorted by start and then by pattern order.

        Matches of the same kind are leftmost and non-overlapping; different kinds may overlap. An
        assignment's span covers its value, or starts at the key name if ``with_names`` is set.
        """
        spans = [
            Span(kind, *match.span(0 if with_names else 1))
            for kind, pattern, min_length in self._shapes
            for match in pattern.finditer(text)
            if len(match[1]) >= min_length
        ]
        covered = bytearray(len(text))
        for _, start, end in spans:
            covered[start:end] = b"\1" * (end - start)
        for candidate in self._runs.finditer(text):
            if covered.find(0, *candidate.span()) >= 0 and self._is_random(candidate):
                spans.append(Span("random", *candidate.span()))
        return sorted(spans, key=lambda span: span.start)

    def scan_batch(
        self, texts: pa.Array, *, with_names: bool = False
    ) -> Iterator[list[Span]]:
        """Yield the secret spans of each text.

        Most texts contain no candidates, so they are prefiltered with Arrow's faster regex engine.
        """
        patterns = (
            *(pattern for _, pattern, _ in _SECRET_PATTERNS),
            self._runs.pattern,
        )
        candidate_mask = pc.match_substring_regex(
            texts, "|".join(f"(?:{pattern})" for pattern in patterns)
        )
        for row, has_candidate in enumerate(candidate_mask.to_pylist()):
            yield (
                self.scan(texts[row].as_py(), with_names=with_names)
                if has_candidate
                else []
            )

    def chars_per_token(self, string: str) -> float:
        segments = (
            string[i : i + _SEGMENT_LENGTH]
            for i in range(0, len(string), _SEGMENT_LENGTH)
        )
        return len(string) / sum(
            len(self._encoding.encode_ordinary(segment)) for segment in segments
        )

    def _is_random(self, match: re.Match) -> bool:
        digest_prefix = _DIGEST_PREFIX_PATTERN.search(
            match.string, max(match.start() - 16, 0), match.start()
        )
        if digest_prefix or _ALLOWLIST_PATTERN.fullmatch(match[0]):
            return False
        return self.chars_per_token(match[0]) <= self._max_chars_per_token

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        lines = map(bytes.split, self._ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            "secret-scan",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )


def find_secrets(
    docs: DataFrame,
    scanner: SecretScanner,
    *,
    with_names: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Scan each row's full text and return ``doc_id`` and the secret ``spans`` (kind, start, end).

    A null or empty text has no spans. Rows are scanned independently without a shuffle, so ids may
    be null or duplicated. Empty input returns an empty result. If ``with_names`` is set, an
    assignment's span starts at its key name instead of its value.
    """

    @F.arrow_udf(_SPANS_TYPE)
    def find_spans(texts: pa.Array) -> pa.Array:
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
        )
        return pa.array(
            list(scanner.scan_batch(texts, with_names=with_names)), pa.list_(span_type)
        )

    return select_id_and_text(docs, id_column, text_column).select(
        "doc_id", find_spans("text").alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner,
    *,
    mask: str = "[SECRET]",
    text_column: str = "text",
) -> DataFrame:
    """Replace each secret with ``mask``, merging overlapping spans.

    All rows and columns are preserved. Null texts and texts without secrets are unchanged.
    """

    @F.arrow_udf("STRING")
    def redact_or_null(texts: pa.Array) -> pa.Array:
        scanned = zip(texts, scanner.scan_batch(texts))
        redacted = [
            _mask_spans(text.as_py(), spans, mask) if spans else None
            for text, spans in scanned
        ]
        return pa.array(redacted, pa.string())

    text = F.col(text_column).cast("string")
    return docs.withColumn(text_column, F.coalesce(redact_or_null(text), text))


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
