"""All credentials in this module are synthetic test data."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import string
import uuid

import pyarrow as pa
import pytest

from halfspace.llm import queries, recipe
from halfspace.llm.secret_scan import find_secrets, redact_secrets
from tests.llm import corpus
from tests.llm.corpus import make_documents_df, sort_rows

FAKE_API_KEY = "q7Zx2LmV9bKt4RwY8nJc3HsD"
SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
ASSIGNMENT_PATTERN = (
    rf"""({SECRET_NAME_PATTERN})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


@pytest.fixture(scope="module")
def scanner():
    return recipe.build_secret_scanner()


def find_known_secret_spans(text, group=2):
    matches = (
        (
            "assign",
            [m.span(group) for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)],
            8,
        ),
        ("access", [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text)], 16),
        ("hex", [m.span() for m in re.finditer("[0-9a-f]+", text)], 32),
    )
    spans = [
        (kind, a, b)
        for kind, candidates, min_len in matches
        for a, b in candidates
        if b - a >= min_len
    ]
    return sorted(spans, key=lambda span: span[1])


def test_known_patterns_match_regex_reference(scanner):
    rng = random.Random(8)
    parts = [*"=:\"'  😀\n", "token", "API_KEY", "to\u212aen", "Passwd=", "AKIA"]
    parts += ["1234567", "abcdef01" * 2]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(5000)]
    for text, spans in zip(texts, scanner.scan_batch(pa.array(texts)), strict=True):
        assert [
            span for span in spans if span.kind != "random"
        ] == find_known_secret_spans(text)


def test_detects_random_keys(scanner):
    rng = random.Random(9)
    alphabet = string.ascii_letters + string.digits
    keys = [
        prefix + "".join(rng.choices(alphabet, k=length))
        for prefix, length in [("", 20), ("", 32), ("pat_", 36), ("key-live-", 24)]
        * 200
    ]
    keys += [base64.b64encode(rng.randbytes(32)).decode() for _ in range(200)]
    detected = [
        ("random", 4, 4 + len(key)) in scanner.scan(f"use {key}.") for key in keys
    ]
    assert sum(detected) >= 0.99 * len(keys)


def test_digests_and_identifiers_are_not_flagged(scanner):
    digest = hashlib.sha256(b"content")
    non_secrets = [
        str(uuid.UUID(bytes=digest.digest()[:16])),
        digest.hexdigest().upper(),
        "sha256-" + base64.b64encode(digest.digest()).decode(),
        "SHA256: " + base64.b64encode(digest.digest()).decode(),
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "AbstractSingletonProxyFactoryBean",
        "usr/lib/x86_64-linux-gnu/libz",
        "IMG_20240131_235959_001",
        "Donaudampfschifffahrtsgesellschaft",
        "31415926535897932384626",
        "-" * 50,
    ]
    assert [text for text in non_secrets if scanner.scan(text)] == []


def test_edge_case_rows_are_scanned_and_redacted(spark, scanner):
    assert scanner.chars_per_token(FAKE_API_KEY) < 1.6
    secret = f"😀 token = '{'ab12' * 10}' and {FAKE_API_KEY}!"
    long_text = "word " * 100_000 + FAKE_API_KEY
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (None, secret),
        (9, secret),
        (9, secret),
        (10, long_text),
    ]
    docs_df = make_documents_df(spark, rows)
    expected_spans = {secret: [("assign", 11, 51), ("hex", 11, 51), ("random", 57, 81)]}
    expected_spans[long_text] = [("random", 500_000, 500_024)]
    actual = [
        (n, list(map(tuple, spans)))
        for n, spans in find_secrets(docs_df, scanner).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, expected_spans.get(text, [])) for doc_id, text in rows
    )

    redacted_df = redact_secrets(docs_df, scanner, mask="#")
    expected_texts = {
        secret: "😀 token = '#' and #!",
        long_text: "word " * 100_000 + "#",
    }
    assert redacted_df.columns == docs_df.columns
    assert sort_rows(row[:2] for row in redacted_df.collect()) == sort_rows(
        (doc_id, expected_texts.get(text, text)) for doc_id, text in rows
    )


def test_empty_table(spark, scanner):
    assert find_secrets(make_documents_df(spark, []), scanner).collect() == []


def test_query_assignment_spans_start_at_key_name(spark, tmp_path):
    texts = [
        f"😀 Token = '{'ab12' * 8}'",
        'apikey":AKIA0123456789AB',
        "secret=1234567",
        None,
    ]
    make_documents_df(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    counts = [(1, 0, 1), (1, 1, 0), (0, 0, 0), (0, 0, 0)]
    serialized = [b"assign:2:43,hex:11:43", b"assign:0:24,access:8:24", b"", b""]
    actual = queries.secret_spans(spark, str(tmp_path)).collect()
    assert sort_rows(actual) == sort_rows(
        (n, *counts[n], hashlib.sha256(spans).hexdigest(), spans.decode())
        for n, spans in enumerate(serialized)
    )


def test_query_matches_regex_reference(spark):
    expected = []
    for doc_id, text in corpus.read_stored_rows(
        "sf0.01", "documents", "doc_id", "text"
    ):
        spans = find_known_secret_spans(text, group=0)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    actual = queries.secret_spans(spark, corpus.folder("sf0.01")).collect()
    assert sort_rows(actual) == sort_rows(expected)
