"""All documents in this module, including their insults and credentials, are synthetic test data."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from halfspace.llm import recipe
from tests.llm import corpus
from tests.llm.corpus import make_df, sort_rows
from tests.llm.test_packing import count_gapless_sequences, expected_pieces

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
WORDS_BY_LANGUAGE = {
    "en": "the house and green tree with water over stone".split(),
    "de": "der und die mit nicht ein ist auf von".split(),
    "fr": "le et les pour est qui sur pas du".split(),
    "es": "el los por con del al su para y".split(),
}


def run(spark, data_dir, rows):
    docs_df = make_df(spark, rows, DOCUMENTS_SCHEMA)
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, [], "doc_id BIGINT, toxic INT").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    stage_dfs = [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(16)
    languages = rng.choices(list(WORDS_BY_LANGUAGE), [60, 15, 15, 10], k=1500)
    rows = [
        (n, " ".join(rng.choices(WORDS_BY_LANGUAGE[lang], k=90)), lang)
        for n, lang in enumerate(languages)
    ]
    rows += [(2000, "You stupid idiot.", "en"), (2001, rows[0][1] + " too", None)]
    rows += [
        (2002, "my password = hunter2hunter2", "en"),
        (None, "no id", None),
        rows[1],
    ]
    rows += [
        (3000 + n, text, None) for n, text in enumerate(corpus.EDGE_CASE_TEXTS[:-1])
    ]
    rows = [(*row, None, len(row[1] or "")) for row in rows]
    non_toxic, deduped, redacted, resampled, packed = run(spark, tmp_path, rows)

    id_counts = [
        Counter(row[0] for row in stage)
        for stage in (rows, non_toxic, deduped, redacted)
    ]
    assert id_counts[0] - id_counts[1] == {2000: 1}
    assert (
        id_counts[1] - id_counts[2] == {2001: 1, 1: 1} and id_counts[2] == id_counts[3]
    )
    changed = {(row.text, row.n_chars) for row in set(redacted) - set(deduped)}
    assert changed == {("my password = [SECRET]", 22), (None, None)}
    assert set(resampled) < set(redacted)

    expected = expected_pieces([row[:2] for row in resampled], 1024)
    assert sort_rows(piece[:5] for piece in packed) == sort_rows(expected)
    count_gapless_sequences(packed, 1024)
    token_counts = Counter()
    for piece in packed:
        if piece.doc_id in range(len(languages)):
            token_counts[languages[piece.doc_id]] += piece.length
    shares = {
        language: n / token_counts.total() for language, n in token_counts.items()
    }
    assert shares == pytest.approx(recipe.LANGUAGE_WEIGHTS, abs=0.04)


def test_empty_tables(spark, tmp_path):
    assert run(spark, tmp_path, []) == [[]] * 5
