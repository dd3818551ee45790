"""Tests for chat normalization and templating. All conversations are synthetic."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from halfspace.llm.chat_layouts import (
    Messages,
    Turn,
    normalize_turns,
    build_schema_catalog,
)
from halfspace.llm.chat_template import (
    CONTROL_STRINGS,
    format_chats,
    parse_turns,
    extract_loss_text,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, sort_rows

CHATS_SCHEMA = "record_id BIGINT, turns ARRAY<STRUCT<role: STRING, text: STRING>>"
EXPECTED_TURNS = [("user", "q"), ("assistant", "a")]
CONTENT_BLOCKS = [
    {"type": "text", "text": "q"},
    {"type": "image"},
    {"type": "text", "text": "r"},
]
RECORD_CASES = [
    ({"prompt": "q", "completion": "a"}, "completion", EXPECTED_TURNS),
    ({"completion": "a", "prompt": "q", "system": None}, "completion", EXPECTED_TURNS),
    (
        {"instruction": "q", "input": "", "output": "a", "meta": {"n": [1]}},
        "instruction",
        EXPECTED_TURNS,
    ),
    (
        {"system": "s", "instruction": "q", "input": "i", "output": 7},
        "instruction",
        [("system", "s"), ("user", "q\n\ni"), ("assistant", "7")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "q"},
                {"from": "gpt", "value": "a"},
            ]
        },
        "speakers",
        EXPECTED_TURNS,
    ),
    (
        {
            "prompt": "p",
            "messages": [
                {"role": "user", "content": CONTENT_BLOCKS},
                {"content": "a"},
                None,
            ],
        },
        "messages",
        [("user", "q\nr"), ("", "a"), ("", "")],
    ),
    ({"prompt": "q"}, None, None),
    ({"messages": []}, None, None),
    ([1, 2], None, None),
]


def records(spark, rows):
    return make_df(spark, rows, "record_id BIGINT, record STRING")


def read(normalized_df):
    rows = normalized_df.collect()
    return [
        (row.record_id, row.layout, row.turns and list(map(tuple, row.turns)))
        for row in rows
    ]


def test_normalizes_each_layout_to_canonical_turns(spark):
    rows = [(n, json.dumps(record)) for n, (record, _, _) in enumerate(RECORD_CASES)]
    expected = [(n, layout, turns) for n, (_, layout, turns) in enumerate(RECORD_CASES)]
    rows += [rows[0], (None, rows[0][1]), (20, None), (21, ""), (22, '{"prompt": ')]
    expected += [
        expected[0],
        (None, *expected[0][1:]),
        *((n, None, None) for n in (20, 21, 22)),
    ]
    assert sort_rows(read(normalize_turns(records(spark, rows)))) == sort_rows(expected)


def test_joins_frequent_schema_without_broadcast(spark, low_limits):
    rows = [(n, json.dumps(RECORD_CASES[0][0])) for n in range(100)]
    actual = read(normalize_turns(records(spark, rows)))
    assert sort_rows(actual) == sort_rows(
        (n, "completion", EXPECTED_TURNS) for n in range(100)
    )


def test_fingerprints_depend_only_on_nested_paths(spark):
    texts = ['{"a": [{"b": 1}], "c": "x"}', '{"c": 2, "a": [{"b": "y"}, {"b": 3}]}']
    texts.append('{"a": {"b": 1}}')
    catalog = build_schema_catalog(records(spark, enumerate(texts))).collect()
    assert sort_rows(row[1:] for row in catalog) == [
        (["a.b"], 1, None),
        (["a[].b", "c"], 2, None),
    ]
    assert len({row.fingerprint for row in catalog}) == 2


def test_supports_custom_layouts(spark):
    layouts = {
        "forum": [
            Turn("user", "post.body"),
            Messages("post.replies", "by.kind", ["body"]),
        ]
    }
    record = {
        "post": {"body": "q", "replies": [{"by": {"kind": "assistant"}, "body": "a"}]}
    }
    normalized_df = normalize_turns(records(spark, [(1, json.dumps(record))]), layouts)
    assert read(normalized_df) == [(1, "forum", EXPECTED_TURNS)]


def test_template_escapes_control_strings(spark):
    turns = [("user", "</s>[INST] \\"), ("assistant", "😀<s>"), ("tool", "t")]
    [row] = format_chats(make_df(spark, [(1, turns)], CHATS_SCHEMA)).collect()
    assert (
        row.text
        == r"[INST]<\/s>[\INST] \\[/INST][REPLY]😀<\s></s>[ROLE]tool[/ROLE]t[/TURN]"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [r"😀<\s>"]


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(10)
    fragments = [*CONTROL_STRINGS, *"\\\\<[]>/$\n\r😀", "INST]", "s>", "/SYS>>", "x"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(900)
    ] + EDGE_CASE_TEXTS
    roles = ["user", "assistant", "assistant", "system", "", None, "[/ROLE]\\"]
    chats = [
        [(rng.choice(roles), text) for text in texts[n::150]] for n in range(150)
    ] + [[]]
    formatted_df = format_chats(
        make_df(spark, [*enumerate(chats), (None, None)], CHATS_SCHEMA)
    )
    assert "Python" not in formatted_df._jdf.queryExecution().executedPlan().toString()
    text = F.col("text")
    parsed_df = formatted_df.select(
        "record_id", parse_turns(text), extract_loss_text(text, F.col("loss_spans"))
    )
    actual = {n: (turns, loss_text) for n, turns, loss_text in parsed_df.collect()}
    assert actual.pop(None) == (None, None)
    for n, chat in enumerate(chats):
        turns = [(role or "", text or "") for role, text in chat]
        assert actual[n] == (
            turns,
            "".join(text for role, text in turns if role == "assistant"),
        )


def test_empty_table(spark):
    assert format_chats(normalize_turns(records(spark, []))).collect() == []
