"""Normalize JSON records with varying layouts into chat turns, using only Spark SQL functions.

A record's schema fingerprint is the hash of its nested field paths. Each distinct fingerprint is
matched once against declarative layouts, and each record is then parsed with the matching layout.
Paths look like ``messages[].content``, where ``[]`` denotes the elements of an array.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfspace.llm.frames import checkpoint
from halfspace.plans.joins import join_lookup

# Flatten one level of nesting by replacing objects and arrays with their children.
_EXPAND_CHILD_NODES = """flatten(transform(nodes, node -> coalesce(
    transform(map_entries(try_cast(node.value AS MAP<STRING, VARIANT>)), member ->
        named_struct('path', concat(node.path, '.', member.key), 'value', member.value)),
    transform(try_cast(node.value AS ARRAY<VARIANT>), element ->
        named_struct('path', concat(node.path, '[]'), 'value', element)),
    array(node))))"""


@dataclass(frozen=True)
class Turn:
    """One turn read from ``path``; any nonempty ``supplement`` is appended after a blank line."""

    role: str
    path: str
    supplement: str | None = None
    optional: bool = False

    def needs(self) -> list[list[str]]:
        """Return the required path groups; a record must have at least one path from each."""
        return [] if self.optional else [[self.path]]

    def turns(self, record: Column) -> Column:
        text = _extract_text(record, self.path)
        if self.supplement:
            text = F.concat_ws(
                "\n\n",
                text,
                F.nullif(_extract_text(record, self.supplement), F.lit("")),
            )
        turn = F.struct(F.lit(self.role).alias("role"), text.alias("text"))
        return F.filter(F.array(turn), lambda candidate: candidate["text"].isNotNull())


@dataclass(frozen=True)
class Messages:
    """One turn per element of the array at ``path``, using the first non-null ``texts`` field."""

    path: str
    role: str
    texts: Sequence[str]
    role_names: Mapping[str, str] = field(default_factory=dict)

    def needs(self) -> list[list[str]]:
        return [
            [f"{self.path}[].{name}" for name in names]
            for names in ([self.role], self.texts)
        ]

    def turns(self, record: Column) -> Column:
        def build_turn(message: Column) -> Column:
            role = _extract_text(message, self.role)
            role_cases = (
                F.when(role == old, new) for old, new in self.role_names.items()
            )
            texts = (_extract_text(message, path) for path in self.texts)
            return F.struct(
                F.coalesce(*role_cases, role, F.lit("")).alias("role"),
                F.coalesce(*texts, F.lit("")).alias("text"),
            )

        return F.transform(_extract_list(record, self.path), build_turn)


Layouts = Mapping[str, Sequence[Turn | Messages]]

_SYSTEM = Turn("system", "system", optional=True)

# Layouts of common public chat and instruction datasets, ordered from most to least expressive.
LAYOUTS: Layouts = {
    "messages": [_SYSTEM, Messages("messages", "role", ["content[].text", "content"])],
    "speakers": [
        _SYSTEM,
        Messages(
            "conversations", "from", ["value"], {"human": "user", "gpt": "assistant"}
        ),
    ],
    "instruction": [
        _SYSTEM,
        Turn("user", "instruction", "input"),
        Turn("assistant", "output"),
    ],
    "completion": [_SYSTEM, Turn("user", "prompt"), Turn("assistant", "completion")],
}


def build_schema_catalog(
    records: DataFrame, layouts: Layouts = LAYOUTS, *, record_column: str = "record"
) -> DataFrame:
    """Return ``fingerprint``, ``paths``, ``n_records`` and first matching ``layout`` per schema."""
    paths = records.select(F.try_parse_json(record_column).alias("record")).select(
        _extract_paths(layouts)
    )
    schemas = paths.groupBy("paths").agg(F.count("*").alias("n_records"))
    layout_cases = []
    for name, parts in layouts.items():
        is_match = F.lit(True)
        for path_group in (group for part in parts for group in part.needs()):
            is_match &= F.arrays_overlap("paths", F.lit(path_group))
        layout_cases.append(F.when(is_match, name))
    return schemas.select(
        _fingerprint(), "*", F.coalesce(*layout_cases).alias("layout")
    )


def normalize_turns(
    records: DataFrame,
    layouts: Layouts = LAYOUTS,
    *,
    id_column: str = "record_id",
    record_column: str = "record",
) -> DataFrame:
    """Return ``record_id``, ``fingerprint``, ``layout`` and ``turns`` (role, text) for each row.

    Layout and turns are null if a record is null, is invalid JSON, exceeds Spark's parsing limits
    for a single value or matches no layout. Fields not referenced by a layout are ignored, and null
    fields are treated as missing. A missing message role or text defaults to an empty string. IDs
    are passed through, so they may be null or duplicated. Empty input produces no rows.
    """
    catalog = build_schema_catalog(records, layouts, record_column=record_column)
    layout_lookup = checkpoint(
        catalog.select("fingerprint", "layout").where("layout IS NOT NULL")
    )
    parsed = (
        records.select(
            F.col(id_column).alias("record_id"), F.col(record_column).alias("json")
        )
        .select("record_id", F.try_parse_json("json").alias("record"))
        .select("*", _extract_paths(layouts))
        .select("record_id", "record", _fingerprint())
    )
    record = F.col("record")
    layout_cases = (
        F.when(
            F.col("layout") == name, F.concat(*(part.turns(record) for part in parts))
        )
        for name, parts in layouts.items()
    )
    joined = join_lookup(
        parsed, layout_lookup, ["fingerprint"], "left", spread_by=["record_id"]
    )
    turns = F.coalesce(*layout_cases).alias("turns")
    return joined.select("record_id", "fingerprint", "layout", turns)


def _extract_paths(layouts: Layouts) -> Column:
    """Return the sorted field paths in ``record``, down to the maximum depth any layout needs."""
    groups = (
        group for parts in layouts.values() for part in parts for group in part.needs()
    )
    depth = max(
        1 + path.count(".") + path.count("[]") for group in groups for path in group
    )
    root = "array(named_struct('path', '', 'value', record))"
    leaves = f"aggregate(sequence(1, {depth}), {root}, (nodes, level) -> {_EXPAND_CHILD_NODES})"
    non_null = (
        f"filter({leaves}, x -> x.value IS NOT NULL AND NOT is_variant_null(x.value))"
    )
    paths = f"transform({non_null}, leaf -> substr(leaf.path, 2))"
    return F.expr(f"sort_array(array_distinct({paths}))").alias("paths")


def _fingerprint() -> Column:
    return F.xxhash64("paths").alias("fingerprint")


def _extract_list(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "ARRAY<VARIANT>")


def _extract_text(value: Column, path: str) -> Column:
    """Extract the text at ``path``, joining values nested in an array with newlines."""
    outer, _, inner = path.partition("[].")
    if not inner:
        return F.try_variant_get(value, f"$.{path}", "STRING")
    return F.array_join(
        F.transform(_extract_list(value, outer), lambda x: _extract_text(x, inner)),
        "\n",
    )
