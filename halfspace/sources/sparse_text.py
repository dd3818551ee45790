"""Read and write instances in sparse text format, one ``label idx:value idx:value ...`` per line.

The parser supports three dialects:

``strict``
    Indices are one-based and strictly ascending.
``lenient``
    Indices may appear in any order, and duplicate indices keep their last value. Zeros are
    dropped, and blank lines are skipped.
``auto_base``
    Like ``strict``, but zero-based files are accepted and converted to one-based indices.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfspace.functions import tokens as lex
from halfspace.functions.formatting import format_instance
from halfspace.functions.vectors import make_entry
from halfspace.plans.joins import join_lookup
from halfspace.plans.projection import with_pushdown_barrier
from halfspace.plans.workspace import materialize, new_scratch_path
from halfspace.sources.tables import Route, write_routed

logger = logging.getLogger(__name__)

DIALECTS = ("strict", "lenient", "auto_base")

_LINE_PATTERN = f"{lex.WHITESPACE}*+{lex.NUMBER}(?:{lex.WHITESPACE}++{lex.INTEGER}:{lex.NUMBER})*+{lex.WHITESPACE}*+"


class IngestResult(NamedTuple):
    instances: DataFrame
    quarantine: DataFrame


def parse_lines(lines: DataFrame, dialect: str = "strict") -> DataFrame:
    """Add ``label`` and ``features`` to valid lines, ``reason`` and ``token_no`` to invalid ones.

    This is a projection, so it also works on streaming DataFrames. Valid lines are parsed with
    whole-line expressions; only invalid lines are checked token by token.
    """
    if dialect not in DIALECTS:
        raise ValueError(f"dialect must be one of {DIALECTS}")
    require_ascending = dialect != "lenient"
    min_index = 0 if dialect == "auto_base" else 1
    if not require_ascending:
        lines = lines.where(lex.has_tokens("line_text"))
    indices = lex.find_all("text", f"{lex.WHITESPACE}({lex.INTEGER}):", 1)
    values = lex.find_all("text", f":({lex.TOKEN})", 1)
    matched = with_pushdown_barrier(
        lines, text=f"IF({lex.matches('line_text', _LINE_PATTERN)}, line_text, NULL)"
    )
    extracted = with_pushdown_barrier(
        matched,
        head=f'CAST(regexp_extract(text, r"{lex.TOKEN}", 0) AS DOUBLE)',
        idx=f"try_cast({indices} AS ARRAY<INT>)",
        val=f"CAST({values} AS ARRAY<DOUBLE>)",
    )
    # An index that overflows 32 bits is cast to null, which sorts first and fails the comparison.
    checks = [
        lex.is_finite("head"),
        lex.all_finite("val"),
        f"(size(idx) = 0 OR get(sort_array(idx), 0) >= {min_index})",
    ]
    if require_ascending:
        checks.append("idx = sort_array(array_distinct(idx))")
    validated = with_pushdown_barrier(
        extracted, accepted=f"coalesce({' AND '.join(checks)}, false)"
    )
    validated = with_pushdown_barrier(
        validated, words=f"IF(accepted, NULL, {lex.tokens('line_text')})"
    )
    validated = with_pushdown_barrier(
        validated, fault=_first_error_sql(require_ascending, min_index)
    )
    if require_ascending:
        features = "arrays_zip(idx, val)"
    else:
        sorted_entries = "sort_array(arrays_zip(idx, transform(idx, (i, k) -> k), val))"
        validated = with_pushdown_barrier(validated, entries=sorted_entries)
        deduplicated = "filter(entries, (e, k) -> e.val != 0 AND NOT e.idx <=> get(entries, k + 1).idx)"
        features = f"transform({deduplicated}, e -> {make_entry('e.idx', 'e.val')})"
    return validated.selectExpr(
        *lines.columns,
        "IF(accepted, head, NULL) AS label",
        f"IF(accepted, {features}, NULL) AS features",
        "IF(accepted, NULL, coalesce(fault.reason, 'empty_line')) AS reason",
        "fault.token_no",
    )


def build_line_routes(line_columns: list[str]) -> list[Route]:
    """Return the routes that split parsed lines into the instances and quarantine tables."""
    metadata_columns = [name for name in line_columns if name != "line_text"]
    return [
        Route("instances", "reason IS NULL", [*metadata_columns, "label", "features"]),
        Route(
            "quarantine",
            "reason IS NOT NULL",
            [*metadata_columns, "reason", "token_no", "line_text"],
        ),
    ]


def ingest_lines(
    lines: DataFrame, folder: str | None = None, dialect: str = "strict"
) -> IngestResult:
    """Parse lines once and write the ``instances`` and ``quarantine`` tables under ``folder``."""
    folder = folder or new_scratch_path(lines.sparkSession, "ingest")
    parsed = parse_lines(lines, dialect)
    routes = build_line_routes(lines.columns)
    if dialect == "auto_base":
        parsed = _shift_to_one_based(materialize(parsed))
        routes[0] = routes[0]._replace(columns=[*routes[0].columns, "index_shift"])
    tables = IngestResult(*write_routed(parsed, routes, folder))
    log_rejected_lines(tables.quarantine, folder)
    return tables


def log_rejected_lines(quarantine: DataFrame, folder: str) -> None:
    if n_rejected := quarantine.count():
        logger.warning("%d lines were rejected; see %s/quarantine", n_rejected, folder)


def find_malformed_lines(lines: DataFrame, dialect: str = "strict") -> DataFrame:
    """Return each distinct rejected line with its first error, shuffling only those lines."""
    _, quarantine_route = build_line_routes(lines.columns)
    rejected = parse_lines(lines, dialect).where(quarantine_route.condition)
    return rejected.select(*quarantine_route.columns).distinct()


def compute_line_sizes(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the instance, error and entry counts and the maximum index of each parsed line."""
    return parsed.selectExpr(
        *extra_columns,
        "IF(reason IS NULL, 1L, 0L) AS n_instances",
        "IF(reason IS NULL, 0L, 1L) AS n_bad",
        "coalesce(array_size(features.idx), 0L) AS n_entries",
        "coalesce(array_max(features.idx), 0) AS max_idx",
    )


def aggregate_sizes(
    sizes: DataFrame, keys: Sequence[str], *further: Column
) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_instances", "n_bad", "n_entries"))
    return sizes.groupBy(*keys).agg(*sums, F.max("max_idx").alias("max_idx"), *further)


def summarize_files(lines: DataFrame) -> DataFrame:
    """Return each file's counts, maximum feature index and first line that fails strict parsing.

    Rows are deduplicated after parsing to avoid shuffling the raw text.
    """
    sizes = compute_line_sizes(parse_lines(lines), "file_name", "line_no").distinct()
    first_bad_line = F.expr("min(IF(n_bad > 0, line_no, NULL)) AS first_bad_line")
    return aggregate_sizes(
        sizes, ["file_name"], F.count("*").alias("n_lines"), first_bad_line
    ).select(
        "file_name",
        "n_lines",
        "n_instances",
        "n_bad",
        "first_bad_line",
        "n_entries",
        "max_idx",
    )


def write_instances(
    instances: DataFrame, folder: str, order_by: Sequence[str]
) -> DataFrame:
    """Write instances as text files in a new folder, sorted by ``order_by``.

    Reading the files in name order preserves the sort order. Zero-valued features are omitted.
    Returns the ``order_by`` columns and ``line_text``.
    """
    line_text = format_instance("label", "features").alias("line_text")
    lines = materialize(instances.orderBy(*order_by).select(*order_by, line_text))
    lines.select("line_text").write.text(folder)
    return lines


def _first_error_sql(require_ascending: bool, min_index: int) -> str:
    def parse_index(token: str) -> str:
        return lex.to_integer(f"left({token}, instr({token}, ':') - 1)")

    index = parse_index("word")
    previous_index = parse_index("get(words, k - 1)")
    out_of_order = f"{index} < {min_index}" + (
        f" OR {index} <= {previous_index}" if require_ascending else ""
    )
    value = lex.to_number("substring(word, instr(word, ':') + 1)")
    reason = f"""
        CASE WHEN k = 0 THEN IF({lex.to_number("word")} IS NULL, 'bad_label', NULL)
             WHEN {index} IS NULL THEN 'bad_index'
             WHEN {out_of_order} THEN 'not_ascending'
             WHEN {value} IS NULL THEN 'bad_value'
        END"""
    token_results = f"transform(words, (word, k) -> named_struct('reason', {reason}, 'token_no', k + 1))"
    return f"get(filter({token_results}, verdict -> verdict.reason IS NOT NULL), 0)"


def _shift_to_one_based(parsed: DataFrame) -> DataFrame:
    zero_based_files = (
        parsed.where("get(features, 0).idx = 0").select("file_name").distinct()
    )
    shifts = materialize(zero_based_files.withColumn("index_shift", F.lit(1)))
    shifted_entry = make_entry("CAST(f.idx AS BIGINT) + index_shift", "f.val")
    return (
        join_lookup(parsed, shifts, ["file_name"], "left", spread_by=["line_no"])
        .fillna({"index_shift": 0})
        .withColumn("features", F.expr(f"transform(features, f -> {shifted_entry})"))
    )
