"""Parse power grid cases from network (``<case>.sys``) and measurement (``<case>.ses``) files.

Each file has a fixed number of header lines followed by a fixed sequence of sections, each
terminated by a line whose first token is ``0``. In measurement files, a title line follows each
terminator. Malformed fields are parsed as null and their records are kept.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfspace.functions import tokens as lex
from halfspace.plans.joins import join_lookup
from halfspace.plans.projection import with_pushdown_barrier
from halfspace.plans.ranking import number_within
from halfspace.plans.workspace import materialize
from halfspace.sources.text_files import read_text_files

# File layout: header line counts and sections per file kind, and the fields of each record type.
_HEADER_LINE_COUNTS = {"sys": 3, "ses": 5}
_SECTIONS = {
    "sys": ("bus", "plant", "branch"),
    "ses": (
        "voltage",
        "real_flow",
        "reactive_flow",
        "real_injection",
        "reactive_injection",
    ),
}
_SECTION_FIELDS = {
    "bus": "bus bus_type p_load q_load g b area voltage angle bus_name base_kv zone",
    "plant": "bus unit_no p q q_max q_min v_set reg_bus mva_base zr zx rt xt tap status rmpct "
    "p_max p_min",
    "branch": "from_bus to_bus circuit r x b rate_a rate_b rate_c ratio angle gi bi gj bj status",
    "flow": "bus to_bus circuit snm fs status rtu reading deviation",
    "point": "bus snm fs status rtu reading deviation",
}
_INTEGER_FIELDS = frozenset(
    "bus bus_type area zone unit_no reg_bus status from_bus to_bus circuit rtu".split()
)
# The summary and bus lookups need only these fields, so they are parsed without splitting the line.
_LEADING_INTEGER_FIELDS = frozenset("bus bus_type from_bus to_bus".split())

_FILE_KEY = ["case_id", "file_kind"]
_QUOTED_PATTERN = "'[^']*'"
_FIELD_PATTERN = f"{_QUOTED_PATTERN}|{lex.TOKEN}"


def _case_by_file_kind(values: Mapping[str, object]) -> str:
    when_clauses = " ".join(
        f"WHEN '{kind}' THEN {value}" for kind, value in values.items()
    )
    return f"(CASE file_kind {when_clauses} END)"


_IS_AFTER_HEADER = f"line_no > {_case_by_file_kind(_HEADER_LINE_COUNTS)}"
_SECTION_NAMES = _case_by_file_kind(
    {kind: f"array{names}" for kind, names in _SECTIONS.items()}
)


class GridCases:
    """Typed tables parsed from ``(case_id, file_kind, line_no, line_text)`` rows.

    Section terminators are found first. Other lines are then assigned a section by comparing
    line numbers, which avoids scanning files sequentially. If the input may contain duplicates
    (``repeated``), only the requested section is shuffled for deduplication. Otherwise the lines
    are materialized with their section names and reused by all tables.
    """

    def __init__(self, lines: DataFrame, repeated: bool = False):
        self._lines = lines
        self._repeated = repeated

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> GridCases:
        """Read the cases under a folder; ``case_id`` is the relative path without its extension."""
        lines = read_text_files(spark, folder).selectExpr(
            r"regexp_replace(file_name, r'\.[^./]*\z', '') AS case_id",
            "substring_index(file_name, '.', -1) AS file_kind",
            "line_no",
            "line_text",
        )
        return cls(materialize(lines).where(F.col("file_kind").isin(*_SECTIONS)))

    def buses(self) -> DataFrame:
        """Return bus records; ``bus_pos`` is a 1-based index over each case's distinct buses."""
        return self._locate(self._typed("bus"), bus="bus_pos")

    def plants(self) -> DataFrame:
        return self._locate(self._typed("plant"), bus="bus_pos")

    def branches(self) -> DataFrame:
        return self._locate(self._typed("branch"), from_bus="from_pos", to_bus="to_pos")

    def measurements(self) -> DataFrame:
        """Return records from all five sections, numbered per case; ``bus`` is a flow's source."""
        flow_exprs = _build_field_expressions("flow")
        point_exprs = _build_field_expressions("point")
        parsed = self._records.where("file_kind = 'ses'").selectExpr(
            "case_id",
            "line_no",
            "section_name",
            *(
                f"IF(endswith(section_name, '_flow'), {sql}, {point_exprs.get(name, 'NULL')}) AS {name}"
                for name, sql in flow_exprs.items()
            ),
        )
        numbered = number_within(parsed, ["case_id"], "line_no", "measurement_no")
        return self._locate(numbered, bus="bus_pos", to_bus="to_pos")

    def summary(self) -> DataFrame:
        """Return each case's base power, record counts, swing bus and completeness flag."""
        bus_exprs = _build_field_expressions("bus")
        is_swing = f"section_name = 'bus' AND {bus_exprs['bus_type']} = 3"
        tokens_sql = lex.find_all("line_text", r"[^ \t\r,]+")
        base_power_sql = lex.to_number(f"get({tokens_sql}, 1)")
        count_columns = {
            "n_buses": "bus",
            "n_plants": "plant",
            "n_branches": "branch",
            "n_voltage": "voltage",
            "n_flow": "real_flow",
            "n_injection": "real_injection",
        }
        completeness_checks = (
            f"count_if(file_kind = '{kind}' AND closed) > 0" for kind in _SECTIONS
        )
        agg_exprs = [
            f"max(IF(file_kind = 'sys' AND line_no = 1, {base_power_sql}, NULL)) AS base_power",
            *(
                f"count_if(section_name = '{section}') AS {name}"
                for name, section in count_columns.items()
            ),
            f"max_by({bus_exprs['bus']}, line_no) FILTER (WHERE {is_swing}) AS swing_bus",
            f"{' AND '.join(completeness_checks)} AS complete",
        ]
        cases = self._placed.groupBy("case_id").agg(*map(F.expr, agg_exprs))
        return cases.selectExpr(
            "case_id",
            "base_power",
            *count_columns,
            "n_voltage + 2 * n_flow + 2 * n_injection AS n_measurements",
            "swing_bus",
            "complete",
        )

    @cached_property
    def _placed(self) -> DataFrame:
        """All lines, with ``section_name`` set for data records.

        ``closed`` is true if every section in the line's file has a terminator.
        """
        max_sections = max(map(len, _SECTIONS.values()))
        starts_with_zero = (
            rf'line_text RLIKE r"\A{lex.WHITESPACE}*0({lex.WHITESPACE}|\z)"'
        )
        # Titles may also start with 0, so terminators are in the first 2 * max_sections candidates.
        terminators_sql = """
            aggregate(sort_array(collect_list(line_no)), CAST(array() AS ARRAY<BIGINT>),
                      (found, n) -> IF(file_kind = 'ses' AND array_contains(found, n - 1),
                                       found, array_append(found, n)))"""
        row_number_sql = (
            "row_number() OVER (PARTITION BY case_id, file_kind ORDER BY line_no)"
        )
        section_ends = (
            self._lines.where(f"{_IS_AFTER_HEADER} AND {starts_with_zero}")
            .select(*_FILE_KEY, "line_no")
            .distinct()
            .withColumn("rank", F.expr(row_number_sql))
            .where(f"rank <= {2 * max_sections}")
            .groupBy(*_FILE_KEY)
            .agg(F.expr(f"slice({terminators_sql}, 1, size({_SECTION_NAMES})) AS ends"))
        )
        lines = join_lookup(
            self._lines,
            materialize(section_ends),
            _FILE_KEY,
            "left",
            spread_by=["line_no"],
        )
        section_index_sql = " + ".join(
            f"IF(get(ends, {k}) < line_no, 1, 0)" for k in range(max_sections)
        )
        is_delimiter = """coalesce(array_contains(ends, line_no)
                               OR file_kind = 'ses' AND array_contains(ends, line_no - 1), false)"""
        is_record = f"{_IS_AFTER_HEADER} AND {lex.has_tokens('line_text')} AND NOT {is_delimiter}"
        section_sql = (
            f"IF({is_record}, get({_SECTION_NAMES}, {section_index_sql}), NULL)"
        )
        is_complete = f"size(ends) = size({_SECTION_NAMES})"
        tagged_lines = with_pushdown_barrier(
            lines, section_name=section_sql, closed=is_complete
        ).drop("ends")
        return tagged_lines.distinct() if self._repeated else materialize(tagged_lines)

    @cached_property
    def _records(self) -> DataFrame:
        return _with_fields(self._placed.where("section_name IS NOT NULL"))

    @cached_property
    def _positions(self) -> DataFrame:
        bus_numbers = self._typed("bus").select("case_id", "bus").dropna().distinct()
        return materialize(number_within(bus_numbers, ["case_id"], "bus", "position"))

    def _typed(self, section: str) -> DataFrame:
        records = self._records.where(
            f"file_kind = 'sys' AND section_name = '{section}'"
        )
        field_exprs = (
            f"{sql} AS {name}"
            for name, sql in _build_field_expressions(section).items()
        )
        return records.selectExpr("case_id", "line_no", *field_exprs)

    def _locate(self, records: DataFrame, **position_columns: str) -> DataFrame:
        """Look up bus positions; ``position_columns`` maps bus number columns to output columns."""
        joined = records
        for bus_column, position_column in position_columns.items():
            lookup = self._positions.selectExpr(
                "case_id",
                f"bus AS {bus_column}",
                f"CAST(position AS INT) AS {position_column}",
            )
            join_keys = ["case_id", bus_column]
            joined = join_lookup(
                joined, lookup, join_keys, "left", spread_by=["line_no"], source=records
            )
        return joined.select(*records.columns, *position_columns.values())


def _with_fields(lines: DataFrame) -> DataFrame:
    """Split lines into ``fields`` using a plain projection that Spark can prune when unused."""
    return lines.withColumn("fields", F.expr(lex.find_all("line_text", _FIELD_PATTERN)))


def _leading_integer_sql(position: int) -> str:
    """Build SQL to parse the field at ``position`` as INT or null, skipping later fields."""
    prefix_pattern = (
        rf"\A{lex.WHITESPACE}*+(?:(?>{_FIELD_PATTERN}){lex.WHITESPACE}*+){{{position}}}"
    )
    matches_sql = lex.find_all(
        "line_text", rf"{prefix_pattern}({lex.INTEGER})(?:{lex.WHITESPACE}|\z)", 1
    )
    return f"try_cast(get({matches_sql}, 0) AS INT)"


def _build_field_expressions(record_type: str) -> dict[str, str]:
    exprs = {}
    for position, name in enumerate(_SECTION_FIELDS[record_type].split()):
        field = f"get(fields, {position})"
        if name == "bus_name":
            exprs[name] = (
                rf"""IF({lex.matches(field, _QUOTED_PATTERN)}, btrim({field}, "' \t\r"), NULL)"""
            )
        elif name in _LEADING_INTEGER_FIELDS:
            exprs[name] = _leading_integer_sql(position)
        else:
            exprs[name] = (
                lex.to_integer if name in _INTEGER_FIELDS else lex.to_number
            )(field)
    return exprs
