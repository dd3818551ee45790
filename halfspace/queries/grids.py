"""Queries that parse power grid cases into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfspace.jobs.grid import load_cases
from halfspace.plans.workspace import new_scratch_path
from halfspace.queries.inputs import integer_sql, number_sql
from halfspace.sources.grid_text import GridCases
from halfspace.sources.tables import load_table
from halfspace.sources.text_files import restore_archive

GRID_RECORDS_SQL = rf"""
lines AS (
    SELECT *, regexp_extract_all(line_text, '''[^'']*''|[^ \t\r]+') AS f
    FROM (SELECT DISTINCT * FROM grid_lines)),
zero_runs AS (
    SELECT case_id, file_kind, line_no,
           line_no - row_number() OVER (PARTITION BY case_id, file_kind ORDER BY line_no) AS run
    FROM lines WHERE f[1] = '0' AND line_no > IF(file_kind = 'sys', 3, 5)),
ends AS (
    SELECT case_id, file_kind, list(line_no) AS ends_at
    FROM (FROM zero_runs QUALIFY file_kind = 'sys'
              OR row_number() OVER (PARTITION BY case_id, file_kind, run ORDER BY line_no) % 2 = 1)
    GROUP BY ALL),
records AS (
    SELECT case_id, file_kind, line_no, f,
           list_transform(f, lambda t: {integer_sql("t")}) AS ints,
           list_transform(f, lambda t: {number_sql("t")}) AS nums,
           IF(file_kind = 'sys', ['bus', 'plant', 'branch'],
              ['voltage', 'real_flow', 'reactive_flow', 'real_injection', 'reactive_injection']
           )[len(list_filter(marks, lambda e: e < line_no)) + 1] AS section_name
    FROM (SELECT *, coalesce(ends_at, []) AS marks
          FROM lines LEFT JOIN ends USING (case_id, file_kind))
    WHERE line_no > IF(file_kind = 'sys', 3, 5) AND len(f) > 0 AND section_name IS NOT NULL
      AND NOT list_contains(marks, line_no)
      AND NOT (file_kind = 'ses' AND list_contains(marks, line_no - 1))),
located AS (
    FROM records LEFT JOIN (
        SELECT case_id, list_sort(list(DISTINCT ints[1])) AS buses
        FROM records WHERE section_name = 'bus' AND ints[1] IS NOT NULL GROUP BY case_id)
    USING (case_id))"""


def load_grid_cases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all case files into tables and report the size of each case."""
    archive = load_table(spark, sf_dir, "grid_lines")
    file_name = F.concat_ws(".", "case_id", "file_kind")
    files = restore_archive(archive.withColumn("file_name", file_name))
    cases = load_cases(spark, files, new_scratch_path(spark, "grid"))["cases"]
    return cases.withColumn("case_id", F.col("case_id").cast("bigint"))


LOAD_GRID_CASES_SQL = rf"""
WITH {GRID_RECORDS_SQL},
cases AS (
    SELECT case_id,
           max({number_sql("item")}) FILTER (file_kind = 'sys' AND line_no = 1) AS base_power
    FROM (SELECT *, regexp_extract_all(line_text, '[^ \t\r,]+')[2] AS item FROM lines)
    GROUP BY case_id)
SELECT case_id, base_power, count(*) FILTER (section_name = 'bus') AS n_buses,
       count(*) FILTER (section_name = 'plant') AS n_plants,
       count(*) FILTER (section_name = 'branch') AS n_branches,
       count(*) FILTER (section_name = 'voltage') AS n_voltage,
       count(*) FILTER (section_name = 'real_flow') AS n_flow,
       count(*) FILTER (section_name = 'real_injection') AS n_injection,
       n_voltage + 2 * n_flow + 2 * n_injection AS n_measurements,
       last(ints[1] ORDER BY line_no) FILTER (section_name = 'bus' AND ints[2] = 3) AS swing_bus,
       case_id IN (SELECT case_id FROM ends WHERE len(ends_at) >= IF(file_kind = 'sys', 3, 5)
                   GROUP BY case_id HAVING count(*) = 2) AS complete
FROM cases LEFT JOIN records USING (case_id) GROUP BY case_id, base_power"""


def grid_buses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the bus records of all cases, with each bus's dense rank within its case."""
    columns = "case_id line_no bus bus_pos bus_type p_load q_load area bus_name base_kv"
    return _load_cases(spark, sf_dir).buses().select(*columns.split())


GRID_BUSES_SQL = f"""
WITH {GRID_RECORDS_SQL}
SELECT case_id, line_no, ints[1] AS bus, list_position(buses, ints[1]) AS bus_pos,
       ints[2] AS bus_type, nums[3] AS p_load, nums[4] AS q_load, ints[7] AS area,
       IF(f[10] LIKE '''%''', trim(f[10], ''' ' || chr(9) || chr(13)), NULL) AS bus_name,
       nums[11] AS base_kv
FROM located WHERE section_name = 'bus'"""


def grid_plants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the generating units of all cases, each with its bus position."""
    columns = "case_id line_no bus bus_pos unit_no p q status"
    return _load_cases(spark, sf_dir).plants().select(*columns.split())


GRID_PLANTS_SQL = f"""
WITH {GRID_RECORDS_SQL}
SELECT case_id, line_no, ints[1] AS bus, list_position(buses, ints[1]) AS bus_pos,
       ints[2] AS unit_no, nums[3] AS p, nums[4] AS q, ints[15] AS status
FROM located WHERE section_name = 'plant'"""


def grid_branches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lines and transformers of all cases, with their from-bus and to-bus positions."""
    columns = "case_id line_no from_pos to_pos r x b ratio angle status"
    return _load_cases(spark, sf_dir).branches().select(*columns.split())


GRID_BRANCHES_SQL = f"""
WITH {GRID_RECORDS_SQL}
SELECT case_id, line_no, list_position(buses, ints[1]) AS from_pos,
       list_position(buses, ints[2]) AS to_pos, nums[4] AS r, nums[5] AS x, nums[6] AS b,
       nums[10] AS ratio, nums[11] AS angle, ints[16] AS status
FROM located WHERE section_name = 'branch'"""


def grid_measurements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each case's measurement vector, mapped to the bus positions of its network."""
    columns = (
        "case_id measurement_no section_name bus_pos to_pos snm fs reading deviation"
    )
    return _load_cases(spark, sf_dir).measurements().select(*columns.split())


GRID_MEASUREMENTS_SQL = f"""
WITH {GRID_RECORDS_SQL}
SELECT case_id, row_number() OVER (PARTITION BY case_id ORDER BY line_no) AS measurement_no,
       section_name, list_position(buses, ints[1]) AS bus_pos,
       IF(shift = 2, list_position(buses, ints[2]), NULL) AS to_pos, nums[2 + shift] AS snm,
       nums[3 + shift] AS fs, nums[6 + shift] AS reading, nums[7 + shift] AS deviation
FROM (SELECT *, IF(section_name LIKE '%flow', 2, 0) AS shift
      FROM located WHERE file_kind = 'ses')"""


def _load_cases(spark: SparkSession, folder: str) -> GridCases:
    return GridCases(load_table(spark, folder, "grid_lines"), repeated=True)
