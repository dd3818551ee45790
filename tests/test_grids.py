"""Edge-case tests for grid case parsing. All lines, including malformed ones, are synthetic."""

from __future__ import annotations

import pytest

from halfspace import settings
from halfspace.jobs.grid import load_cases
from halfspace.sources.grid_text import GridCases
from halfspace.sources.tables import SCHEMAS, create_local_table

# Maps each bus section line to its expected (bus, bus_type, p_load).
BUS_LINE_CASES = {
    "\t+7 \r 003\t1.5": (7, 3, 1.5),
    "'a 5' 2 1.5": (None, 2, 1.5),
    "'a'2 1.5": (None, 2, 1.5),
    "'a 2 1.5": (None, 2, 1.5),
    "8'a 2' 1.5": (None, None, 1.5),
    "9 '3' 1.5": (9, None, 1.5),
    "2147483648 1 1.5": (None, 1, 1.5),
    "-2147483648 3.0 1.5": (-2147483648, None, 1.5),
    "1e1 3x": (None, None, None),
    "\N{ARABIC-INDIC DIGIT THREE} 1\f": (None, None, None),
    "13": (13, None, None),
}


@pytest.mark.parametrize("repeated", [False, True])
def test_leading_and_remaining_fields_are_tokenized_consistently(spark, repeated):
    rows = [(1, "sys", line_no, text) for line_no, text in enumerate(BUS_LINE_CASES, 4)]
    cases = GridCases(create_local_table(spark, rows, SCHEMAS["grid_lines"]), repeated)
    buses_df = cases.buses().orderBy("line_no").select("bus", "bus_type", "p_load")
    assert buses_df.collect() == list(BUS_LINE_CASES.values())
    assert cases.summary().select("n_buses", "swing_bus").collect() == [
        (len(BUS_LINE_CASES), 7)
    ]


@pytest.mark.parametrize(("repeated", "n_buses"), [(False, 2), (True, 1)])
def test_handles_null_empty_and_duplicate_lines(spark, low_limits, repeated, n_buses):
    sys_lines = [
        (1, "0, 100"),
        (4, "5 3"),
        (4, "5 3"),
        (5, None),
        (6, ""),
        (None, "6 3"),
    ]
    sys_lines += [(7, "0"), (8, "0"), (9, "6 5"), (10, "0")]
    rows = [(1, "sys", *line) for line in sys_lines] + [
        (1, "ses", n, "0") for n in range(6, 15, 2)
    ]
    rows += [(None, "sys", 4, "5 3"), (2, None, 4, "5 3"), (3, "other", 6, "0")]
    cases = GridCases(create_local_table(spark, rows, SCHEMAS["grid_lines"]), repeated)
    summary_df = cases.summary().select(
        "case_id", "base_power", "n_buses", "swing_bus", "complete"
    )
    assert summary_df.orderBy("case_id").collect() == [
        (None, None, 1, 5, False),
        (1, 100.0, n_buses, 5, True),
        (2, None, 0, None, False),
        (3, None, 0, None, False),
    ]
    buses_df = cases.buses().orderBy("case_id").select("case_id", "bus_pos")
    assert buses_df.collect() == [(None, None), *[(1, 1)] * n_buses]
    assert cases.branches().select("from_pos", "to_pos").collect() == [(None, 1)]


def test_empty_input_returns_empty_tables(spark):
    cases = GridCases(create_local_table(spark, [], SCHEMAS["grid_lines"]))
    assert cases.summary().collect() == cases.measurements().collect() == []


def test_small_case_files_are_packed_into_shared_partitions(spark, tmp_path):
    sc = spark.sparkContext
    parallelism = max(sc.defaultParallelism, settings.shuffle_partitions(spark))
    for n in range(5 * parallelism):
        (tmp_path / "in" / str(n)).mkdir(parents=True)
        (tmp_path / "in" / str(n) / "case.sys").write_text(f"0 100\n\n\n{n + 1} 3\n")
    sc.setLocalProperty("spark.jobGroup.id", "small-cases")
    try:
        with settings.override_conf(spark, {"spark.sql.files.maxPartitionBytes": "8m"}):
            tables = load_cases(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("small-cases"))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) <= 2 * parallelism
    swing_buses = sorted(row.swing_bus for row in tables["cases"].collect())
    assert swing_buses == list(range(1, 5 * parallelism + 1))


def test_small_files_conf_respects_session_open_cost(spark):
    conf_key = "spark.sql.files.openCostInBytes"
    assert conf_key in settings.small_files_conf(spark)
    with settings.override_conf(spark, {conf_key: "16m"}):
        assert conf_key not in settings.small_files_conf(spark)
