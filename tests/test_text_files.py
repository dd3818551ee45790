"""Tests for text file I/O. The malformed lines and edge-case file names are synthetic."""

from __future__ import annotations

import gzip
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from halfspace import settings
from halfspace.jobs.predict import predict_files
from halfspace.queries import text_data
from halfspace.sources import filesystem, sparse_text
from halfspace.sources.tables import create_local_table
from halfspace.sources.text_files import (
    LINES_SCHEMA,
    read_text_files,
    restore_archive,
    write_text_files,
)
from tests.brute_force import parse_line, read_rows

EDGE_CASE_FILE_NAMES = [
    "",
    "a",
    "a/b",
    "../up",
    "/root",
    "_x",
    ".y",
    "c:d",
    "e%41+ é*[1]",
    "file_name=z",
]


def make_lines_df(spark, files: dict[str, list[str]]):
    rows = [
        (name, n, text)
        for name, lines in files.items()
        for n, text in enumerate(lines, 1)
    ]
    random.Random(0).shuffle(rows)
    return create_local_table(spark, rows, LINES_SCHEMA)


@pytest.mark.parametrize("spread_bytes", [0, 1 << 30])
def test_lines_are_numbered_across_splits(spark, tmp_path, spread_bytes):
    input_dir = tmp_path / "in put+"
    (input_dir / "deep").mkdir(parents=True)
    lines = [f"{'x' * (n % 13)}\r" if n % 5 else "" for n in range(300)]
    (input_dir / "deep" / "50%41.txt").write_bytes("\n".join(lines).encode())
    (input_dir / "packed.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    (input_dir / "marked").write_text("\N{BYTE ORDER MARK}1\n2", encoding="utf-8")
    expected = {
        "deep/50%41.txt": lines,
        "packed.gz": ["one", "two"],
        "marked": ["\N{BYTE ORDER MARK}1", "2"],
    }
    conf = {
        "spark.sql.files.maxPartitionBytes": 100,
        settings.SPREAD_BYTES: spread_bytes,
    }
    with settings.override_conf(spark, conf):
        actual = read_text_files(spark, str(input_dir)).collect()
    assert sorted(actual) == sorted(make_lines_df(spark, expected).collect())


def test_read_fails_when_splits_change_between_scans(spark, tmp_path, low_limits):
    (tmp_path / "data").write_text("line\n" * 100)
    lines_df = read_text_files(spark, str(tmp_path / "data"))
    with settings.override_conf(spark, {"spark.sql.files.maxPartitionBytes": 100}):
        with pytest.raises(PySparkException, match="changed while it was read"):
            lines_df.collect()


def test_restore_archive_preserves_file_names_and_line_number_gaps(spark):
    rows = [
        (name, n, f"{name} {n}")
        for name in EDGE_CASE_FILE_NAMES
        for n in (1, 2, 9, 2**40)
    ]
    restored_dir = restore_archive(create_local_table(spark, rows * 2, LINES_SCHEMA))
    assert sorted(read_text_files(spark, restored_dir).collect()) == sorted(rows)


def test_write_prevents_path_traversal(spark, tmp_path):
    lines_df = make_lines_df(
        spark, {name: [name, "x"] for name in EDGE_CASE_FILE_NAMES if name != "a"}
    )
    write_text_files(lines_df, str(tmp_path / "out"))
    assert [path.name for path in tmp_path.iterdir()] == ["out"]
    assert (tmp_path / "out" / "a" / "b").read_text() == "a/b\nx\n"
    assert all((tmp_path / "out" / name).is_file() for name in ("_x", ".y", "c:d"))
    actual = read_text_files(spark, str(tmp_path / "out"))
    assert sorted(actual.collect()) == sorted(lines_df.collect())


def test_write_overwrites_with_single_file_regardless_of_length(spark, tmp_path):
    for n_lines in (3, 70, 1):
        lines = [f"{n_lines}-{n}" for n in range(n_lines)]
        write_text_files(
            make_lines_df(spark, {"f": lines}), str(tmp_path), part_lines=20
        )
        assert (tmp_path / "f").read_text().split() == lines
        assert [path.name for path in tmp_path.iterdir()] == ["f"]


def test_restore_archive_adds_no_part_files_for_line_number_gaps(spark):
    rows = [("f", n, f"line {n}" * (n % 2)) for n in range(2, 300) if n % 7 > 1]
    restored_dir = restore_archive(
        create_local_table(spark, rows, LINES_SCHEMA), part_lines=100
    )
    assert len(filesystem.list_children(spark, f"{restored_dir}/file_name=f")) == 3
    assert sorted(read_text_files(spark, restored_dir).collect()) == rows


def test_written_file_is_readable_after_external_edit(spark, tmp_path):
    write_text_files(make_lines_df(spark, {"f": ["old"]}), str(tmp_path))
    (tmp_path / "f").write_text("new")
    assert read_text_files(spark, str(tmp_path)).collect() == [("f", 1, "new")]


def test_write_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "f").mkdir()
    (tmp_path / "f" / "precious").write_text("keep")
    with pytest.raises(IsADirectoryError):
        write_text_files(make_lines_df(spark, {"f": ["new"]}), str(tmp_path))
    assert (tmp_path / "f" / "precious").read_text() == "keep"


def test_write_preserves_line_order_on_spill(spark, tmp_path):
    ids_df = spark.range(1, 5001).orderBy("id", ascending=False)
    lines_df = ids_df.selectExpr(
        "'f' AS file_name", "id AS line_no", "string(id) AS line_text"
    )
    with settings.override_conf(
        spark, {"spark.sql.windowExec.buffer.spill.threshold": 100}
    ):
        write_text_files(lines_df, str(tmp_path))
    assert (tmp_path / "f").read_text().split() == [str(n) for n in range(1, 5001)]


def test_parse_lines_matches_reference_parser_on_fuzzed_input(spark):
    rng, lines = random.Random(3), []
    for _ in range(4000):
        chars = list(
            rng.choice(["+1 1:.5 20:1e3", "-2.5\t7:0 2147483647:1e308 ", " 1 +3:4."])
        )
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randrange(2)] = rng.choice(
                ["", *"019:.eE+- \t\r\vdx"]
            )
        lines.append("".join(chars))
    for row in sparse_text.parse_lines(make_lines_df(spark, {"f": lines})).collect():
        assert parse_line(row.line_text) == (
            None if row.reason else (row.label, row.features)
        )
        assert (row.reason is None) == (row.token_no is None)


def test_exported_lines_have_six_significant_digits(spark, tables):
    expected = {
        row["row_id"]: " ".join(
            [f"{row['response'] + 0:g}"]
            + [f"{f['idx']}:{f['val']:g}" for f in row["features"] if f["val"]]
        )
        for row in read_rows(tables, "examples")
        if row["response"] is not None
    }
    assert dict(text_data.write_examples_text(spark, tables).collect()) == expected


def test_exported_files_follow_requested_sort_order(spark, tmp_path):
    values = [0.1234565, 1000005.0, 2e6, 999999.5, 1.5e-5, 0.0001, -3.0, -0.0]
    rows = [(-n, value, [(1, 0.0), (4, value)]) for n, value in enumerate(values)]
    schema = "place INT, label DOUBLE, features ARRAY<STRUCT<idx: INT, val: DOUBLE>>"
    sparse_text.write_instances(
        create_local_table(spark, rows, schema), str(tmp_path / "out"), ["place"]
    )
    text = "".join(map(Path.read_text, sorted((tmp_path / "out").glob("part-*"))))
    formatted_values = [
        "-3",
        "0.0001",
        "1.5e-05",
        "1e+06",
        "2e+06",
        "1e+06",
        "0.123456",
    ]
    assert text.splitlines() == [
        "0",
        *(f"{number} 4:{number}" for number in formatted_values),
    ]
