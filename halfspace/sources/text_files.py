"""Read and write text files as DataFrames of ``(file_name, line_no, line_text)``.

The reader numbers the lines of each input split independently. The writer sorts and formats line
ranges in parallel, then one task per file concatenates the parts in order. File names that are not
safe relative paths are escaped and stored as ``file_name=<escaped name>``.
"""

from __future__ import annotations

import hashlib
import io
import logging
import re
import shutil
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfspace import settings
from halfspace.plans.joins import join_lookup
from halfspace.plans.workspace import materialize, new_scratch_path
from halfspace.sources import filesystem
from halfspace.sources.tables import create_local_table

logger = logging.getLogger(__name__)

LINE_KEY = ("file_name", "line_no")
LINES_SCHEMA = "file_name STRING, line_no BIGINT, line_text STRING"

_PART_SUFFIX_PATTERN = r"/first_line=([0-9]+)/[^/]+$"
_ESCAPED_NAME_PREFIX = "file_name="
_EMPTY_NAME = f"{_ESCAPED_NAME_PREFIX}__HIVE_DEFAULT_PARTITION__"
# Commit markers and checksum files that Spark writes alongside its output.
_METADATA_FILE_PATTERN = re.compile(
    r"(\A|/)(_SUCCESS|_(started|committed)_[^/]*|\.[^/]*\.crc)\Z"
)
_HIDDEN_FOLDER_PATTERN = re.compile(r"(\A|/)[_.][^/]*/")
_UNSAFE_NAME_PATTERN = re.compile(r"\0|(\A|/)(\.{0,2}(/|\Z)|file_name=|first_line=)")
# Placeholder for a missing line in a restored archive part; this byte never occurs in valid UTF-8.
_GAP_MARKER = "X'FF'"
_SCHEME_AND_HOST_PATTERN = r"^[^/]*:(//[^/]*)?"
_GLOB_SUFFIX_PATTERN = r"/[^/]*[*?\[{].*"
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_REPARTITION_CHUNK_LINES = 32
_MAX_NAME_LENGTH = 255
_BUFFER_BYTES = 1 << 22


class _FileInfo(NamedTuple):
    name: str
    uri: str
    n_bytes: int

    @property
    def suits_spark(self) -> bool:
        """Whether Spark's built-in reader can read this file.

        Spark skips names starting with ``_`` or ``.``, and colons break Hadoop's checksum handling.
        """
        return not re.search(r"\A[_.]|:", self.uri.rpartition("/")[2])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a text file, a folder of text files, or a ``.parquet`` archive of lines."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(LINES_SCHEMA).parquet(path).distinct()
    return read_text_files(spark, path)


def list_file_names(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_name`` of every file that ``read_lines`` reads, including empty files."""
    if path.rstrip("/").endswith(".parquet"):
        return (
            spark.read.schema(LINES_SCHEMA).parquet(path).select("file_name").distinct()
        )
    return create_local_table(
        spark, {(file.name,) for file in _list_files(spark, path)}, "file_name STRING"
    )


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a file, folder or glob pattern, using relative paths as file names.

    Line feed is the only line separator. All files are read except Spark's metadata files and
    files in subfolders starting with ``_`` or ``.``; skipping the latter logs a warning.
    """
    files = _list_files(spark, path)
    fallback_files = [file for file in files if not file.suits_spark]
    if files and fallback_files == files:
        return _read_in_tasks(spark, fallback_files)
    lines = _read_splits(spark, path, sum(file.n_bytes for file in files))
    return (
        lines.union(_read_in_tasks(spark, fallback_files)) if fallback_files else lines
    )


def write_text_files(
    lines: DataFrame,
    folder: str,
    part_lines: int | None = None,
    *,
    names: DataFrame | None = None,
) -> None:
    """Write each file to ``<folder>/<file_name>`` in line order, overwriting any existing file.

    Files listed in the single-column DataFrame ``names`` are created even if they have no lines.
    """
    _write_files(lines, folder, part_lines, names, _escape_file_name)


def write_text_file(lines: DataFrame, path: str) -> None:
    """Write the lines of a single file to ``path``, ignoring their ``file_name``."""
    folder, _, name = filesystem.qualify_path(lines.sparkSession, path).rpartition("/")
    names = create_local_table(lines.sparkSession, [(name,)], "file_name STRING")
    _write_files(lines.withColumn("file_name", F.lit(name)), folder, None, names, str)


def restore_archive(lines: DataFrame, part_lines: int | None = None) -> str:
    """Unpack an archive of lines into a new folder for ``read_text_files`` and return its path.

    Each range of ``part_lines`` line numbers is written to one text file, regardless of gaps.
    Rows are deduplicated and line numbers are preserved.
    """
    spark = lines.sparkSession
    folder = new_scratch_path(spark, "restored")
    part_lines = part_lines or settings.chunk_lines(spark)
    chunk_window = "OVER (PARTITION BY file_name, chunk ORDER BY line_no)"
    gap_markers = f"unhex(repeat(hex({_GAP_MARKER}) || '0A', CAST(step - 1 AS INT)))"
    value = f"CAST({gap_markers} || CAST(coalesce(line_text, '') AS BINARY) AS STRING) AS value"
    (
        lines.select(
            *LINE_KEY, "line_text", F.expr(f"(line_no - 1) DIV {part_lines} AS chunk")
        )
        .repartition(settings.shuffle_partitions(spark), "file_name", "chunk")
        .withColumn(
            "step", F.expr(f"coalesce(line_no - lag(line_no) {chunk_window}, 1)")
        )
        .withColumn(
            "first_line", F.expr(f"lpad(string(min(line_no) {chunk_window}), 19, '0')")
        )
        .where("step > 0")
        .sortWithinPartitions("file_name", "first_line", "line_no")
        .selectExpr("file_name", "first_line", value)
        .write.partitionBy("file_name", "first_line")
        .option("maxRecordsPerFile", 0)
        .text(folder)
    )
    return folder


def _list_files(spark: SparkSession, path: str) -> list[_FileInfo]:
    root = re.sub(_GLOB_SUFFIX_PATTERN, "", filesystem.qualify_path(spark, path))
    files = []
    skipped = []
    for uri, n_bytes in filesystem.list_files_recursive(spark, path):
        name = (
            re.sub(_PART_SUFFIX_PATTERN, "", uri[len(root) :])[1:]
            or root.rpartition("/")[2]
        )
        if _METADATA_FILE_PATTERN.search(uri):
            continue
        if _HIDDEN_FOLDER_PATTERN.search(name):
            skipped.append(name)
            continue
        if name.startswith(_ESCAPED_NAME_PREFIX):
            name = (
                ""
                if name == _EMPTY_NAME
                else unquote(name.removeprefix(_ESCAPED_NAME_PREFIX))
            )
        files.append(_FileInfo(name, uri, n_bytes))
    if skipped:
        logger.warning(
            "%d file(s) in hidden folders are not read: %s", len(skipped), skipped[:10]
        )
    return files


def _read_in_tasks(spark: SparkSession, files: list[_FileInfo]) -> DataFrame:
    """Read each file in a single task using a buffered PyArrow stream."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (
            _FileInfo(**row) for batch in batches for row in batch.to_pylist()
        ):
            (fs, path), line_no = filesystem.get_arrow_filesystem(file.uri), 1
            with io.BufferedReader(fs.open_input_stream(path)) as stream:
                while lines := stream.readlines(_BUFFER_BYTES):
                    texts = [
                        line.removesuffix(b"\n").decode(errors="replace")
                        for line in lines
                    ]
                    columns = [
                        [file.name] * len(texts),
                        range(line_no, line_no + len(texts)),
                        texts,
                    ]
                    yield pa.record_batch(
                        list(map(pa.array, columns)), [*LINE_KEY, "line_text"]
                    )
                    line_no += len(texts)

    files_df = create_local_table(
        spark, files, "name STRING, uri STRING, n_bytes BIGINT"
    )
    return files_df.mapInArrow(read_files, LINES_SCHEMA)


def _read_splits(spark: SparkSession, path: str, n_bytes: int) -> DataFrame:
    """Read lines and number them by position in the split plus the line count of earlier splits.

    Large inputs are scanned twice to avoid a shuffle; small inputs are read once and repartitioned
    across all cores.
    """
    parallelism = spark.sparkContext.defaultParallelism
    scan = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    scan = scan.where("NOT contains(_metadata.file_name, ':')").selectExpr(
        "value",
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS split",
        "_metadata.file_size AS file_size",
        "monotonically_increasing_id() AS id",
    )
    if n_bytes < settings.spread_bytes(spark):
        scan = materialize(
            scan.repartition(parallelism, F.expr(f"id DIV {_REPARTITION_CHUNK_LINES}"))
        )
    elif spark.conf.get(_MIN_PARTITIONS_KEY, None) is None:
        # By default, splits depend on the executor count, which may change between the two scans.
        spark.conf.set(_MIN_PARTITIONS_KEY, str(parallelism))
    splits = materialize(_describe_splits(scan, filesystem.qualify_path(spark, path)))
    scan = scan.where(
        f"NOT (CAST(value AS BINARY) = {_GAP_MARKER} AND uri RLIKE r'{_PART_SUFFIX_PATTERN}')"
    )
    return join_lookup(
        scan, splits, ["uri", "split"], "left", spread_by=["id"]
    ).selectExpr(
        "file_name",
        """IF(id - first_id BETWEEN 0 AND n_lines - 1, first_line + id - first_id,
              raise_error(concat(uri, ': the splits changed while it was read'))) AS line_no""",
        "IF(lost_mark AND id = first_id, concat('\N{BYTE ORDER MARK}', value), value) AS line_text",
    )


def _describe_splits(scan: DataFrame, root: str) -> DataFrame:
    root = re.sub(_GLOB_SUFFIX_PATTERN, "", re.sub(_SCHEME_AND_HOST_PATTERN, "", root))
    splits = scan.groupBy("uri", "split", "file_size").agg(
        F.expr("count(*) AS n_lines"),
        F.expr("min(id) AS first_id"),
        F.expr("sum(octet_length(value) + 1) AS n_bytes"),
    )
    file_path = _unescape_sql(f"regexp_replace(uri, r'{_SCHEME_AND_HOST_PATTERN}', '')")
    relative_path = f"substring({file_path}, {len(root) + 1})"
    named_splits = splits.withColumns(
        {
            "root_name": F.lit(root.rpartition("/")[2]),
            "name": F.expr(
                f"substring(regexp_replace({relative_path}, r'{_PART_SUFFIX_PATTERN}', ''), 2)"
            ),
            "part_start": F.expr(
                f"regexp_extract({relative_path}, r'{_PART_SUFFIX_PATTERN}', 1)"
            ),
        }
    ).withColumn("name", F.expr("IF(name = '', root_name, name)"))
    # Spark silently strips a byte order mark (BOM). Detect it by comparing the file size with the
    # bytes read, so that it can be restored and validation sees the original file contents.
    return named_splits.selectExpr(
        "uri",
        "split",
        "first_id",
        "n_lines",
        f"""CASE WHEN NOT startswith(name, '{_ESCAPED_NAME_PREFIX}') THEN name
                 WHEN name = '{_EMPTY_NAME}' THEN ''
                 ELSE coalesce({_unescape_sql(f"substring(name, {len(_ESCAPED_NAME_PREFIX) + 1})")}, name)
            END AS file_name""",
        """coalesce(try_cast(part_start AS BIGINT), 1)
           + sum(n_lines) OVER (PARTITION BY uri ORDER BY split) - n_lines AS first_line""",
        r"""split = 0 AND NOT uri RLIKE r'\.(gz|bz2|zst|zstd|lz4|snappy|deflate)\z'
            AND file_size - sum(n_bytes) OVER (PARTITION BY uri) IN (2, 3) AS lost_mark""",
    )


def _unescape_sql(expr: str) -> str:
    return f"try_url_decode(replace({expr}, '+', '%2B'))"


def _escape_file_name(name: str) -> str:
    """Escape a name that allows path traversal, is an invalid path, or could not be read back."""
    valid_length = all(
        len(segment.encode()) <= _MAX_NAME_LENGTH for segment in name.split("/")
    )
    if valid_length and not any(
        pattern.search(name)
        for pattern in (
            _UNSAFE_NAME_PATTERN,
            _HIDDEN_FOLDER_PATTERN,
            _METADATA_FILE_PATTERN,
        )
    ):
        return name
    escaped = _ESCAPED_NAME_PREFIX + quote(name, safe="")
    if len(escaped) > _MAX_NAME_LENGTH:
        return _ESCAPED_NAME_PREFIX + hashlib.sha256(name.encode()).hexdigest()
    return escaped


def _write_files(
    lines: DataFrame,
    folder: str,
    part_lines: int | None,
    names: DataFrame | None,
    escape_name: Callable[[str], str],
) -> None:
    """Write files to unique staging paths per task attempt and commit each with a single rename."""
    spark = lines.sparkSession
    part_lines = part_lines or settings.chunk_lines(spark)
    with filesystem.scratch_folder(
        spark, filesystem.qualify_path(spark, folder)
    ) as scratch:

        def write_part(rows: pa.Table) -> pa.Table:
            fs, root = filesystem.get_arrow_filesystem(scratch)
            texts = rows.sort_by("line_no")["line_text"].to_pylist()
            with fs.open_output_stream(
                part_path := f"{root}/{uuid.uuid4().hex}"
            ) as output:
                output.write("".join(f"{text or ''}\n" for text in texts).encode())
            return rows.select(["file_name", "chunk"])[:1].append_column(
                "part", [[part_path]]
            )

        def concat_parts(parts: pa.Table) -> pa.Table:
            (fs, root), name = (
                filesystem.get_arrow_filesystem(scratch),
                parts["file_name"][0].as_py() or "",
            )
            target_path = f"{root.rpartition('/')[0]}/{escape_name(name)}"
            if fs.get_file_info(target_path).type == FileType.Directory:
                return pa.table({"outcome": ["blocked"], "target": [target_path]})
            with fs.open_output_stream(
                staging_path := f"{root}/{uuid.uuid4().hex}"
            ) as output:
                for part_path in parts.sort_by("chunk")["part"].drop_null().to_pylist():
                    with fs.open_input_stream(part_path) as source:
                        shutil.copyfileobj(source, output, _BUFFER_BYTES)
            fs.create_dir(target_path.rpartition("/")[0])
            fs.move(staging_path, target_path)
            outcome = "written" if escape_name(name) == name else "escaped"
            return pa.table({"outcome": [outcome], "target": [target_path]})

        parts = (
            lines.select(
                *LINE_KEY,
                "line_text",
                F.expr(f"(line_no - 1) DIV {part_lines} AS chunk"),
            )
            .groupBy("file_name", "chunk")
            .applyInArrow(write_part, "file_name STRING, chunk BIGINT, part STRING")
        )
        if names is not None:
            parts = parts.unionByName(
                names.toDF("file_name").distinct(), allowMissingColumns=True
            )
        files = parts.groupBy("file_name").applyInArrow(
            concat_parts, "outcome STRING, target STRING"
        )
        outcomes = files.groupBy("outcome").agg(F.count("*"), F.min("target")).collect()
    for outcome, count, example_path in outcomes:
        if outcome == "blocked":
            raise IsADirectoryError(example_path)
        if outcome == "escaped":
            logger.warning(
                "%d file(s) are stored under escaped names, such as %s",
                count,
                example_path,
            )
