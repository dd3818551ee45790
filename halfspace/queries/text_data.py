"""Reading, validating, splitting and writing sparse text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfspace.jobs.split import split_files
from halfspace.plans.workspace import new_scratch_path
from halfspace.queries import inputs
from halfspace.queries.inputs import TOKENS_SQL, integer_sql, number_sql
from halfspace.sources import sparse_text
from halfspace.sources.tables import table_path, write_table
from halfspace.sources.text_files import LINE_KEY, read_text_files

_AS_ARRAYS = ("label AS line_label", "features.idx AS indices", "features.val AS vals")

PARSED_LINES_SQL = f"""
lines AS (SELECT DISTINCT * FROM example_lines),
items AS (
    SELECT file_name, line_no, token_no,
           IF(token_no > 1 AND contains(word, ':'),
              {integer_sql("split_part(word, ':', 1)")}, NULL) AS idx,
           {number_sql("IF(token_no = 1, word, substr(word, strpos(word, ':') + 1))")} AS val
    FROM (SELECT *, unnest({TOKENS_SQL}) AS word,
                 generate_subscripts({TOKENS_SQL}, 1) AS token_no FROM lines)),
faults AS (
    SELECT *, CASE WHEN token_no = 1 THEN IF(val IS NULL, 'bad_label', NULL)
                   WHEN idx IS NULL THEN 'bad_index'
                   WHEN idx <= 0 OR descends THEN 'not_ascending'
                   WHEN val IS NULL THEN 'bad_value' END AS reason
    FROM (SELECT *, coalesce(idx <= lag(idx) OVER (PARTITION BY file_name, line_no
                                                   ORDER BY token_no), false) AS descends
          FROM items)),
parsed AS (
    SELECT file_name, line_no, line_text, written_at,
           max(val) FILTER (token_no = 1) AS line_label,
           coalesce(list(idx ORDER BY token_no) FILTER (token_no > 1), []) AS indices,
           coalesce(list(val ORDER BY token_no) FILTER (token_no > 1), []) AS vals,
           IF(count(token_no) = 0, 'empty_line',
              arg_min(reason, token_no) FILTER (reason IS NOT NULL)) AS fault,
           min(token_no) FILTER (reason IS NOT NULL) AS fault_at,
           count(val) = count(*) AND count(idx) = count(*) - 1 AS readable,
           NOT bool_or(descends) AS ascending,
           coalesce(min(idx), 1) AS lowest
    FROM lines LEFT JOIN faults USING (file_name, line_no)
    GROUP BY file_name, line_no, line_text, written_at)"""


def read_examples_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load valid lines from the text files into a table and quarantine malformed lines."""
    lines = read_text_files(spark, inputs.restore_example_files(spark, sf_dir))
    return sparse_text.ingest_lines(lines).instances.selectExpr(*LINE_KEY, *_AS_ARRAYS)


READ_EXAMPLES_STRICT_SQL = f"""
WITH {PARSED_LINES_SQL}
SELECT file_name, line_no, line_label, indices, vals FROM parsed WHERE fault IS NULL"""


def read_examples_lenient(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load lines, allowing unsorted or duplicate indices and keeping the last value per index."""
    result = sparse_text.ingest_lines(
        inputs.example_lines(spark, sf_dir), dialect="lenient"
    )
    return result.instances.selectExpr(*LINE_KEY, *_AS_ARRAYS)


READ_EXAMPLES_LENIENT_SQL = f"""
WITH {PARSED_LINES_SQL},
last_values AS (
    SELECT file_name, line_no, idx, arg_max(val, token_no) AS val
    FROM items WHERE token_no > 1 GROUP BY ALL)
SELECT file_name, line_no, line_label,
       coalesce(list(idx ORDER BY idx) FILTER (val != 0), []) AS indices,
       coalesce(list(val ORDER BY idx) FILTER (val != 0), []) AS vals
FROM parsed LEFT JOIN last_values USING (file_name, line_no)
WHERE readable AND lowest > 0
GROUP BY file_name, line_no, line_label"""


def read_examples_auto_base(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load files with zero- or one-based feature indices and normalize them to one-based."""
    result = sparse_text.ingest_lines(
        inputs.example_lines(spark, sf_dir), dialect="auto_base"
    )
    return result.instances.selectExpr(*LINE_KEY, "index_shift", *_AS_ARRAYS)


READ_EXAMPLES_AUTO_BASE_SQL = f"""
WITH {PARSED_LINES_SQL}
SELECT file_name, line_no, index_shift, line_label,
       list_transform(indices, lambda i: i::BIGINT + index_shift) AS indices, vals
FROM (SELECT *, (min(lowest) OVER (PARTITION BY file_name) = 0)::INT AS index_shift
      FROM parsed WHERE readable AND ascending AND lowest >= 0)"""


def reject_malformed_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a quarantine table with the first parse error in each malformed line."""
    rejected = sparse_text.find_malformed_lines(
        inputs.load_example_lines_with_duplicates(spark, sf_dir)
    )
    return write_table(rejected, new_scratch_path(spark, "quarantine"))


REJECT_MALFORMED_LINES_SQL = f"""
WITH {PARSED_LINES_SQL}
SELECT file_name, line_no, fault AS reason, fault_at::INT AS token_no, line_text
FROM parsed WHERE fault IS NOT NULL"""


def text_file_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each file before training: size, maximum feature index and first malformed line."""
    return sparse_text.summarize_files(
        inputs.load_example_lines_with_duplicates(spark, sf_dir)
    )


TEXT_FILE_REPORT_SQL = f"""
WITH {PARSED_LINES_SQL}
SELECT file_name, count(*) AS n_lines, count(*) - count(fault) AS n_instances,
       count(fault) AS n_bad, min(line_no) FILTER (fault IS NOT NULL) AS first_bad_line,
       coalesce(sum(len(indices)) FILTER (fault IS NULL), 0)::BIGINT AS n_entries,
       coalesce(max(list_max(indices)) FILTER (fault IS NULL), 0) AS max_idx
FROM parsed GROUP BY file_name"""


def split_into_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split all lines into 12 contiguous text shards."""
    return split_files(
        spark,
        table_path(sf_dir, "example_lines"),
        12,
        new_scratch_path(spark, "shards"),
    )


SPLIT_INTO_SHARDS_SQL = """
SELECT file_name, line_no, (r // m)::INT AS shard, r % m + 1 AS shard_line_no,
       coalesce(line_text, '') AS line_text
FROM (SELECT *, row_number() OVER (ORDER BY file_name, line_no) - 1 AS r,
             (count(*) OVER () + 11) // 12 AS m
      FROM (SELECT DISTINCT file_name, line_no, line_text FROM example_lines))"""


def write_examples_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the examples that have a response as sparse text, in ``row_id`` order."""
    instances = inputs.load_labelled_examples(spark, sf_dir, "response")
    return sparse_text.write_instances(
        instances, new_scratch_path(spark, "text"), ["row_id"]
    )
