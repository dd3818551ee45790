"""Preparing and profiling training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfspace.operators import cells, classes, instances, splits
from halfspace.options import TrainOptions
from halfspace.plans.workspace import new_scratch_path
from halfspace.sources.tables import load_table, write_table

CLASS_WEIGHTING = "-c 10 -w1 2 -w2 5 -w3 2 -w9 3"

CELLS_SQL = """
cells AS (
    SELECT feature_id, row_id, coalesce(sum(val), 0) AS val FROM feature_cells GROUP BY ALL)"""

ENTRIES_SQL = (
    "entries AS (SELECT row_id, unnest(features, recursive := true) FROM examples)"
)


def dense_to_sparse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert dense embeddings to sparse instances."""
    return instances.sparsify(
        load_table(spark, sf_dir, "embeddings"), "embedding"
    ).selectExpr(
        "vec_id",
        "label",
        "features.idx AS indices",
        "features.val AS vals",
        "coalesce(array_max(features.idx), 0) AS max_idx",
    )


DENSE_TO_SPARSE_SQL = """
SELECT vec_id, label, indices, list_transform(indices, lambda i: embedding[i]::DOUBLE) AS vals,
       coalesce(indices[-1], 0) AS max_idx
FROM (SELECT *, list_filter(range(1, coalesce(len(embedding), 0) + 1),
                 lambda i: embedding[i] != 0 AND isfinite(embedding[i]))::INT[] AS indices
      FROM embeddings)"""


def columns_to_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assemble instances from feature columns and write unmatched cells to a separate table."""
    feature_cells = load_table(spark, sf_dir, "feature_cells")
    examples = load_table(spark, sf_dir, "examples").select("row_id", "binary_label")
    write_table(
        cells.unknown_instances(feature_cells, examples),
        new_scratch_path(spark, "unknown-instances"),
    )
    return cells.assemble(feature_cells, examples).selectExpr(
        "row_id", "binary_label", "features.idx AS feature_ids", "features.val AS vals"
    )


COLUMNS_TO_EXAMPLES_SQL = f"""
WITH {CELLS_SQL}
SELECT row_id, binary_label,
       coalesce(list(feature_id ORDER BY feature_id) FILTER (val != 0), []) AS feature_ids,
       coalesce(list(val ORDER BY feature_id) FILTER (val != 0), []) AS vals
FROM examples LEFT JOIN cells USING (row_id) GROUP BY row_id, binary_label"""


def problem_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the dimensions of the training problem."""
    return instances.compute_dimensions(load_table(spark, sf_dir, "examples"))


PROBLEM_SUMMARY_SQL = f"""
WITH {ENTRIES_SQL}
SELECT count(*) AS n_rows, count(*) FILTER (len(features) = 0) AS n_empty,
       (SELECT count(*) FROM entries) AS n_entries,
       coalesce(max(len(features)), 0)::INT AS max_row_entries,
       (SELECT coalesce(max(idx), 0) FROM entries) AS nr_feature,
       (SELECT count(DISTINCT idx) FROM entries) AS n_used,
       (SELECT coalesce(max(idx), 0)::BIGINT + 1 FROM entries) AS n_slots
FROM examples"""


def examples_to_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append a bias feature of 1 and explode the instances into matrix entries."""
    return instances.to_cells(load_table(spark, sf_dir, "examples"), "row_id", bias=1.0)


EXAMPLES_TO_CELLS_SQL = f"""
WITH {ENTRIES_SQL}
SELECT *, false AS is_bias FROM entries
UNION ALL
SELECT row_id, (SELECT coalesce(max(idx), 0) + 1 FROM entries), 1, true FROM examples"""


def class_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each class's row count, sorted and first-seen positions, and stopping tolerance."""
    return classes.describe_classes(
        load_table(spark, sf_dir, "examples"), "class_label", "row_id"
    )


CLASS_TABLE_SQL = """
WITH sizes AS (
    SELECT class_label, count(*) AS n_rows, sum(count(*)) OVER () AS l,
           IF(count(*) OVER () = 2 AND bool_and(class_label IN (-1, 1)) OVER (),
              -class_label, min(row_id)) AS appears
    FROM examples WHERE class_label IS NOT NULL GROUP BY class_label)
SELECT class_label, n_rows, (row_number() OVER (ORDER BY class_label) - 1)::INT AS sorted_pos,
       (row_number() OVER (ORDER BY appears) - 1)::INT AS first_seen_pos,
       (sum(n_rows) OVER (ORDER BY appears) - n_rows)::BIGINT AS class_start,
       0.01::DOUBLE * greatest(least(n_rows, l - n_rows), 1) / l AS stop_tolerance
FROM sizes"""


def group_rows_by_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode the labels and assign each instance its position in a stable sort by class."""
    return classes.group_by_class(
        load_table(spark, sf_dir, "examples"), "class_label", "row_id"
    )


GROUP_ROWS_BY_CLASS_SQL = """
SELECT row_id, class_label, (dense_rank() OVER (ORDER BY class_label) - 1)::INT AS class_pos,
       row_number() OVER (ORDER BY class_label, row_id) - 1 AS grouped_pos
FROM examples WHERE class_label IS NOT NULL"""


def one_vs_rest_costs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each instance's target and cost for every one-vs-rest problem."""
    examples = load_table(spark, sf_dir, "examples")
    options = TrainOptions.parse(CLASS_WEIGHTING)
    return classes.build_binary_targets(examples, "class_label", "row_id", options)


ONE_VS_REST_COSTS_SQL = """
WITH weighted AS (
    SELECT row_id, class_label, list_sort(list(DISTINCT class_label) OVER ()) AS labels,
           CASE class_label WHEN 1 THEN 2 WHEN 2 THEN 5 WHEN 3 THEN 2 WHEN 9 THEN 3 ELSE 1 END AS f
    FROM examples WHERE class_label IS NOT NULL)
SELECT positive_label, row_id, IF(class_label = positive_label, 1, -1) AS y,
       10::DOUBLE * IF(class_label = positive_label OR len(labels) = 2, f, 1) AS row_cost
FROM (SELECT *, unnest(IF(len(labels) = 2, labels[1:1], labels)) AS positive_label FROM weighted)"""


def transpose_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the instance matrix in column-major order, with each entry's global position."""
    entries = instances.transpose(load_table(spark, sf_dir, "examples"), "row_id")
    return entries.select("idx", "row_id", "row_no", "val", "entry_pos", "column_start")


TRANSPOSE_EXAMPLES_SQL = f"""
WITH {ENTRIES_SQL}
SELECT idx, row_id, row_no, val, row_number() OVER (ORDER BY idx, row_id) - 1 AS entry_pos,
       rank() OVER (ORDER BY idx) - 1 AS column_start
FROM entries
JOIN (SELECT row_id, row_number() OVER (ORDER BY row_id) AS row_no FROM examples) USING (row_id)"""


def instance_norms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-instance norms to help detect unscaled rows."""
    return instances.compute_row_norms(load_table(spark, sf_dir, "examples"), "row_id")


INSTANCE_NORMS_SQL = f"""
WITH {ENTRIES_SQL}
SELECT row_id, (count(*) FILTER (val != 0))::INT AS n_nonzero,
       coalesce(sum(val * val), 0) AS sq_norm, coalesce(sum(abs(val)), 0) AS norm1,
       coalesce(max(abs(val)), 0) AS norm_inf
FROM examples LEFT JOIN entries USING (row_id) GROUP BY row_id"""


def feature_norms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute wide feature column norms, unweighted and weighted by class costs of 50 and 10."""
    labelled = load_table(spark, sf_dir, "examples").where("binary_label IS NOT NULL")
    costs = labelled.selectExpr("row_id", "IF(binary_label = 1, 50D, 10D) AS row_cost")
    return cells.column_norms(load_table(spark, sf_dir, "feature_cells"), costs)


FEATURE_NORMS_SQL = f"""
WITH {CELLS_SQL}
SELECT feature_id, count(*) AS n_cells, sum(val * val) AS sq_norm,
       sum(val * val * IF(binary_label = 1, 50, 10)) AS cost_sq_norm
FROM cells JOIN examples USING (row_id)
WHERE val != 0 AND binary_label IS NOT NULL GROUP BY feature_id"""


def shuffle_into_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shuffle the instances with a fixed seed and split them into five folds."""
    row_ids = load_table(spark, sf_dir, "examples").select("row_id")
    return splits.cut_into_folds(
        *splits.shuffle(row_ids, ["row_id"], seed=1), n_folds=5
    )


def dense_feature_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map hashed feature IDs to consecutive indices and write the mapping table."""
    feature_cells = load_table(spark, sf_dir, "feature_cells")
    feature_index = write_table(
        cells.feature_index(feature_cells), new_scratch_path(spark, "feature-index")
    )
    return cells.reindex(feature_cells, feature_index)


DENSE_FEATURE_INDEX_SQL = f"""
WITH {CELLS_SQL}
SELECT feature_id, row_id, dense_rank() OVER (ORDER BY feature_id) AS idx, val FROM cells"""


def approx_feature_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate, per origin, the number of weights in a model trained on the wide features."""
    feature_cells, examples = (
        load_table(spark, sf_dir, name) for name in ("feature_cells", "examples")
    )
    return cells.estimate_feature_counts(feature_cells, examples, "origin")
