"""Summarize stored models and convert them to and from single-row records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfspace.functions.prediction import (
    HAS_PROBABILITIES,
    N_SLOTS,
    N_VECTORS,
    SOLVER_NAME,
)
from halfspace.models import HEADER_COLUMNS, Models


def compute_weight_norms(models: Models) -> DataFrame:
    """Return the headers with ``n_nonzero``, ``norm1`` and ``sq_norm`` of each model's weights."""
    norms = models.weights.groupBy(models.key).agg(
        F.expr("count_if(w != 0) AS n_nonzero"),
        F.expr("sum(abs(w)) AS norm1"),
        F.expr("sum(w * w) AS sq_norm"),
    )
    joined = models.headers.join(norms, models.key, "left")
    return joined.fillna(0, ["n_nonzero", "norm1", "sq_norm"])


def describe(models: Models) -> DataFrame:
    """Summarize each model's solver, shape, sparsity, norms and support for probabilities."""
    return compute_weight_norms(models).selectExpr(
        models.key,
        f"{SOLVER_NAME} AS solver_name",
        f"{N_VECTORS} AS n_vectors",
        f"CAST({N_SLOTS} AS INT) AS n_slots",
        f"{HAS_PROBABILITIES} AS has_probabilities",
        "n_nonzero",
        "norm1",
        "sqrt(sq_norm) AS norm2",
    )


def get_labelled_weights(models: Models) -> DataFrame:
    """Return the stored weights with their vector's ``class_label`` and an ``is_bias`` flag."""
    return models.weights_with("class_labels", "nr_feature").selectExpr(
        models.key,
        "class_pos",
        "idx",
        "get(class_labels, class_pos) AS class_label",
        "idx > nr_feature AS is_bias",
        "w",
    )


def get_top_weights(models: Models, top_k: int) -> DataFrame:
    """Return the ``top_k`` features of each vector by absolute weight.

    Each task preselects its local top-k before the shuffle.
    """
    window_spec = f"PARTITION BY {models.key}, class_pos ORDER BY abs(w) DESC, idx"
    return (
        get_labelled_weights(models)
        .where("w != 0 AND NOT is_bias")
        .withColumn("weight_rank", F.expr(f"row_number() OVER ({window_spec})"))
        .where(f"weight_rank <= {top_k}")
        .select(models.key, "class_pos", "weight_rank", "class_label", "idx", "w")
    )


def to_records(models: Models) -> DataFrame:
    """Convert each model to a single row, with one dense array per vector in ``weights``."""
    weight_arrays = (
        models.dense_weights()
        .groupBy(models.key, "class_pos")
        .agg(F.expr("sort_array(collect_list(struct(idx, w))).w AS vector"))
        .groupBy(models.key)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(class_pos, vector))).vector AS weights"
            )
        )
    )
    return models.headers.join(weight_arrays, models.key).select(
        models.key,
        "solver",
        "nr_class",
        "nr_feature",
        "bias",
        "class_labels",
        "weights",
    )


def from_records(records: DataFrame, key: str) -> Models:
    """Rebuild the model headers and non-zero weights from the output of ``to_records``."""
    weights = (
        records.selectExpr(key, "posexplode(weights) AS (class_pos, vector)")
        .selectExpr(key, "class_pos", "posexplode(vector) AS (before, w)")
        .where("w != 0")
        .selectExpr(key, "class_pos", "before + 1 AS idx", "w")
    )
    return Models(records.drop("weights"), weights, key)


def find_differing_models(left: Models, right: Models) -> DataFrame:
    """Return the keys of models whose header or non-zero weights differ between the inputs."""

    def to_signed_rows(models: Models, sign: int) -> DataFrame:
        headers = models.headers.select(models.key, *HEADER_COLUMNS)
        weights = models.weights.where("w != 0").select(
            models.key, "class_pos", "idx", "w"
        )
        rows = headers.unionByName(weights, allowMissingColumns=True)
        return rows.withColumn("side", F.lit(sign))

    combined = to_signed_rows(left, 1).union(to_signed_rows(right, -1))
    count_diffs = combined.groupBy(*combined.columns[:-1]).agg(
        F.sum("side").alias("balance")
    )
    return count_diffs.where("balance != 0").select(left.key).distinct()
