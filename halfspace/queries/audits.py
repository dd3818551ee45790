"""Queries that audit the stored models against the current examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfspace.models import Models
from halfspace.operators import audit
from halfspace.plans.workspace import new_scratch_path
from halfspace.queries.inputs import SHAPED_MODELS_SQL, load_stored_models
from halfspace.queries.scoring import PREDICTED_SQL
from halfspace.solvers import solver_condition
from halfspace.sources.tables import load_table, write_table

SCORED_EXAMPLES_SQL = f"""
{SHAPED_MODELS_SQL},
tasks AS (
    SELECT row_id, features, unnest(['binary', 'multiclass', 'regression']) AS task,
           unnest([binary_label, class_label, response]) AS label
    FROM examples),
seen AS (
    SELECT x.*, coalesce(w, 0) AS w
    FROM (SELECT model_id, class_pos, row_id, label, unnest(list_append(
                     list_filter(features, lambda f: f.idx <= nr_feature),
                     {{'idx': nr_feature + 1, 'val': greatest(bias, 0)}}), recursive := true)
          FROM tasks JOIN vectors USING (task) WHERE label IS NOT NULL) x
    LEFT JOIN model_weights USING (model_id, class_pos, idx)),
decisions AS (
    SELECT model_id, class_pos, row_id, label, sum(val * w ORDER BY idx) AS z,
           sum(val * sign(w)) AS along
    FROM seen GROUP BY ALL),
targets AS (
    SELECT *, IF(solver > 10, label, IF(label = class_labels[class_pos + 1], 1, -1)) AS y,
           greatest(IF(solver > 10, abs(z - y) - tube_p, 1 - y * z), 0) AS miss,
           max(z) OVER (PARTITION BY model_id, row_id ROWS BETWEEN UNBOUNDED PRECEDING
                        AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS rival
    FROM decisions JOIN models USING (model_id)
    WHERE solver > 10 OR list_contains(class_labels, label)),
terms AS (
    SELECT *,
           CASE WHEN solver IN (0, 6, 7) THEN greatest(-y * z, 0) + ln(1 + exp(-abs(z)))
                WHEN solver = 4 THEN IF(y = 1, greatest(1 + rival - z, 0), 0)
                WHEN solver IN (3, 13) THEN miss ELSE miss * miss END AS loss,
           CASE WHEN solver IN (0, 6, 7) THEN -y / (1 + exp(y * z))
                WHEN solver > 10 THEN 2 * sign(z - y) * miss ELSE -2 * y * miss END AS d,
           IF(solver IN (0, 6, 7), 1 / (2 + exp(z) + exp(-z)), 2 * sign(miss)) AS h
    FROM targets),
slot_sums AS (
    SELECT model_id, class_pos, idx, sum(cost_c * d * val) AS g, sum(cost_c * h * along * val) AS hs
    FROM terms JOIN seen USING (model_id, class_pos, row_id) GROUP BY ALL),
objectives AS (
    SELECT model_id, count(DISTINCT row_id) AS n_rows, penalty,
           coalesce(sum(cost_c * terms.loss), 0) AS loss
    FROM (SELECT model_id, sum(IF(solver IN (5, 6), abs(w), w * w / 2)) AS penalty
          FROM slots GROUP BY ALL)
    LEFT JOIN terms USING (model_id) GROUP BY ALL)"""

CLASSIFIER_MULTIPLIERS_SQL = """
    SELECT model_id, class_pos, row_id,
           CASE WHEN solver IN (0, 7) THEN cost_c / (1 + exp(y * z))
                WHEN solver = 3 THEN cost_c * sign(miss) ELSE 2 * cost_c * miss END AS a,
           a * y AS coefficient,
           CASE WHEN solver IN (0, 7) THEN cost_c * ln(cost_c) - a * ln(greatest(a, 1e-300))
                                           - (cost_c - a) * ln(greatest(cost_c - a, 1e-300))
                WHEN solver = 3 THEN a ELSE a - a * a / (4 * cost_c) END AS t
    FROM targets JOIN chosen USING (model_id)"""

DUALITY_GAPS_SQL = """
norms AS (
    SELECT model_id, sum(total * total) / 2 AS half_square
    FROM (SELECT model_id, class_pos, idx, sum(coefficient * val) AS total
          FROM duals JOIN seen USING (model_id, class_pos, row_id) GROUP BY ALL) GROUP BY ALL)
SELECT model_id, penalty + objectives.loss AS primal_value,
       coalesce(sum(t) - half_square, 0) AS dual_value, primal_value - dual_value AS gap,
       count(*) FILTER (coefficient != 0) AS n_support
FROM chosen JOIN objectives USING (model_id)
LEFT JOIN duals USING (model_id) LEFT JOIN norms USING (model_id)
GROUP BY model_id, penalty, objectives.loss, half_square"""


def compare_models_on_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all examples with every model, and rank the models within each task."""
    return audit.rank_models(*_load_examples_and_models(spark, sf_dir))


COMPARE_MODELS_ON_EXAMPLES_SQL = f"""
WITH {SCORED_EXAMPLES_SQL}
SELECT model_id, task, count(*) AS n_rows,
       avg(IF(solver > 10, (predicted - label) ** 2, (predicted != label)::INT)) AS mean_error,
       (row_number() OVER (PARTITION BY task ORDER BY mean_error, model_id))::INT AS task_rank
FROM (SELECT *, {PREDICTED_SQL}
      FROM (SELECT model_id, row_id, label, list(z ORDER BY class_pos) AS z
            FROM decisions GROUP BY ALL) JOIN models USING (model_id))
GROUP BY model_id, task"""


def approx_margin_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate margin quantiles for each binary classifier."""
    return audit.compute_margin_quantiles(
        *_load_examples_and_models(spark, sf_dir), (1, 5, 25, 50, 75, 95, 99)
    )


def margin_violators(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the instances that violate the margin of each support vector classifier."""
    examples, models = _load_examples_and_models(spark, sf_dir)
    svm_models = models.where(
        f"{solver_condition(loss='hinge')} OR {solver_condition(loss='squared_hinge')}"
    )
    return audit.compute_margins(examples, svm_models).where("margin < 1")


MARGIN_VIOLATORS_SQL = f"""
WITH {SCORED_EXAMPLES_SQL}
SELECT model_id, row_id, y * z AS margin, class_labels[IF(z > 0, 1, 2)] != label AS misclassified
FROM targets WHERE task = 'binary' AND solver IN (1, 2, 3, 5) AND y * z < 1"""


def model_objectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each model's training objective on the current examples."""
    return audit.compute_objectives(*_load_examples_and_models(spark, sf_dir))


MODEL_OBJECTIVES_SQL = f"""
WITH {SCORED_EXAMPLES_SQL} SELECT *, penalty + loss AS objective FROM objectives"""


def model_gradients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the gradient for each model with a smooth objective, to show where it is not optimal."""
    gradients = audit.compute_gradients(*_load_examples_and_models(spark, sf_dir))
    return gradients.withColumn("idx", F.col("idx").cast("int"))


MODEL_GRADIENTS_SQL = f"""
WITH {SCORED_EXAMPLES_SQL}
SELECT model_id, class_pos, idx, w + coalesce(g, 0) AS gradient
FROM slots LEFT JOIN slot_sums USING (model_id, class_pos, idx)
WHERE solver IN (0, 1, 2, 7, 11, 12)"""


def hessian_vector_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Multiply the Hessian by ``sign(w)`` for each model with a smooth objective."""
    examples, models = _load_examples_and_models(spark, sf_dir)
    products = audit.compute_hessian_products(
        examples, models, models.weights.withColumn("w", F.sign("w"))
    )
    return products.withColumn("idx", F.col("idx").cast("int"))


HESSIAN_VECTOR_PRODUCTS_SQL = f"""
WITH {SCORED_EXAMPLES_SQL}
SELECT model_id, class_pos, idx, sign(w) + coalesce(hs, 0) AS product
FROM slots LEFT JOIN slot_sums USING (model_id, class_pos, idx)
WHERE solver IN (0, 1, 2, 7, 11, 12)"""


def l1_optimality_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-weight optimality violations of the L1 models, and write their sum and max to a report."""
    output_dir = new_scratch_path(spark, "l1-violations")
    violations = audit.compute_l1_violations(*_load_examples_and_models(spark, sf_dir))
    saved_violations = write_table(violations, f"{output_dir}/slots")
    report = saved_violations.groupBy("model_id", "class_pos").agg(
        F.sum("violation").alias("violation_sum"),
        F.max("violation").alias("violation_max"),
    )
    write_table(report, f"{output_dir}/report")
    return saved_violations


L1_OPTIMALITY_VIOLATIONS_SQL = f"""
WITH {SCORED_EXAMPLES_SQL}
SELECT model_id, class_pos, idx, coalesce(g, 0) AS loss_gradient,
       IF(w = 0, greatest(abs(loss_gradient) - 1, 0), abs(loss_gradient + sign(w))) AS violation
FROM slots LEFT JOIN slot_sums USING (model_id, class_pos, idx)
WHERE solver IN (5, 6) AND (w != 0 OR idx > nr_feature OR g IS NOT NULL)"""


def classifier_duality_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute binary classifiers' duality gaps, which bound suboptimality on the current examples."""
    examples, models = _load_examples_and_models(spark, sf_dir)
    single_vector_models = models.where(
        f"task = 'binary' AND NOT {solver_condition(loss='joint')}"
    )
    return audit.compute_duality_gaps(examples, single_vector_models)


CLASSIFIER_DUALITY_GAPS_SQL = f"""
WITH {SCORED_EXAMPLES_SQL},
chosen AS (SELECT model_id FROM models WHERE task = 'binary' AND solver IN (0, 1, 2, 3, 7)),
duals AS ({CLASSIFIER_MULTIPLIERS_SQL}),
{DUALITY_GAPS_SQL}"""


def regression_duality_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute regression models' duality gaps, which bound suboptimality on the current examples."""
    examples, models = _load_examples_and_models(spark, sf_dir)
    return audit.compute_duality_gaps(examples, models.where("task = 'regression'"))


REGRESSION_DUALITY_GAPS_SQL = f"""
WITH {SCORED_EXAMPLES_SQL},
chosen AS (SELECT model_id FROM models WHERE task = 'regression'),
duals AS (
    SELECT model_id, class_pos, row_id,
           cost_c * sign(y - z) * IF(solver = 13, sign(miss), 2 * miss) AS coefficient,
           y * coefficient - tube_p * abs(coefficient)
               - IF(solver = 13, 0, coefficient * coefficient / (4 * cost_c)) AS t
    FROM targets JOIN chosen USING (model_id)),
{DUALITY_GAPS_SQL}"""


def multiclass_duality_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute duality gaps for one-vs-rest and joint models; ``n_support`` counts all non-zero multipliers."""
    examples, models = _load_examples_and_models(spark, sf_dir)
    multi_vector_models = models.where(
        f"task = 'multiclass' OR {solver_condition(loss='joint')}"
    )
    return audit.compute_duality_gaps(examples, multi_vector_models)


MULTICLASS_DUALITY_GAPS_SQL = f"""
WITH {SCORED_EXAMPLES_SQL},
chosen AS (SELECT model_id FROM shaped WHERE n_vectors > 1 AND solver NOT IN (5, 6)),
contests AS (
    SELECT model_id, row_id, cost_c, max(class_pos) FILTER (y = 1) AS own,
           first(class_pos ORDER BY z DESC, class_pos) FILTER (y = -1) AS best_other
    FROM terms WHERE solver = 4 GROUP BY ALL HAVING max(loss) > 0),
duals AS (
    {CLASSIFIER_MULTIPLIERS_SQL} WHERE solver != 4
    UNION ALL
    SELECT model_id, unnest([own, best_other]), row_id, cost_c, unnest([cost_c, -cost_c]),
           cost_c / 2
    FROM contests),
{DUALITY_GAPS_SQL}"""


def _load_examples_and_models(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, Models]:
    return load_table(spark, folder, "examples", spread=True), load_stored_models(
        spark, folder
    )
