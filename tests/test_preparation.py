"""Tests for fold assignment, approximate aggregates and data preparation operators."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from halfspace.operators import classes, instances
from halfspace.operators.linear_algebra import add_scaled
from halfspace.options import TrainOptions
from halfspace.queries import audits, preparation
from halfspace.sources.tables import create_local_table
from tests.comparison import run_sql

DISTINCT_FEATURES_SQL = """
SELECT origin, count(*) AS n_entries, count(DISTINCT feature_id) AS n_features
FROM feature_cells JOIN examples USING (row_id)
WHERE val != 0 AND origin IS NOT NULL GROUP BY ROLLUP (origin)"""


def test_folds_are_contiguous_ranges_of_random_permutation(spark, tables):
    _, positions, folds = zip(
        *sorted(preparation.shuffle_into_folds(spark, tables).collect())
    )
    n = len(positions)
    assert sorted(positions) == list(range(n))
    assert abs(np.corrcoef(positions, range(n))[0, 1]) < 5 / n**0.5
    assert all(
        f * n // 5 <= position < (f + 1) * n // 5
        for position, f in zip(positions, folds)
    )


def test_approx_feature_counts_are_within_five_percent(spark, tables):
    _check_feature_counts(spark, tables)


def test_approx_feature_counts_without_broadcast(spark, odd_tables, low_limits):
    _check_feature_counts(spark, odd_tables)


def test_approx_margin_quantiles_are_within_rank_tolerance(spark, tables):
    margins = defaultdict(list)
    margins_sql = (
        f"WITH {audits.SCORED_EXAMPLES_SQL} SELECT model_id, y * z AS m FROM targets"
    )
    for row in run_sql(
        f"{margins_sql} WHERE task = 'binary' AND class_pos = 0", tables
    ).to_pylist():
        margins[row["model_id"]].append(row["m"])
    rows = audits.approx_margin_quantiles(spark, tables).collect()
    assert len(rows) == 7 * len(margins)
    for row in rows:
        model_margins = np.sort(margins[row.model_id])
        left, right = np.searchsorted(
            model_margins, [row.margin - 1e-9, row.margin + 1e-9]
        )
        tolerance = 0.001 * len(model_margins) + 1
        assert row.n_rows == len(model_margins) and left < right
        assert (
            left + 1 - tolerance
            <= row.pct * len(model_margins) / 100
            <= right + tolerance
        )


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([1, 2, 4], [(1, 20, 10), (2, 50, 10), (4, 10, 10)]),
        ([2, 3], [(2, 50, 20)]),
        ([3], [(3, 20, 10)]),
    ],
)
def test_negative_class_is_weighted_only_with_two_classes(labels, expected):
    options = TrainOptions.parse(preparation.CLASS_WEIGHTING)
    assert classes.build_binary_problems(labels, options) == expected


def test_positive_label_precedes_negative_regardless_of_input_order(spark):
    df = create_local_table(
        spark, [(1, -1), (2, 1), (3, -1), (4, None)], "n INT, label INT"
    )
    class_stats = sorted(classes.describe_classes(df, "label", "n").collect())
    assert [row[:5] for row in class_stats] == [(-1, 2, 0, 1, 1), (1, 1, 1, 0, 0)]


def test_sparsify_converts_maps_to_sorted_sparse_vectors(spark):
    df = spark.sql("VALUES (map(9, 1D, 2, 0D, 4, -1D)), (NULL) AS t(m)")
    actual = sorted(row.features for row in instances.sparsify(df, "m").collect())
    assert actual == [[], [(4, -1.0), (9, 1.0)]]


def test_add_scaled_sums_vectors_elementwise(spark):
    schema = "system_id INT, i INT, x DOUBLE"
    left_df = create_local_table(spark, [(1, 1, 1.0), (1, 2, None)], schema)
    right_df = create_local_table(spark, [(1, 1, 2.0), (1, 3, 4.0)], schema)
    assert [
        row.x for row in sorted(add_scaled(left_df, right_df, "x", -0.5).collect())
    ] == [0, 0, -2]


def _check_feature_counts(spark, data_dir: str) -> None:
    exact = {
        row["origin"]: row
        for row in run_sql(DISTINCT_FEATURES_SQL, data_dir).to_pylist()
    }
    rows = preparation.approx_feature_counts(spark, data_dir).collect()
    assert {row.origin for row in rows} == set(exact) - {None}
    for row in rows:
        assert row.n_entries == exact[row.origin]["n_entries"]
        expected = exact[row.origin]["n_features"], exact[None]["n_features"]
        assert row[2:] == pytest.approx(expected, rel=0.05, abs=2)
