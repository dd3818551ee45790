"""Linear models stored as a header table and a weights table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfspace import settings
from halfspace.functions.prediction import N_SLOTS, N_VECTORS
from halfspace.plans.joins import join_lookup

HEADER_COLUMNS = ("solver", "nr_class", "class_labels", "nr_feature", "bias")

_SLOTS_PER_RANGE = 10_000


@dataclass(frozen=True)
class Models:
    """A collection of linear models, identified in both tables by the join key ``key``.

    ``headers`` has one row per model with ``HEADER_COLUMNS``. ``weights`` is sparse, with at most
    one ``(class_pos, idx, w)`` row per slot (feature index) of a weight vector. Missing weights are
    0, and weights without a matching header are ignored. A model has one vector per class, except
    that regression models and binary models not trained by the joint solver have a single vector.
    Slots run from 1 to ``nr_feature``, plus one for the bias feature if ``bias`` is non-negative.
    """

    headers: DataFrame
    weights: DataFrame
    key: str = "model_name"

    def where(self, condition: Column | str) -> Models:
        """Return the models whose header satisfies ``condition``."""
        return Models(self.headers.where(condition), self.weights, self.key)

    def named(self, keys: Sequence[str | int]) -> Models:
        """Filter both headers and weights to the given model keys."""
        key_filter = F.col(self.key).isin(list(keys))
        return Models(
            self.headers.where(key_filter), self.weights.where(key_filter), self.key
        )

    def keyed_by(self, column: str) -> Models:
        """Return the same models keyed by another unique header column."""
        weights = self.weights_with(column).select(column, "class_pos", "idx", "w")
        return Models(self.headers, weights, column)

    def weights_with(self, *header_columns: str) -> DataFrame:
        """Return the stored weights joined with the given header columns."""
        headers = self.headers.select(self.key, *header_columns)
        return join_lookup(self.weights, headers, [self.key], spread_by=["idx"])

    def slots(self) -> DataFrame:
        """Return one ``(idx, n_vectors)`` row per slot, splitting wide models across partitions."""
        step = _SLOTS_PER_RANGE
        return (
            self.headers.selectExpr(
                self.key, f"{N_VECTORS} AS n_vectors", f"{N_SLOTS} AS n_slots"
            )
            .where("n_slots > 0 AND n_vectors > 0")
            .withColumn("start", F.expr(f"explode(sequence(1L, n_slots, {step}L))"))
            .repartition(
                settings.shuffle_partitions(self.headers.sparkSession),
                self.key,
                "start",
            )
            .selectExpr(
                self.key,
                f"explode(sequence(start, least(start + {step - 1}, n_slots))) AS idx",
                "n_vectors",
            )
        )

    def dense_weights(self) -> DataFrame:
        """Return one ``(class_pos, idx, w)`` row per slot of every vector, including zeros."""
        dense_index = self.slots().selectExpr(
            self.key, "explode(sequence(0, n_vectors - 1)) AS class_pos", "idx"
        )
        return dense_index.join(
            self.weights, [self.key, "class_pos", "idx"], "left"
        ).fillna({"w": 0.0})
