"""Decision values, predictions and probabilities."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfspace import settings
from halfspace.functions import vectors
from halfspace.functions.dot_products import (
    pack_models,
    score_with_all_models,
    score_with_model,
)
from halfspace.functions.prediction import CLASS_ODDS, N_VECTORS, PREDICTION
from halfspace.models import Models
from halfspace.plans.joins import join_lookup
from halfspace.plans.projection import with_pushdown_barrier
from halfspace.plans.workspace import materialize

MOST_LISTED_MODELS = 10_000


class Scorer:
    """Scores instances with stored models; create it once and reuse it across tables or batches.

    If the weights fit within the broadcast limit, scoring is a single map over the rows with no
    shuffle. Otherwise the features are exploded and joined with the weight table. In both cases,
    features beyond a model's ``nr_feature`` are ignored, null features are treated as empty, and
    the result has the model's header columns and ``z``, one decision value per weight vector.
    ``n_vectors`` is a SQL expression for the number of weight vectors in a model.
    """

    def __init__(self, models: Models, n_vectors: str = N_VECTORS):
        self.models = models
        self._n_vectors = n_vectors
        self._block_entries = settings.block_entries(models.headers.sparkSession)
        headers = models.headers.withColumn("_vectors", F.expr(n_vectors))
        self._listed = headers.limit(MOST_LISTED_MODELS + 1).toArrow()
        self._headers, self._packed = self._broadcast() or (None, None)

    def score(self, df: DataFrame) -> DataFrame:
        """Score each row with the model matching its model key; ``z`` is null if none matches."""
        if self._packed is None:
            return self._score_by_join(df)
        with_headers = df.join(self._headers, self.models.key, "left")
        z = score_with_model(self._packed, "_model", "features", self._block_entries)
        # Wrap z in explode so that a downstream filter on it does not score the rows twice.
        return with_headers.withColumn("z", F.explode(F.array(z))).drop("_model")

    def score_all(self, df: DataFrame) -> DataFrame:
        """Score each row with every model, returning one row per input row and model."""
        if self._packed is None:
            key = self.models.key
            batches = (
                df.withColumn(key, F.explode(keys)) for keys in self._names_in_waves()
            )
            return reduce(DataFrame.union, map(self._score_by_join, batches))
        per_model = F.posexplode(
            score_with_all_models(self._packed, "features", self._block_entries)
        )
        scored = df.select("*", per_model.alias("_model", "z"))
        return scored.join(self._headers, "_model").drop("_model")

    def _names_in_waves(self) -> Iterator[Column]:
        """Yield all model keys in one or more array columns of bounded length."""
        keys = self.models.headers.select(self.models.key)
        key_iter = (row[0] for row in keys.toLocalIterator())
        schema = f"ARRAY<{keys.dtypes[0][1]}>"
        batch = list(islice(key_iter, MOST_LISTED_MODELS))
        while batch is not None:
            yield F.from_json(F.lit(json.dumps(batch)), schema)
            batch = list(islice(key_iter, MOST_LISTED_MODELS)) or None

    def _broadcast(self) -> tuple[DataFrame, Broadcast] | None:
        """Broadcast the indexed headers and packed weights, or return None if over the limit."""
        spark = self.models.headers.sparkSession
        key = self.models.key
        local_headers = self._listed
        max_weights = (settings.broadcast_bytes(spark) - local_headers.nbytes) // 8
        if local_headers.num_rows > MOST_LISTED_MODELS or max_weights <= 0:
            return None
        model_indices = pa.array(range(local_headers.num_rows), pa.int32())
        indexed = local_headers.drop_columns("_vectors").append_column(
            "_model", model_indices
        )
        headers = F.broadcast(spark.createDataFrame(indexed))
        weights_df = self.models.weights.where("w != 0").join(
            headers.select(key, "_model"), key
        )
        shapes = [
            (row["_vectors"], row["nr_feature"], row["bias"])
            for row in local_headers.to_pylist()
        ]
        if (
            sum(count * width for count, width, _ in shapes) > max_weights
            and weights_df.count() > max_weights
        ):
            return None
        weights = (
            weights_df.select("_model", "class_pos", "idx", "w")
            .limit(max_weights + 1)
            .toArrow()
        )
        packed = pack_models(shapes, weights, max_weights)
        return (
            None if packed is None else (headers, spark.sparkContext.broadcast(packed))
        )

    def _score_by_join(self, df: DataFrame) -> DataFrame:
        model_key = self.models.key
        # Materialize to keep the row IDs stable; they also spread duplicate rows across partitions.
        df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
        weights = self.models.weights_with("nr_feature", "bias").selectExpr(
            model_key,
            "class_pos",
            "idx > nr_feature AS is_bias",
            "IF(idx > nr_feature, 0, idx) AS idx",
            "IF(idx > nr_feature, w * bias, w) AS w",
        )
        augmented = (
            f"concat(array({vectors.make_entry(0, 1)}), coalesce(features, array()))"
        )
        entries = df.selectExpr(
            "_row", model_key, f"posexplode({augmented}) AS (k, entry)"
        ).selectExpr("_row", model_key, "k = 0 AS is_bias", "entry.*")
        join_keys = [model_key, "is_bias", "idx"]
        dot_products = (
            join_lookup(entries, materialize(weights), join_keys, spread_by=["_row"])
            .groupBy("_row", "class_pos")
            .agg(F.expr("sum(val * w) AS value"))
            .groupBy("_row")
            .agg(
                F.expr(
                    "map_from_entries(collect_list(struct(class_pos, value))) AS _sums"
                )
            )
        )
        scored = df.join(dot_products.hint("merge"), "_row", "left")
        headers = self.models.headers
        with_headers = join_lookup(
            scored, headers, [model_key], "left", spread_by=["_row"], source=df
        )
        zeros = f"array_repeat(0D, {self._n_vectors})"
        z = f"transform({zeros}, (zero, k) -> coalesce(try_element_at(_sums, k), zero))"
        return with_headers.withColumn("z", F.expr(z)).drop("_row", "_sums")


def with_predictions(scored: DataFrame) -> DataFrame:
    """Add ``predicted``: a label for classifiers, the decision value for regression."""
    return scored.withColumn("predicted", F.expr(PREDICTION))


def with_probabilities(scored: DataFrame) -> DataFrame:
    """Add ``probabilities``, in ``class_labels`` order, to rows scored by logistic models."""
    odds = with_pushdown_barrier(scored, _odds=CLASS_ODDS)
    normalized = "aggregate(_odds, 0D, (sum, x) -> sum + x, sum -> transform(_odds, x -> x / sum))"
    return odds.withColumn("probabilities", F.expr(normalized)).drop("_odds")


def align_features(df: DataFrame, models: Models, keys: Sequence[str]) -> DataFrame:
    """Align ``features`` with each row's model: truncate, drop zeros, sort and append the bias.

    ``n_unseen`` counts the entries beyond ``nr_feature``. Rows with no matching model are dropped.
    """
    shapes = models.headers.select(models.key, "nr_feature", "bias")
    features = "coalesce(features, array())"
    aligned = f"sort_array({vectors.drop_zeros(vectors.truncate_features(features, 'nr_feature'))})"
    return join_lookup(df, shapes, [models.key], spread_by=keys).selectExpr(
        *keys,
        models.key,
        f"{vectors.with_bias(aligned, 'nr_feature', 'bias')} AS features",
        f"size(filter({features}, f -> f.idx > nr_feature)) AS n_unseen",
    )
