"""Deploy updated model files and refresh existing predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from halfspace.jobs.exchange import import_files
from halfspace.models import Models
from halfspace.operators.scoring import Scorer, with_predictions
from halfspace.plans.joins import join_lookup
from halfspace.sources.model_store import ModelStore
from halfspace.sources.tables import Route, write_routed

_REQUEST_KEYS = ["request_id", "model_id"]
_BEFORE, _AFTER = 1, 2


def roll_out(
    models: Models, model_lines: DataFrame, requests: DataFrame, output_path: str
) -> DataFrame:
    """Upsert valid model files by model name and rescore the affected requests.

    Each rollout needs its own ``output_path``. It holds the ``models`` store, whose second version
    lists invalid files in ``quarantine``; requests with an unknown model in ``refused``; and
    ``predictions/version=1`` and ``2``, from before and after the import. Each output is committed
    with a single rename and never overwritten, so reruns are idempotent and resume a partial rollout.

    Returns the latest predictions: ``replaced``, ``old_predicted`` and ``predicted`` per request.
    """
    store = ModelStore(requests.sparkSession, f"{output_path}/models")
    if _BEFORE not in store.versions():
        store.save(models.keyed_by("model_name"))
    routes = [
        Route(f"predictions/version={_BEFORE}", "known", [*_REQUEST_KEYS, "predicted"]),
        Route("refused", "NOT known", _REQUEST_KEYS),
    ]
    scored = _predict(requests, store.load(_BEFORE))
    old_predictions, _ = write_routed(scored, routes, output_path, keep_existing=True)

    if _AFTER not in store.versions():
        import_files(model_lines, store)
    updated_models = store.load(_AFTER).where("model_id IS NOT NULL")
    updated_ids = updated_models.headers.select("model_id")
    affected_requests = join_lookup(
        requests, updated_ids, ["model_id"], "left_semi", spread_by=["request_id"]
    )
    new_predictions = _predict(affected_requests, updated_models).selectExpr(
        "request_id", "known", "predicted AS newer"
    )
    merged = old_predictions.join(new_predictions, "request_id", "left").selectExpr(
        *_REQUEST_KEYS,
        "known IS NOT NULL AS replaced",
        "predicted AS old_predicted",
        "IF(known, newer, predicted) AS predicted",
    )
    latest_route = Route(f"predictions/version={_AFTER}", "true", merged.columns)
    return write_routed(merged, [latest_route], output_path, keep_existing=True)[0]


def _predict(requests: DataFrame, models: Models) -> DataFrame:
    """Return one row per request, deduplicating after scoring to avoid shuffling features."""
    scored = with_predictions(Scorer(models.keyed_by("model_id")).score(requests))
    return scored.selectExpr(
        *_REQUEST_KEYS, "solver IS NOT NULL AS known", "predicted"
    ).distinct()
