"""Import and export models between text files, records and a model store."""

from __future__ import annotations

from pyspark.sql import DataFrame

from halfspace.models import Models
from halfspace.operators.catalog import find_differing_models, from_records, to_records
from halfspace.plans.workspace import materialize
from halfspace.sources.model_store import ModelStore
from halfspace.sources.model_text import format_models, parse_files
from halfspace.sources.tables import write_table
from halfspace.sources.text_files import write_text_files


def import_files(lines: DataFrame, store: ModelStore) -> Models:
    """Upsert valid model files into the store by model name, in a single save.

    A replaced model keeps its ``model_id`` and ``task``. Invalid files are listed in that version's
    ``quarantine`` table. The import is idempotent with respect to the stored models. Returns the
    imported models.
    """
    parsed = parse_files(lines)
    headers = parsed.models.headers
    if store.versions():
        existing_headers = store.load().headers.select("model_name", "model_id", "task")
        headers = headers.join(existing_headers, "model_name", "left")
    return store.save(
        Models(headers, parsed.models.weights), quarantine=parsed.quarantine
    )


def export_files(models: Models, output_path: str) -> DataFrame:
    """Write or overwrite one text file per model, named by its key, and return the lines."""
    lines = materialize(format_models(models))
    write_text_files(lines, output_path)
    return lines


def export_records(models: Models, output_path: str) -> DataFrame:
    """Write one record per model and verify that the records round-trip to the same models."""
    records = write_table(to_records(models), output_path)
    expected = Models(models.headers, models.weights_with(), models.key)
    if mismatch := find_differing_models(
        expected, from_records(records, models.key)
    ).first():
        raise ValueError(
            f"the record of model {mismatch[0]} does not unpack to that model"
        )
    return records
