"""Build training sequences from raw documents: filter, deduplicate, redact, resample and pack.

Each stage reads the previous stage's output. All stages except the last preserve the input columns.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfspace.llm import recipe
from halfspace.llm.mixing import resample
from halfspace.llm.near_duplicates import drop_near_duplicates
from halfspace.llm.packing import pack_documents
from halfspace.llm.secret_scan import redact_secrets
from halfspace.llm.toxicity import drop_toxic
from halfspace.plans.workspace import new_scratch_path
from halfspace.sources.tables import load_table, write_table

_log = logging.getLogger(__name__)

# Documents are never upsampled, so the rarest language caps the mix at this fraction of the tokens.
MIX_BUDGET_FRACTION = 0.6


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the grammar-based toxicity model on the ``labels`` table and drop flagged documents."""
    model = recipe.fit_toxicity_model(docs, load_table(spark, sf_dir, "labels"))
    return drop_toxic(docs, model, recipe.TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the first."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``."""
    return redact_secrets(docs, recipe.build_secret_scanner()).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample documents so that each language's token share matches its target weight."""
    mixture = recipe.fit_language_mixture(
        docs, budget_share=MIX_BUDGET_FRACTION, max_rate=1.0
    )
    return resample(docs, mixture.plan)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token ids and its position in the training sequences."""
    return pack_documents(
        docs, recipe.vocabulary(), recipe.SEQUENCE_TOKENS, recipe.END_ID
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final table.

    Each stage writes Parquet to ``<output_path>/<stage>``. ``output_path`` defaults to a new
    directory on shared storage.
    """
    output_path = output_path or new_scratch_path(spark, "corpus")
    docs = load_table(spark, sf_dir, "documents", spread=True)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_path}/{name}")
        _log.info("stage %s is in %s/%s", name, output_path, name)
    return docs
