"""Production settings shared by the named queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfspace.llm.domains import fit_domain_classifier
from halfspace.llm.mixing import Mixture, fit_mixture
from halfspace.llm.secret_scan import SecretScanner
from halfspace.llm.tokenization import Vocabulary, resolve_vocabulary_path
from halfspace.llm.toxicity import ToxicityModel, fit_toxicity
from halfspace.llm.urls import Rule

SEQUENCE_TOKENS = 1024
END_ID = 2
TOXICITY_THRESHOLD = 0.7
LANGUAGE_WEIGHTS = {"en": 0.45, "de": 0.20, "fr": 0.20, "es": 0.15}
SITE_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def vocabulary(folder: str | None = None) -> Vocabulary:
    return Vocabulary(resolve_vocabulary_path("byte_bpe_50k.json", folder))


def build_secret_scanner(folder: str | None = None) -> SecretScanner:
    return SecretScanner(resolve_vocabulary_path("byte_bpe_50k.tiktoken", folder))


def held_out() -> Column:
    """Return a predicate for the one-third of documents whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    return fit_toxicity(docs, labels.where(~held_out()))


def fit_language_mixture(
    docs: DataFrame, *, budget_share: float, max_rate: float
) -> Mixture:
    """Fit a sampling mixture that targets ``LANGUAGE_WEIGHTS``.

    Language tags are used only to train the classifier, so untagged and mixed-language documents
    are included too.
    """
    classifier = fit_domain_classifier(
        docs, list(LANGUAGE_WEIGHTS), vocabulary(), domain_column="lang"
    )
    return fit_mixture(
        classifier.memberships(docs),
        list(LANGUAGE_WEIGHTS.values()),
        budget_share=budget_share,
        max_rate=max_rate,
    )
