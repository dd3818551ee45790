"""Corpus queries with production settings. Each reads a folder of tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfspace.llm import recipe
from halfspace.llm.embedding_duplicates import find_embedding_groups
from halfspace.llm.minhash import MinHashConfig
from halfspace.llm.near_duplicates import find_near_duplicate_groups
from halfspace.llm.packing import pack_documents
from halfspace.llm.secret_scan import find_secrets
from halfspace.llm.substrings import remove_repeats
from halfspace.llm.top_k import top_inner_products
from halfspace.llm.toxicity import score_toxicity
from halfspace.llm.urls import fit_url_classifier, judge_urls, label_by_rules
from halfspace.sources.tables import load_table


def _load_documents(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "documents", spread=True)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token checksum."""
    pieces = pack_documents(
        _load_documents(spark, folder),
        recipe.vocabulary(),
        recipe.SEQUENCE_TOKENS,
        recipe.END_ID,
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 20-word passages and return word counts and a hash of the remaining text."""
    return remove_repeats(_load_documents(spark, folder), 20).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group at 80% Jaccard similarity of word bigrams."""
    return find_near_duplicate_groups(
        _load_documents(spark, folder), MinHashConfig(shingle_words=2)
    )


def language_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampling rate and copy count for the target language mixture.

    The budget equals the size of the corpus.
    """
    plan = recipe.fit_language_mixture(
        _load_documents(spark, folder), budget_share=1.0, max_rate=4.0
    ).plan
    argmax_position = F.array_position("posterior", F.array_max("posterior")).cast(
        "int"
    )
    domain = F.element_at(F.lit(list(recipe.LANGUAGE_WEIGHTS)), argmax_position)
    return plan.select(
        "doc_id", "n_tokens", domain.alias("domain"), "posterior", "rate", "copies"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a hash of known-pattern matches, plus all spans as a string."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    counts = (
        F.expr(f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}")
        for kind in ("assign", "access", "hex")
    )
    pattern_spans = F.filter("spans", lambda span: span["kind"] != "random")
    return find_secrets(
        _load_documents(spark, folder), recipe.build_secret_scanner(), with_names=True
    ).select(
        "doc_id",
        *counts,
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 other embeddings by fixed-point inner product for every 50th id."""
    quantize_expr = "transform(embedding, x -> IF(abs(x) < double('inf'), floor(256 * double(x)), NULL))"
    vectors = load_table(spark, folder, "embeddings").selectExpr(
        "vec_id", f"{quantize_expr} AS embedding"
    )
    neighbors = top_inner_products(
        vectors.where("vec_id % 50 = 0"), vectors, 5, exclude_own_id=True
    )
    return neighbors.withColumn("score", F.col("score").try_cast("bigint"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page by the site rules, falling back to a classifier trained on their labels."""
    pages = load_table(spark, folder, "pages")
    classifier = fit_url_classifier(label_by_rules(pages, recipe.SITE_RULES))
    return judge_urls(pages, recipe.SITE_RULES, classifier)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's links and near-duplicate group at a cosine similarity of 0.95."""
    return find_embedding_groups(load_table(spark, folder, "embeddings"), 0.95)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    docs = _load_documents(spark, folder)
    model = recipe.fit_toxicity_model(docs, load_table(spark, folder, "labels"))
    predicted = (F.col("score") >= recipe.TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        recipe.held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20),
repeats AS (
    SELECT doc_id, place FROM windows
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1),
covered AS (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM placed ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

NEAREST_EMBEDDINGS_SQL = """
WITH fixed AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM fixed q JOIN fixed c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id)
SELECT query_id, (row_number() OVER best)::INT AS rank, vec_id, score
FROM scored WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY row_number() OVER best <= 5
"""
