"""Near-duplicate detection: MinHash LSH candidates, odd sketch filtering and exact Jaccard checks.

Candidate pairs are never materialized as rows. Overlapping buckets are routed to a common hub, each
document is shuffled to that hub once, and the task returns only a spanning forest of the verified
pairs. A hub too large for one task is first salted into random blocks, which connects a duplicate
group of any size in linear work. Documents that are still disconnected are then compared block by
block, so no candidate pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfspace import settings
from halfspace.llm import arrays
from halfspace.llm.components import connected_components, with_components
from halfspace.llm.frames import checkpoint, select_id_and_text
from halfspace.llm.minhash import MinHashConfig
from halfspace.plans.joins import join_lookup

# Small enough for a chunk's shingles to stay in the CPU cache across all permutations.
_CHUNK_BYTES = 512 << 10
# A document's load is its shingle count plus a fixed overhead, which bounds the pairs per task.
_DOC_LOAD_EXPR = "n_shingles + 2000"
# About 50 short documents. Smaller blocks would connect too little of a duplicate group.
_MIN_BLOCK_LOAD = 120_000


def find_near_duplicate_groups(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the minimum id in a connected component of near-duplicates, and the document
    with that id is kept. Null texts and texts without words never match. Neither do rows with a
    null id, which are kept and have a null component. Rows that share an id are treated as one
    document, with the matches of all its texts. Empty input returns an empty result.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    signatures = checkpoint(_compute_signatures(texts, config))
    components = _find_components(texts, signatures, config)
    return with_components(
        signatures.select("doc_id", "n_shingles"), "doc_id", components
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicate_groups`` keeps, with all columns.

    Kept rows with the same id and text are also deduplicated to a single row.
    """
    groups = find_near_duplicate_groups(
        docs, config, id_column=id_column, text_column=text_column
    )
    id_counts = groups.where("doc_id IS NOT NULL").groupBy("doc_id", "kept").count()
    duplicate_ids = checkpoint(id_counts.where("NOT kept OR count > 1").drop("count"))
    rows = docs.select(
        F.col(id_column).cast("bigint").alias("doc_id"), F.struct("*").alias("row")
    )
    result = join_lookup(
        rows, duplicate_ids, ["doc_id"], "anti", spread_by=["row"]
    ).select("row")
    if not (repeated_ids := duplicate_ids.where("kept")).isEmpty():
        repeated_rows = join_lookup(
            rows, repeated_ids, ["doc_id"], "semi", spread_by=["row"]
        )
        by_id_and_text = repeated_rows.groupBy(
            "doc_id", F.sha2(F.col("row")[text_column].cast("string"), 256)
        )
        deduplicated = by_id_and_text.agg(
            F.expr("min_by(row, xxhash64(to_json(row))) AS row")
        )
        result = result.union(deduplicated.select("row"))
    return result.select("row.*")


def _find_components(
    texts: DataFrame, signatures: DataFrame, config: MinHashConfig
) -> DataFrame:
    valid_signatures = signatures.where("n_shingles > 0 AND doc_id IS NOT NULL")
    leaders = _min_id_per_shared_key(valid_signatures, "digest")
    with_leaders = join_lookup(
        valid_signatures, leaders, ["digest"], "left", spread_by=["doc_id"]
    )
    hubs = _assign_hubs(with_leaders.where("leader IS NULL OR leader = doc_id"))
    candidates = _build_candidate_sets(
        join_lookup(texts, hubs, ["doc_id"], spread_by=["text"]), config
    )
    members = candidates.withColumn("hub", F.explode("hubs")).drop("hubs")

    max_load = settings.task_entries(texts.sparkSession)
    skewed_hubs = _find_skewed_hubs(members, max_load)
    members = join_lookup(members, skewed_hubs, ["hub"], "left", spread_by=["serial"])
    edges = _verify_candidates(_assign_random_blocks(members), config)
    components = connected_components(
        edges.union(with_leaders.select("doc_id", "leader"))
    )
    if skewed_hubs.isEmpty():
        return components
    block_pairs = _build_block_pairs(
        members.where("n_blocks IS NOT NULL"), components, max_load
    )
    return connected_components(
        components.union(_verify_candidates(block_pairs, config))
    )


def _compute_signatures(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_text_chunks(batches, _CHUNK_BYTES):
            shingles, offsets = config.shingles(chunk["text"])
            shingle_sets = (
                shingles[start:end].tobytes()
                for start, end in pairwise(offsets.tolist())
            )
            bands = config.bands(config.samples(shingles, offsets))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "digest": [
                        xxhash.xxh3_128_hexdigest(shingle_set)
                        for shingle_set in shingle_sets
                    ],
                    "bands": arrays.pack_matrix(bands),
                }
            )

    schema = "doc_id BIGINT, n_shingles BIGINT, digest STRING, bands ARRAY<BIGINT>"
    return texts.mapInArrow(hash_batches, schema)


def _build_candidate_sets(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Compute sketches and full shingle sets, needed only for documents that share a bucket."""

    def compute_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_text_chunks(batches, _CHUNK_BYTES):
            shingles, offsets = config.shingles(chunk["text"])
            samples = config.samples(shingles, offsets)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "hubs": chunk["hubs"],
                    "n_shingles": np.diff(offsets),
                    "bands": arrays.pack_matrix(config.bands(samples)),
                    "sketch": arrays.pack_matrix(config.sketches(samples)),
                    "shingles": arrays.pack_bytes(shingles, offsets),
                }
            )

    schema = """doc_id BIGINT, hubs ARRAY<BIGINT>, n_shingles BIGINT, bands ARRAY<BIGINT>,
                sketch ARRAY<BIGINT>, shingles BINARY"""
    features = texts.mapInArrow(compute_features, schema)
    return checkpoint(features.withColumn("serial", F.monotonically_increasing_id()))


def _min_id_per_shared_key(df: DataFrame, key: str) -> DataFrame:
    """Return the minimum ``doc_id``, as ``leader``, for each key shared by multiple documents."""
    id_ranges = df.groupBy(key).agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    return checkpoint(id_ranges.where("leader < last").drop("last"))


def _assign_hubs(signatures: DataFrame) -> DataFrame:
    """For each document in a shared LSH bucket, return the hubs its buckets are routed to.

    A bucket's hub is the minimum id that shares any bucket with one of its members. The buckets of
    a duplicate group mostly map to the same hub, while chance collisions cannot chain transitively.
    """
    banded = signatures.select("doc_id", F.explode("bands").alias("bucket"))
    shared = join_lookup(
        banded,
        _min_id_per_shared_key(banded, "bucket"),
        ["bucket"],
        spread_by=["doc_id"],
    )
    doc_buckets = checkpoint(
        shared.groupBy("doc_id").agg(
            F.min("leader").alias("smallest"), F.collect_set("bucket").alias("buckets")
        )
    ).select("doc_id", "smallest", F.explode("buckets").alias("bucket"))
    hubs = checkpoint(doc_buckets.groupBy("bucket").agg(F.min("smallest").alias("hub")))
    routed = join_lookup(doc_buckets, hubs, ["bucket"], spread_by=["doc_id"])
    return checkpoint(routed.groupBy("doc_id").agg(F.collect_set("hub").alias("hubs")))


def _find_skewed_hubs(members: DataFrame, max_load: int) -> DataFrame:
    """Return ``n_blocks`` for each hub that exceeds ``max_load`` or the average partition load."""
    hub_loads = checkpoint(
        members.groupBy("hub").agg(
            F.expr(f"sum({_DOC_LOAD_EXPR}) AS load"), F.expr("count(*) AS n_members")
        )
    )
    [(total_load,)] = hub_loads.selectExpr("nvl(sum(load), 0)").collect()
    avg_partition_load = total_load // settings.shuffle_partitions(members.sparkSession)
    block_load = min(max_load, max(avg_partition_load, _MIN_BLOCK_LOAD))
    block_counts = hub_loads.selectExpr(
        "hub", f"least(ceil(load / {block_load}), n_members) AS n_blocks"
    )
    return block_counts.where("n_blocks > 1")


def _assign_random_blocks(members: DataFrame) -> DataFrame:
    """Assign one task per small hub, and salt skewed hubs twice so that their blocks overlap."""
    tasks_expr = """transform(IF(n_blocks IS NULL, array(0L), array(0L, 1L)), cut ->
        named_struct('i', cut, 'j', pmod(xxhash64(serial, cut), nvl(n_blocks, 1))))"""
    return members.selectExpr(
        "*", "doc_id AS component", "true AS probes", f"inline({tasks_expr})"
    )


def _build_block_pairs(
    members: DataFrame, components: DataFrame, max_load: int
) -> DataFrame:
    """Build tasks that compare each member outside its hub's largest component with all others."""
    parents = components.toDF("doc_id", "parent")
    members = join_lookup(members, parents, ["doc_id"], "left", spread_by=["serial"])
    members = members.withColumn("component", F.coalesce("parent", "doc_id"))
    block_counts = checkpoint(
        members.groupBy("hub", "component")
        .agg(F.expr(f"sum(least({_DOC_LOAD_EXPR}, {max_load})) AS load"))
        .groupBy("hub")
        .agg(
            F.expr("max_by(component, load) AS main"),
            F.expr(f"ceil(max(load) / {max_load}) AS n_main"),
            F.expr(f"ceil((sum(load) - max(load)) / {max_load}) AS n_other"),
        )
        .where("n_other > 0")
    )
    own_block_expr = """IF(component = main, n_other + pmod(xxhash64(serial), n_main),
                pmod(xxhash64(serial), n_other)) AS own"""
    paired_block_expr = (
        "explode(sequence(0L, n_other + IF(component = main, 0, n_main) - 1)) AS met"
    )
    return (
        join_lookup(members, block_counts, ["hub"], spread_by=["serial"])
        .selectExpr("*", own_block_expr, paired_block_expr)
        .selectExpr(
            "*",
            "own <= met AS probes",
            "least(own, met) AS i",
            "greatest(own, met) AS j",
        )
    )


def _verify_candidates(tasks: DataFrame, config: MinHashConfig) -> DataFrame:
    projected = tasks.select(
        "hub", "i", "j", "probes", "component", "bands", "sketch", "shingles"
    )
    return projected.groupBy("hub", "i", "j").applyInArrow(
        lambda members: _find_spanning_edges(members, config),
        "node BIGINT, parent BIGINT",
    )


def _find_spanning_edges(members: pa.Table, config: MinHashConfig) -> pa.Table:
    """Return a spanning forest of the verified matches in one task.

    Probe rows are compared with non-probe rows, or with each other if every row is a probe.
    """
    component_ids, roots = np.unique(
        members["component"].to_numpy(), return_inverse=True
    )
    initial_roots = roots.copy()
    bands = arrays.unpack_matrix(members["bands"], config.n_bands)
    sketches = arrays.unpack_matrix(members["sketch"], config.sketch_bits // 64)
    shingle_sets = _ShingleSets(members["shingles"].combine_chunks())
    is_probe = members["probes"].to_numpy()
    min_estimate = config.lowest_estimate
    non_probes = np.flatnonzero(~is_probe)

    for probe in np.flatnonzero(is_probe):
        candidates = (
            non_probes if len(non_probes) else np.arange(probe + 1, len(members))
        )
        candidates = candidates[roots[candidates] != roots[probe]]
        candidates = candidates[(bands[candidates] == bands[probe]).any(axis=1)]
        if not len(candidates):
            continue
        estimates = config.estimate(sketches[probe], sketches[candidates])
        candidates = candidates[
            np.argsort(-estimates)[: np.count_nonzero(estimates >= min_estimate)]
        ]
        # Verify the highest estimates first: after one match, the rest of its component is skipped.
        batch_size = 8
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 4 * batch_size
            merged_roots = roots[
                np.append(
                    batch[shingle_sets.reach(probe, batch, config.percent)], probe
                )
            ]
            root_mapping = np.arange(len(component_ids))
            root_mapping[merged_roots] = merged_roots.min()
            roots = root_mapping[roots]
            candidates = candidates[roots[candidates] != roots[probe]]
    changed = roots != initial_roots
    return pa.table(
        {
            "node": component_ids[initial_roots[changed]],
            "parent": component_ids[roots[changed]],
        }
    )


class _ShingleSets:
    """A task's shingle sets, dictionary-encoded so that membership tests are array lookups."""

    def __init__(self, packed: pa.Array):
        data, offsets = arrays.unpack_bytes(packed)
        encoded = pa.array(data.view(np.int64)).dictionary_encode()
        self._members = encoded.indices.to_numpy()
        self._bounds = offsets // 8
        self._sizes = np.diff(offsets) // 8
        self._marks = np.zeros(len(encoded.dictionary), bool)

    def reach(self, probe: int, candidates: np.ndarray, min_percent: int) -> np.ndarray:
        """Return a mask of candidates with at least ``min_percent`` Jaccard similarity to ``probe``."""
        probe_set = self._members[self._bounds[probe] : self._bounds[probe + 1]]
        sizes = self._sizes[candidates]
        self._marks[probe_set] = True
        hits = self._marks[
            self._members[arrays.concat_ranges(self._bounds[candidates], sizes)]
        ]
        self._marks[probe_set] = False
        intersection_sizes = np.add.reduceat(
            hits, arrays.lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return 100 * intersection_sizes >= min_percent * (
            len(probe_set) + sizes - intersection_sizes
        )
