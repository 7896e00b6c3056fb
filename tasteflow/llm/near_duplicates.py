"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. A single pass computes each document's shingle set digest and the LSH buckets of its banded SuperMinHash signature.
   Documents with identical sets are deduplicated.
2. Each document is verified against the lowest id it shares a bucket with, and a block of that id's other candidates.
   This connects most groups in time linear in their size.
3. Buckets whose members are already connected cannot change the result. In the remaining buckets, every pair not yet
   known to be connected is verified, tile by tile. No candidate is dropped, and pairs are never materialized as rows.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasteflow.functions.arrays import to_list_array
from tasteflow.llm.batches import MEGABYTE, Batches, chunk_text_batches
from tasteflow.llm.grouping import (
    LINKS_SCHEMA,
    connected_components,
    assign_tiles,
    apply_per_tile,
    spanning_links,
    with_component_id,
)
from tasteflow.llm.rows import (
    long_id,
    deduplicate_by_id,
    with_broadcast_hint,
    sanitized_text,
)
from tasteflow.llm.signatures import Banding, pairwise_jaccard_matches
from tasteflow.llm.words import HashLists, hash_words, shingles
from tasteflow.operators.lookups import join_lookup_tables
from tasteflow.operators.reports import create_literal_table
from tasteflow.sources.storage import materialize

CHUNK_BYTES = MEGABYTE // 2
SETS_PER_BLOCK = 400
SHINGLES_PER_BLOCK = 400_000
# A group's tile count is quadratic in its non-core blocks. Above this many, it is worth reducing them first.
FEW_BLOCKS = 8


def _shingle_sets(texts: pa.Array, shingle_words: int) -> HashLists:
    return shingles(
        hash_words(pc.ascii_split_whitespace(pc.ascii_lower(texts))), shingle_words
    ).as_sets()


def _compute_signatures(
    texts: DataFrame, shingle_words: int, banding: Banding
) -> DataFrame:
    def compute_batch_signatures(batches: Batches) -> Batches:
        for chunk in chunk_text_batches(batches, CHUNK_BYTES):
            sets = _shingle_sets(chunk["text"], shingle_words)
            columns = {
                "id": chunk["id"],
                "n_shingles": sets.sizes,
                "digest": list(map(xxhash.xxh3_128_hexdigest, sets.lists())),
                "buckets": to_list_array(banding.buckets(sets)),
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(
        compute_batch_signatures,
        "id bigint, n_shingles bigint, digest string, buckets array<bigint>",
    )


def _build_shingle_table(texts: DataFrame, shingle_words: int) -> DataFrame:
    def compute_batch_shingles(batches: Batches) -> Batches:
        for chunk in chunk_text_batches(batches, CHUNK_BYTES):
            yield pa.record_batch(
                {
                    "id": chunk["id"],
                    "shingles": _shingle_sets(chunk["text"], shingle_words).to_arrow(),
                }
            )

    return texts.mapInArrow(compute_batch_shingles, "id bigint, shingles array<bigint>")


def _filter_unresolved_buckets(entries: DataFrame) -> DataFrame:
    """Keep entries whose bucket spans more than one ``component``, adding the bucket's lowest component as ``group``."""
    buckets = entries.groupBy("bucket").agg(
        F.min("component").alias("group"), F.max("component").alias("last")
    )
    return materialize(
        join_lookup_tables(
            entries, bucket=materialize(buckets.where("group < last").drop("last"))
        )
    )


def _block_load() -> Column:
    """Return an aggregate for the fraction of a block that a shingle set occupies, capped at one full block."""
    load = F.greatest(
        F.max("n_shingles") / SHINGLES_PER_BLOCK, F.lit(1 / SETS_PER_BLOCK)
    )
    return F.least(load, F.lit(1)).alias("load")


def _select_group_representatives(entries: DataFrame) -> DataFrame:
    """Assign each component's root to its lowest group. Only the group's root must be compared with all of them."""
    components = entries.groupBy("component").agg(
        F.min("group").alias("group"), F.max("n_shingles").alias("n_shingles")
    )
    members = (
        components.withColumn("id", F.explode(F.array("component", "group")))
        .groupBy("group", "id")
        .agg(_block_load())
    )
    return materialize(members.withColumn("in_core", F.col("id") != F.col("group")))


def _assign_group_cores(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mark each group's largest component as its core. Return all members and the groups with many non-core blocks."""
    members = materialize(
        entries.groupBy("group", "id", "component").agg(_block_load())
    )
    groups = materialize(
        members.groupBy("group", "component")
        .agg(F.sum("load").alias("load"))
        .groupBy("group")
        .agg(
            F.max_by("component", "load").alias("core"),
            F.count("*").alias("n_components"),
            (F.sum("load") - F.max("load") > FEW_BLOCKS).alias("crowded"),
        )
    )
    with_cores = join_lookup_tables(members, group=groups.select("group", "core"))
    return with_cores.withColumn(
        "in_core", F.col("component") == F.col("core")
    ), groups.where("crowded")


@dataclass(frozen=True)
class _CandidateVerifier:
    """Verifies candidate pairs against ``sets``, a materialized table of each ``id`` and its full ``shingles``."""

    sets: DataFrame
    min_percent: int

    def link(self, entries: DataFrame) -> DataFrame:
        """Return the connected components of all similar pairs that share a bucket in the unresolved ``entries``."""
        root_links = create_literal_table(entries.sparkSession, [], LINKS_SCHEMA)
        prev_n_components = math.inf
        while True:
            root_links = connected_components(
                root_links.union(self._verify(_select_group_representatives(entries)))
            )
            entries = _filter_unresolved_buckets(
                with_component_id(
                    entries.drop("component", "group"), root_links, "component"
                )
            )
            if not entries.count():
                return root_links
            members, oversized_groups = _assign_group_cores(entries)
            (n_components,) = oversized_groups.agg(F.sum("n_components")).first()
            if not n_components:
                break
            # If a group's root does not match its many candidates, each block forms a component. Later passes merge them.
            if n_components > prev_n_components / 2:
                members = self._without_loners(
                    members, oversized_groups.select("group")
                )
                break
            prev_n_components = n_components
        return connected_components(root_links.union(self._verify(members)))

    def _without_loners(self, members: DataFrame, groups: DataFrame) -> DataFrame:
        """Drop members of ``groups`` that have too many unique shingles to match any other member of their group.

        This prunes the many documents that share a bucket only because of a common passage.
        """
        member_sets = join_lookup_tables(
            members.select("group", "id"), group=groups
        ).join(self.sets, "id")
        unmatchable = (
            member_sets.select(
                "group",
                "id",
                F.size("shingles").alias("n_shingles"),
                F.explode("shingles").alias("shingle"),
            )
            .groupBy("group", "shingle")
            .agg(
                F.count("*").alias("n_users"),
                F.min("id").alias("id"),
                F.min("n_shingles").alias("n_shingles"),
            )
            .where("n_users = 1")
            .groupBy("group", "id", "n_shingles")
            .agg(F.count("*").alias("n_own"))
            .where(
                100 * F.col("n_own")
                > (100 - self.min_percent) * F.col("n_shingles").cast("bigint")
            )
        )
        return materialize(members.join(unmatchable, ["group", "id"], "left_anti"))

    def _verify(self, members: DataFrame) -> DataFrame:
        min_percent = self.min_percent

        def verify_tile(tile: pa.Table) -> pa.Table:
            adjacency = pairwise_jaccard_matches(
                HashLists.from_arrow(tile["shingles"]), min_percent
            )
            return pa.table(
                list(spanning_links(np.asarray(tile["id"]), adjacency)), ["high", "low"]
            )

        tiles = join_lookup_tables(
            assign_tiles(members).select("tile", "id"),
            id=self.sets.select("id", "shingles"),
        )
        return apply_per_tile(tiles, verify_tile, LINKS_SCHEMA)


def _cluster_documents(
    docs: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "Shingles need one word or more, and the similarity must be from 1 to 100 percent."
        )
    texts = docs.select(long_id("doc_id").alias("id"), sanitized_text())
    signatures = materialize(
        _compute_signatures(
            texts, shingle_words, Banding.for_similarity(min_percent / 100)
        )
    )
    by_digest = signatures.where("n_shingles > 0").groupBy(
        "digest", "n_shingles", "buckets"
    )
    unique_docs = materialize(by_digest.agg(F.min("id").alias("id")))
    entries = _filter_unresolved_buckets(
        unique_docs.selectExpr(
            "explode(buckets) AS bucket", "id", "n_shingles", "id AS component"
        )
    )

    candidates = texts.join(
        with_broadcast_hint(materialize(entries.select("id").distinct())),
        "id",
        "left_semi",
    )
    sets = materialize(_build_shingle_table(candidates, shingle_words))
    root_links = _CandidateVerifier(sets, min_percent).link(entries)

    all_docs = signatures.selectExpr("id AS doc_id", "n_shingles", "digest")
    joined = join_lookup_tables(
        all_docs, "left", digest=unique_docs.select("digest", "id")
    )
    clustered = with_component_id(
        joined.withColumn("id", F.coalesce("id", "doc_id")), root_links, "component_id"
    )
    return clustered.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id = component_id AS kept"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Assign each document to a near-duplicate group.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the group's lowest id) and ``kept`` (true for that lowest id).

    Text is split on ASCII whitespace, with A-Z lowercased. Two documents are linked if the Jaccard similarity of their
    shingle sets is at least ``min_percent`` percent, and groups are the connected components. A text shorter than one
    shingle counts as a single shingle, and a text with no words matches nothing. Shingles are compared as 64-bit
    hashes, and :data:`signatures.MAX_MISS_RATE` bounds the probability of missing a pair.

    Rows with a null id are dropped. Rows that share an id are deduplicated, keeping the greatest text.
    """
    return _cluster_documents(
        deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text"),
        shingle_words,
        min_percent,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the document with the lowest id in each of the :func:`near_duplicate_groups`, preserving all columns."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    duplicate_ids = materialize(
        _cluster_documents(docs, shingle_words, min_percent)
        .where("NOT kept")
        .select("doc_id")
    )
    return docs.join(with_broadcast_hint(duplicate_ids), "doc_id", "left_anti").to(
        docs.schema
    )
