"""Mix sources to target weights using only DataFrame functions, without sorting documents.

Each document has a deterministic sampling hash (``draw``) of its id and text. A source reaches its target with a number
of full epochs, plus one extra copy of each document whose hash is below a threshold. The threshold comes from a
histogram of word counts by hash bucket, refining only the bucket that contains the boundary. Because the hashes are
fixed, the mix for a smaller budget is a subset of the mix for a larger one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasteflow.functions.names import unique_column_name
from tasteflow.llm.rows import long_id, with_broadcast_hint
from tasteflow.operators.lookups import join_lookup_tables
from tasteflow.operators.numbering import add_row_index
from tasteflow.operators.reports import union_all
from tasteflow.sources.storage import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SAMPLING_HASH_BITS = 60
BITS_PER_LEVEL = 12

Weights = Mapping[str | None, float] | Sequence[float]


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), long_id("doc_id"), "text"), 64 - SAMPLING_HASH_BITS
    )


def _source_key() -> Column:
    """Hash ``source``, including null, to a fixed-width join key so that row count bounds a table's size."""
    return F.xxhash64("source")


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    ranked = add_row_index(
        sources.withColumn("is_null", F.isnull("source")),
        ["is_null", "source"],
        "place",
    )
    return ranked.withColumn(
        "weight", F.lit(list(map(float, weights)))[F.col("place") % len(weights)]
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess until no source exceeds ``max_epochs``."""
    capacity = max_epochs * F.col("source_size")
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= words_per_weight * weight
        remaining_budget = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        (next_words_per_weight,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    target = F.least(capacity.cast("double"), words_per_weight * weight).alias("target")
    return sources.select(
        F.lit(float(budget)).alias("budget"),
        "source_key",
        "source",
        "source_size",
        "weight",
        target,
    )


def _find_boundary_buckets(
    sizes: DataFrame, unresolved: DataFrame, shift: int
) -> DataFrame:
    """Split each unresolved ``parent`` bucket and find the child where the cumulative word count passes ``missing``."""
    docs = sizes.where("size > 0").withColumn(
        "parent", F.shiftright("draw", shift + BITS_PER_LEVEL)
    )
    join_keys = ["source_key", "parent"]
    if shift + BITS_PER_LEVEL < SAMPLING_HASH_BITS:
        docs = docs.join(
            with_broadcast_hint(unresolved.select(join_keys)), join_keys, "left_semi"
        )
    preceding_words = F.sum("words").over(
        Window.partitionBy(join_keys).orderBy("bucket")
    ) - F.col("words")
    return (
        docs.groupBy(*join_keys, F.shiftright("draw", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
        .withColumn("before", preceding_words)
        .join(with_broadcast_hint(unresolved), join_keys)
        .withColumn("missing", F.col("missing") - F.col("before"))
        .where("0 <= missing AND missing < words")
    )


def _compute_sampling_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each target's full ``epochs`` and the hash ``threshold`` that brings the sampled word count closest to it."""
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = materialize(targets.withColumn("epochs", epochs))
    unresolved = targets.selectExpr(
        "budget",
        "source_key",
        "0L AS parent",
        "target - epochs * source_size AS missing",
    )
    resolved = []
    for shift in range(SAMPLING_HASH_BITS - BITS_PER_LEVEL, -1, -BITS_PER_LEVEL):
        boundaries = materialize(_find_boundary_buckets(sizes, unresolved, shift))
        threshold = "lowest + int(2 * missing > words) AS threshold"
        resolved.append(
            boundaries.where("lowest = highest").selectExpr(
                "budget", "source_key", threshold
            )
        )
        splittable = boundaries.where("lowest < highest")
        unresolved = splittable.selectExpr(
            "budget", "source_key", "bucket AS parent", "missing"
        )
        if not unresolved.count():
            break
    return targets.join(union_all(resolved), ["budget", "source_key"], "left").fillna(
        {"threshold": 0}
    )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan: document ``sizes`` and hashes, plus targets and ``thresholds`` per budget and source."""

    sizes: DataFrame
    thresholds: DataFrame
    budgets: Sequence[float]
    seed: int

    def allocation(self, budget: float = 1.0) -> DataFrame:
        """Return the per-document allocation for ``budget``.

        Each row has the word count (``size``), the source's size and ``target``, the number of ``copies`` and the
        sampled word count (``taken``).
        """
        copies = F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("int")
        return (
            join_lookup_tables(self.sizes, source_key=self._thresholds_of(budget))
            .select(
                "doc_id",
                "source",
                "size",
                "source_size",
                "target",
                copies.alias("copies"),
            )
            .withColumn("taken", F.col("copies") * F.col("size"))
        )

    def apply(self, docs: DataFrame, budget: float = 1.0) -> DataFrame:
        """Return one row per sampled copy of each planned document, preserving all columns."""
        key_col = unique_column_name(docs, "source_key")
        rule_col = unique_column_name(docs, "rule")
        rules = (
            self._thresholds_of(budget)
            .select("source_key", F.struct("epochs", "threshold"))
            .toDF(key_col, rule_col)
        )
        copies = F.col(rule_col).epochs + (
            _sampling_hash(self.seed) < F.col(rule_col).threshold
        ).cast("int")
        joined = join_lookup_tables(
            docs.withColumn(key_col, _source_key()), **{key_col: rules}
        )
        return joined.withColumn(
            rule_col, F.explode(F.array_repeat(F.lit(0), copies.cast("int")))
        ).drop(key_col, rule_col)

    def _thresholds_of(self, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(
                f"The mix was planned for the budgets {self.budgets}, not for {budget}."
            )
        return self.thresholds.where(F.col("budget") == budget)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan weighted mixes of ``docs`` by ``source``, with ``budgets`` given as multiples of the total word count.

    ``weights`` is either a mapping from source to weight, defaulting to 0, or a list assigned round-robin to the
    sources in code point order, nulls last. No document is sampled more than ``max_epochs`` times, and each source's
    sampled word count is within half a document of its target.

    Null is treated as a regular source, and null or blank text has zero words. Rows with the same id and text share a
    sampling hash, so they act as one large document. Results are deterministic regardless of partitioning.
    """
    word_count = (
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("bigint")
        .alias("size")
    )
    doc_stats = materialize(
        docs.select(
            long_id("doc_id"), "source", word_count, _sampling_hash(seed).alias("draw")
        )
    )
    totals = doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = _with_source_weights(
        materialize(totals.withColumn("source_key", _source_key())), weights
    )
    sizes = doc_stats.withColumn("source_key", _source_key()).drop("source")
    targets = union_all(
        [
            _allocate_budget(sources, budget, max_epochs)
            for budget in sorted(set(budgets))
        ]
    )
    return MixPlan(
        sizes,
        materialize(_compute_sampling_thresholds(sizes, targets)),
        tuple(budgets),
        seed,
    )
