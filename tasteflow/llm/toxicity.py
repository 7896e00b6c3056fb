"""Toxicity scoring using the length-normalised likelihood ratio of two :mod:`kneser_ney` language models."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteflow.functions.names import unique_column_name
from tasteflow.llm.batches import (
    MEGABYTE,
    Batches,
    sizes_to_offsets,
    chunk_text_batches,
    text_slices,
)
from tasteflow.llm.kneser_ney import (
    COUNTS_SCHEMA,
    LOG_UNIT,
    ClassModels,
    LikelihoodRatio,
    count_ngrams,
    is_unigram,
    hash_normalized_words,
    ratio_terms,
)
from tasteflow.llm.near_duplicates import near_duplicate_groups
from tasteflow.llm.rows import long_id, with_broadcast_hint, sanitized_text
from tasteflow.operators.broadcasts import collect_if_small
from tasteflow.operators.lookups import join_lookup_tables
from tasteflow.sources.storage import materialize

COUNTING_CHUNK_BYTES = 4 * MEGABYTE
SCORING_CHUNK_BYTES = 2 * MEGABYTE
# Minimum document frequency. Rarer n-grams cannot reliably separate the classes, so they use the backoff counts.
MIN_TEXTS_PER_NGRAM = 3
# Minimum Jaccard similarity of two texts' shingles, in percent, for them to be near-duplicates.
NEAR_DUPLICATE_PERCENT = 80
# Length normalisation caps the evidence behind a score at the equivalent of this many words.
EVIDENCE_WORD_COUNT = 50
TOXICITY_THRESHOLD = 0.5


class ToxicityModel(NamedTuple):
    """The per-class language models, their likelihood ratio, and the prior log odds of the toxic class."""

    languages: ClassModels
    ratio: LikelihoodRatio
    prior: float


def _filter_rows_with_words(batches: Batches) -> Batches:
    """Keep rows whose text contains at least one word."""
    for chunk in chunk_text_batches(batches, SCORING_CHUNK_BYTES):
        yield chunk.filter(hash_normalized_words(chunk["text"]).sizes > 0)


def _deduplicate_examples(labelled: DataFrame) -> DataFrame:
    """Keep one text per label in each verified near-duplicate group, so duplicates do not inflate the counts."""
    non_empty = labelled.mapInArrow(
        _filter_rows_with_words, "doc_id bigint, text string, toxic int"
    )
    indexed = materialize(
        non_empty.withColumn("row", F.monotonically_increasing_id()), compression="zstd"
    )
    groups = near_duplicate_groups(
        indexed.selectExpr("row AS doc_id", "text"), min_percent=NEAR_DUPLICATE_PERCENT
    )
    ranked = indexed.select(
        "row", "toxic", F.struct("doc_id", F.xxhash64("text")).alias("rank")
    )
    grouped = ranked.join(
        groups.selectExpr("doc_id AS row", "component_id"), "row"
    ).groupBy("component_id", "toxic")
    representatives = materialize(
        grouped.agg(F.min_by("row", "rank").alias("row")).select("row")
    )
    return indexed.join(with_broadcast_hint(representatives), "row").select(
        "text", "toxic"
    )


def _count_batch_ngrams(batches: Batches) -> Batches:
    for chunk in chunk_text_batches(batches, COUNTING_CHUNK_BYTES):
        yield count_ngrams(chunk["text"], np.asarray(chunk["toxic"]))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_labels: int = 100_000
) -> ToxicityModel:
    """Train a toxicity model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    At most ``max_labels`` labelled ids are sampled by hash. Spark counts the n-grams of their full texts and stores
    the fitted models as scratch tables, so the number of n-grams is not limited.

    Rows with a null label or id are ignored, and an id with conflicting labels is treated as toxic. If there are no
    toxic examples, no text scores as toxic.
    """
    labels_by_doc = labels.where(
        F.col("toxic").cast("int").isin(0, 1) & F.isnotnull("doc_id")
    ).groupBy(long_id("doc_id"))
    sampled = (
        labels_by_doc.agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_labels)
    )
    examples = _deduplicate_examples(
        docs.select(long_id("doc_id"), sanitized_text()).join(
            F.broadcast(sampled), "doc_id"
        )
    )
    n_texts, n_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    counts = materialize(
        examples.mapInArrow(_count_batch_ngrams, COUNTS_SCHEMA)
        .groupBy("ngram")
        .agg(*[F.sum(name).alias(name) for name in ("n_uses", "n_ordinary", "n_toxic")])
        .where(F.col("n_ordinary") + F.col("n_toxic") >= MIN_TEXTS_PER_NGRAM)
    )
    class_models = ClassModels.fit(counts, n_texts)
    prior = math.log((n_toxic + 0.5) / (n_texts - n_toxic + 1))
    return ToxicityModel(class_models, class_models.likelihood_ratio(), prior)


def _sum_weights_by_broadcast(
    docs: DataFrame, weights: pa.Table, output_col: str
) -> DataFrame:
    """Add a struct of each text's total ``weight`` and ``n_words``, broadcasting the weights to avoid a shuffle."""
    lookup = pd.Index(np.asarray(weights["ngram"])), np.append(weights["weight"], 0)
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(lookup)

    def compute_totals(texts: pa.Array) -> pa.Array:
        (ngrams, values), words = broadcast_lookup.value, hash_normalized_words(texts)
        prefix_sums = sizes_to_offsets(
            sum(values[ngrams.get_indexer(terms)] for terms in ratio_terms(words))
        )
        columns = np.diff(prefix_sums[sizes_to_offsets(words.sizes)]), words.sizes
        return pa.StructArray.from_arrays(columns, ["weight", "n_words"])

    @F.arrow_udf("weight bigint, n_words bigint")
    def sum_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [
                    compute_totals(texts[rows])
                    for rows in text_slices(texts, SCORING_CHUNK_BYTES)
                ]
            )

    return docs.withColumn(output_col, sum_weights(sanitized_text()))


def _count_term_frequencies(batches: Batches) -> Batches:
    """Count the occurrences of each term in the text of each ``row``."""
    for chunk in chunk_text_batches(batches, SCORING_CHUNK_BYTES):
        words = hash_normalized_words(chunk["text"])
        row_ids = chunk["row"].take(words.owners())
        for terms in ratio_terms(words):
            grouped = pa.table({"row": row_ids, "ngram": terms}).group_by(
                ["row", "ngram"], use_threads=False
            )
            yield from grouped.aggregate([([], "count_all")]).rename_columns(
                {"count_all": "n_uses"}
            ).to_batches()


def _sum_weights_by_join(
    docs: DataFrame, weights: DataFrame, output_col: str
) -> DataFrame:
    """Like :func:`_sum_weights_by_broadcast`, for a weight table of any size. Duplicate texts are processed once."""
    digest_col = unique_column_name(docs, "digest")
    keyed = docs.withColumn(digest_col, F.sha2(sanitized_text(), 256))
    distinct = keyed.select(digest_col, sanitized_text()).dropDuplicates([digest_col])
    texts = materialize(
        distinct.withColumn("row", F.monotonically_increasing_id()), compression="zstd"
    )
    term_counts = materialize(
        texts.select("row", "text").mapInArrow(
            _count_term_frequencies, "row bigint, ngram bigint, n_uses bigint"
        )
    )
    sum_exprs = {
        "weight": F.col("n_uses") * F.col("weight"),
        "n_words": F.when(is_unigram(), F.col("n_uses")),
    }
    totals_struct = F.struct(
        [F.sum(value).alias(field) for field, value in sum_exprs.items()]
    ).alias(output_col)
    totals = (
        join_lookup_tables(term_counts, "left", ngram=weights)
        .groupBy("row")
        .agg(totals_struct)
        .join(texts, "row")
        .select(digest_col, output_col)
    )
    with_totals = join_lookup_tables(
        keyed, "left", **{digest_col: materialize(totals)}
    ).drop(digest_col)
    return with_totals.withColumn(
        output_col,
        F.struct(
            [F.zeroifnull(F.col(output_col)[field]).alias(field) for field in sum_exprs]
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add a toxicity score from 0 to 1 for each row's full text. A score of 0.5 or more predicts the toxic class.

    A text that is null or has no words gets the prior probability of the toxic class. The model's weights are broadcast
    if small enough and joined otherwise. Both strategies produce bit-identical scores.
    """
    totals_col = unique_column_name(docs, f"{output_col}_totals")
    local_weights = collect_if_small(model.ratio.weights, numbers_per_row=2)
    with_totals = (
        _sum_weights_by_join(docs, model.ratio.weights, totals_col)
        if local_weights is None
        else _sum_weights_by_broadcast(docs, local_weights, totals_col)
    )
    n_words = F.col(totals_col).n_words
    log_ratio = (F.col(totals_col).weight + n_words * model.ratio.per_word) * LOG_UNIT
    log_odds = (
        (log_ratio + model.prior)
        * EVIDENCE_WORD_COUNT
        / (n_words + EVIDENCE_WORD_COUNT)
    )
    return with_totals.withColumn(output_col, 1 / (1 + F.exp(-log_odds))).drop(
        totals_col
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    score_col = unique_column_name(docs, "score")
    return (
        score_toxicity(docs, model, score_col)
        .where(F.col(score_col) < threshold)
        .drop(score_col)
    )
