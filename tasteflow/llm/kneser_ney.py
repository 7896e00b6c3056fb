"""Interpolated Kneser-Ney bigram models for ordinary and toxic text, fitted on shared counts.

Independently fitted models would differ mostly by noise: toxic texts are scarce, so every rare expression would look
class-specific. Instead, both models start from the pooled counts. A class deviates from them only for n-grams that are
significantly associated with it, and a bigram without such evidence inherits the lifts of its last word.

The models are Spark tables whose size grows with the number of n-grams. Their array columns have one entry per class.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasteflow.llm.batches import to_binary_array, to_byte_buffer, is_run_start
from tasteflow.llm.words import HashLists, hash_words
from tasteflow.operators.lookups import join_lookup_tables
from tasteflow.operators.reports import create_literal_table, union_all
from tasteflow.sources.storage import materialize

ORDINARY, TOXIC = 0, 1
DISCOUNT = 0.75
# An n-gram is distinctive for a class if its G statistic exceeds this (a 1 in 2,000 event by chance)...
MIN_EVIDENCE = 12.0
# ...and if that class uses it this many times as often as the other.
MIN_ODDS_RATIO = 4.0
# Log ratios are stored as integer multiples of this, so that sums do not depend on summation order.
LOG_UNIT = 2.0**-24

# An n-gram is packed into one integer, with the previous word's id in the high bits. Ids 0 and 1 are reserved.
ID_BITS = 31
NO_WORD, TEXT_START = 0, 1
COUNTS_SCHEMA = "ngram bigint, n_uses bigint, n_ordinary bigint, n_toxic bigint"

_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)


def hash_normalized_words(texts: pa.Array) -> HashLists:
    """Lowercase each text, split it on non-alphanumeric ASCII characters and hash the words."""
    content, offsets = to_byte_buffer(pc.utf8_lower(texts))
    return hash_words(
        pc.ascii_split_whitespace(
            to_binary_array(_PUNCTUATION_TO_SPACE[content], offsets).view(pa.string())
        )
    )


def _get_bigram_ids(words: HashLists) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous and current word id at each position."""
    ids = np.maximum(words.hashes >> (64 - ID_BITS), TEXT_START + 1).astype(np.int64)
    return np.where(is_run_start(words.owners()), TEXT_START, np.roll(ids, 1)), ids


def count_ngrams(texts: pa.Array, toxic: np.ndarray) -> pa.RecordBatch:
    """Count the total occurrences and per-class document frequency of each unigram and bigram."""
    words = hash_normalized_words(texts)
    previous_ids, ids = _get_bigram_ids(words)
    codes, ngrams = pd.factorize(np.concatenate([ids, previous_ids << ID_BITS | ids]))
    occurrences = np.sort(codes * len(texts) + np.tile(words.owners(), 2))
    ngram_idx, text_idx = np.divmod(occurrences[is_run_start(occurrences)], len(texts))
    n_ordinary, n_toxic = (
        np.bincount(ngram_idx[toxic[text_idx] == label], minlength=len(ngrams))
        for label in (0, 1)
    )
    return pa.record_batch(
        {
            "ngram": ngrams,
            "n_uses": np.bincount(codes),
            "n_ordinary": n_ordinary,
            "n_toxic": n_toxic,
        }
    )


def is_unigram() -> Column:
    """Check whether ``ngram`` is a single word with no context."""
    return F.shiftright("ngram", ID_BITS) == NO_WORD


def ratio_terms(words: HashLists) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's unigram, context and bigram keys for looking up :class:`LikelihoodRatio` weights."""
    previous_ids, ids = _get_bigram_ids(words)
    return ids, previous_ids << ID_BITS, previous_ids << ID_BITS | ids


def _per_class_array(value: Callable[[int], Column]) -> Column:
    return F.array(value(ORDINARY), value(TOXIC))


def _log_ratio(values: Column) -> Column:
    return F.log(values[TOXIC] / values[ORDINARY])


def _with_lifts(
    ngrams: DataFrame, class_sizes: Sequence[float], base_lifts: Column
) -> DataFrame:
    """Add ``lifts``, the per-class multipliers of the pooled count. They equal ``base_lifts`` unless ``distinctive``."""
    observed = [F.col("n_ordinary"), F.col("n_toxic")]
    sizes = [size * base_lifts[label] for label, size in enumerate(class_sizes)]
    shares = [size / sum(sizes) for size in sizes]
    g_stat = 2 * sum(
        n * F.log(F.greatest(n, F.lit(1)) / (share * sum(observed)))
        for n, share in zip(observed, shares)
    )
    ngram_lifts = [
        (n + share) / (share * (sum(observed) + 1))
        for n, share in zip(observed, shares)
    ]
    distinctive = (g_stat > MIN_EVIDENCE) & (
        F.greatest(*ngram_lifts) > MIN_ODDS_RATIO * F.least(*ngram_lifts)
    )
    lifts = _per_class_array(
        lambda label: base_lifts[label]
        * F.when(F.col("distinctive"), ngram_lifts[label]).otherwise(1.0)
    )
    return ngrams.withColumn("distinctive", distinctive).withColumn("lifts", lifts)


def _compute_smoothing_terms(vocabulary: DataFrame, bigrams: DataFrame) -> DataFrame:
    """Compute each word's continuation probability, plus its backoff mass and total mass as a context."""
    word_stats = bigrams.groupBy("word").agg(
        F.sum(F.col("n_uses") - 1).alias("n_repeats")
    )
    context_stats = bigrams.groupBy(F.col("previous").alias("word")).agg(
        F.sum(F.col("n_uses") - DISCOUNT).alias("discounted"),
        _per_class_array(lambda label: F.sum(F.col("mass")[label])).alias("seen_mass"),
    )
    words = materialize(
        vocabulary.join(word_stats, "word", "left").join(context_stats, "word", "left")
    )
    n_histories = F.col("n_uses") - F.zeroifnull("n_repeats")
    lifts = F.col("lifts")
    pooled, totals = words.agg(
        F.sum(n_histories),
        _per_class_array(lambda label: F.sum(n_histories * lifts[label])),
    ).first()
    backoff_mass = _per_class_array(
        lambda label: (F.col("n_followed") - F.zeroifnull("discounted"))
        * totals[label]
        / pooled
    )
    return words.select(
        "word",
        _per_class_array(
            lambda label: n_histories * lifts[label] / totals[label]
        ).alias("continuation"),
        backoff_mass.alias("backoff_mass"),
        _per_class_array(
            lambda label: backoff_mass[label] + F.zeroifnull(F.col("seen_mass")[label])
        ).alias("context_mass"),
    )


class LikelihoodRatio(NamedTuple):
    """Additive weights for a text's log-likelihood ratio (toxic minus ordinary), in units of ``LOG_UNIT``.

    Each word contributes ``per_word`` plus the ``weight`` of each of its :func:`ratio_terms` found in ``weights``.
    """

    weights: DataFrame
    per_word: int


@dataclass(frozen=True)
class ClassModels:
    """Per-class bigram language models.

    P(word | previous) = (``mass`` + ``backoff_mass`` * ``continuation``) / ``context_mass``.

    ``bigrams`` holds ``mass`` and ``words`` holds the other terms. The ``NO_WORD`` row of ``words`` represents any
    out-of-vocabulary word.
    """

    words: DataFrame
    bigrams: DataFrame

    @staticmethod
    def fit(counts: DataFrame, n_texts: int) -> "ClassModels":
        """Fit both models on materialized :func:`count_ngrams` totals for ``n_texts`` texts. Rare n-grams may be pruned.

        A pruned bigram's count goes to its context's backoff mass and to its word's continuation count, as in
        Siivola et al., "On growing and pruning Kneser-Ney smoothed n-gram models" (2007).
        """
        unit_lifts = F.lit([1.0, 1.0])
        unigrams = counts.where(is_unigram()).withColumnRenamed("ngram", "word")
        class_sizes = unigrams.agg(
            *[F.zeroifnull(F.sum(name)) + 1.0 for name in ("n_ordinary", "n_toxic")]
        ).first()
        unigrams = _with_lifts(unigrams, class_sizes, unit_lifts)

        id_columns = {
            "previous": F.shiftright("ngram", ID_BITS),
            "word": F.col("ngram") % (1 << ID_BITS),
        }
        distinctive_words = materialize(
            unigrams.where("distinctive").select(
                "word", F.col("lifts").alias("word_lifts")
            )
        )
        bigrams = join_lookup_tables(
            counts.where(~is_unigram()).withColumns(id_columns),
            "left",
            word=distinctive_words,
        )
        mass = _per_class_array(
            lambda label: (F.col("n_uses") - DISCOUNT) * F.col("lifts")[label]
        )
        bigrams = _with_lifts(
            bigrams, class_sizes, F.coalesce("word_lifts", unit_lifts)
        ).withColumn("mass", mass)

        special_tokens = [(NO_WORD, 1, 1), (TEXT_START, 0, max(n_texts, 1))]
        vocabulary = (
            create_literal_table(
                counts.sparkSession,
                special_tokens,
                "word bigint, n_uses bigint, n_followed bigint",
            )
            .withColumn("lifts", unit_lifts)
            .union(unigrams.select("word", "n_uses", "n_uses", "lifts"))
        )
        return ClassModels(
            _compute_smoothing_terms(vocabulary, bigrams),
            bigrams.select("previous", "word", "mass", "distinctive"),
        )

    def likelihood_ratio(self) -> LikelihoodRatio:
        """Compute the log-likelihood ratio weights of the toxic model relative to the ordinary model.

        A bigram that inherits its last word's lifts scales that word's backoff probability equally in both classes.
        The factor cancels in the ratio, so only distinctive bigrams need a weight.
        """
        continuation = F.col("continuation")
        backoff_mass = F.col("backoff_mass")
        ordinary, toxic = (
            self.words.where(F.col("word") == NO_WORD).first().continuation
        )
        oov_weight = math.log(toxic / ordinary)
        distinctive_bigrams = join_lookup_tables(
            materialize(self.bigrams.where("distinctive")),
            previous=self.words.select(F.col("word").alias("previous"), backoff_mass),
            word=self.words.select("word", continuation),
        )
        gain = _per_class_array(
            lambda label: 1
            + F.col("mass")[label] / (backoff_mass[label] * continuation[label])
        )
        backoff_weight = _log_ratio(backoff_mass) - _log_ratio(F.col("context_mass"))
        target_words = self.words.where(F.col("word") != TEXT_START)
        terms = [
            target_words.select(
                F.col("word").alias("ngram"),
                (_log_ratio(continuation) - oov_weight).alias("weight"),
            ),
            self.words.select(
                F.shiftleft("word", ID_BITS).alias("ngram"),
                backoff_weight.alias("weight"),
            ),
            distinctive_bigrams.select(
                (F.shiftleft("previous", ID_BITS) + F.col("word")).alias("ngram"),
                _log_ratio(gain).alias("weight"),
            ),
        ]
        weights = union_all(terms).withColumn(
            "weight", F.rint(F.col("weight") / LOG_UNIT).cast("bigint")
        )
        return LikelihoodRatio(
            materialize(weights.where("weight <> 0")), round(oov_weight / LOG_UNIT)
        )
