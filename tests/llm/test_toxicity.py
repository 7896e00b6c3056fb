"""Tests for the toxicity classifier. All insults are synthetic test data."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tasteflow.llm import kneser_ney, queries
from tasteflow.llm.kneser_ney import (
    COUNTS_SCHEMA,
    DISCOUNT,
    NO_WORD,
    TEXT_START,
    ClassModels,
    count_ngrams,
)
from tasteflow.llm.toxicity import (
    EVIDENCE_WORD_COUNT,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tasteflow.operators import broadcasts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    generate_words,
    table,
)
from tests.support import get_executed_plan

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["grumblewort", "Snarkle,", "dimwiddle!", "go away"]


def labelled_text(seed):
    """Return (text, label); every fifth seed is toxic. All texts have 'go' and 'away', adjacent only if toxic."""
    rng = random.Random(seed)
    words = generate_words(80, seed, vocabulary=300)
    words[10], words[30] = "go", "away"
    if seed % 5 == 0:
        for position in rng.sample(range(40, 80), 3):
            words[position] = rng.choice(INSULTS)
    return " ".join(words), int(seed % 5 == 0)


def fit_class_models(spark, examples):
    texts, labels = zip(*examples)
    counts = count_ngrams(pa.array(texts), np.array(labels))
    return ClassModels.fit(
        table(spark, zip(*counts.to_pydict().values()), COUNTS_SCHEMA), len(texts)
    )


def reference_probabilities(models):
    """Return a function that computes P(word | previous) for both classes directly from the model tables."""
    word_stats = collect_by_id(models.words)
    bigram_masses = {
        (row.previous, row.word): row.mass for row in models.bigrams.collect()
    }

    def probabilities(previous, word):
        context = word_stats.get(previous, word_stats[NO_WORD])
        target = word_stats.get(word, word_stats[NO_WORD])
        backoff = np.multiply(context.backoff_mass, target.continuation)
        return (bigram_masses.get((previous, word), 0) + backoff) / context.context_mass

    return probabilities


def score_texts(spark, model, texts):
    scored = score_toxicity(table(spark, enumerate(texts)), model)
    return np.array([row.score for row in sorted(scored.collect())])


def word_id(word):
    return count_ngrams(pa.array([word]), np.array([0]))["ngram"][0].as_py()


def train(spark, examples, **kwargs):
    docs = table(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)])
    labels = table(
        spark,
        [(doc_id, label) for doc_id, (_, label) in enumerate(examples)],
        LABELS_SCHEMA,
    )
    return train_toxicity(
        docs.withColumns({"toxic": F.lit(1), "row": F.lit(0)}), labels, **kwargs
    )


@pytest.fixture(scope="module")
def model(spark):
    return train(
        spark,
        [
            *map(labelled_text, range(400)),
            *((text, 0) for text in EDGE_CASE_TEXTS),
            ("no label", None),
        ],
    )


def test_both_classes_match_standard_kneser_ney_below_evidence_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(kneser_ney, "MIN_EVIDENCE", np.inf)
    texts = [generate_words(30, seed, vocabulary=12) for seed in range(6)]
    models = fit_class_models(
        spark, [(" ".join(words), i % 2) for i, words in enumerate(texts)]
    )
    probabilities = reference_probabilities(models)
    bigrams = Counter(pair for words in texts for pair in pairwise(["<s>", *words]))
    unigrams = Counter(word for words in texts for word in words)
    n_contexts = Counter(word for _, word in bigrams)
    for previous in unigrams.keys() - {words[-1] for words in texts}:
        n_successors = sum(first == previous for first, _ in bigrams)
        for word in unigrams:
            backoff = DISCOUNT * n_successors * n_contexts[word] / (len(bigrams) + 1)
            expected = (
                max(bigrams[previous, word] - DISCOUNT, 0) + backoff
            ) / unigrams[previous]
            assert probabilities(word_id(previous), word_id(word)) == pytest.approx(
                [expected, expected]
            )


def test_probabilities_sum_to_one_per_class_and_context(model):
    probabilities = reference_probabilities(model.languages)
    words = list(collect_by_id(model.languages.words))
    for previous in [*words[:30], word_id("go"), TEXT_START, word_id("neverseen")]:
        assert sum(probabilities(previous, word) for word in words) == pytest.approx(
            [1, 1]
        )


def test_scores_match_likelihood_ratio_of_full_models(spark, model):
    texts = [labelled_text(seed)[0] + " neverseen go" for seed in range(390, 410)]
    probabilities = reference_probabilities(model.languages)
    expected = []
    for text in texts:
        ids = list(map(word_id, text.split()))
        clean_logp, toxic_logp = sum(
            np.log(probabilities(*pair)) for pair in pairwise([TEXT_START, *ids])
        )
        expected.append(
            (toxic_logp - clean_logp + model.prior)
            * EVIDENCE_WORD_COUNT
            / (len(ids) + EVIDENCE_WORD_COUNT)
        )
    scores = score_texts(spark, model, texts)
    assert np.log(scores / (1 - scores)) == pytest.approx(expected, abs=1e-5)


def test_join_fallback_matches_broadcast_scores(
    spark, spark_settings, model, monkeypatch
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(labelled_text(seed)[0] for seed in range(30)),
        *["go away"] * 20,
    ]
    docs = table(spark, [*enumerate(texts), (None, "no id"), (None, "no id")])
    docs = docs.withColumns(
        {name: F.lit(1) for name in ("digest", "row", "weight", "score_totals")}
    )
    broadcast_rows = Counter(score_toxicity(docs, model).collect())
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_BYTES", 0)
    with spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = score_toxicity(docs, model)
        assert joined.columns == [
            *docs.columns,
            "score",
        ] and "Join" in get_executed_plan(joined)
        assert Counter(joined.collect()) == broadcast_rows
        assert score_toxicity(table(spark, []), model).collect() == []


def test_drop_toxic_scores_each_text_once_without_shuffle(spark, model):
    plan = get_executed_plan(
        drop_toxic(spark.range(3).selectExpr("string(id) AS text"), model)
    )
    assert plan.count("weigh(") == 1 and "Exchange" not in plan


def test_classifies_held_out_texts_and_is_sensitive_to_word_order(spark, model):
    texts, labels = zip(*map(labelled_text, range(1_000, 1_500)))
    assert np.mean((score_texts(spark, model, texts) >= 0.5) == labels) >= 0.99
    adjacent_score, separated_score = score_texts(
        spark, model, ["go away, go away", "away ba go ba away ba go"]
    )
    assert adjacent_score > 0.5 > separated_score


def test_toxic_near_duplicates_do_not_bias_clean_words(spark):
    clean_text = generate_text(100, seed=7, vocabulary=10**6)
    near_duplicates = [(f"{clean_text} grumblewort {i}", 1) for i in range(150)]
    model = train(
        spark, [*map(labelled_text, range(200)), *near_duplicates], max_labels=300
    )
    assert score_texts(spark, model, [clean_text])[0] < 0.5


def test_training_keeps_partial_overlaps_and_counts_near_duplicates_once_per_label(
    spark,
):
    passage = generate_text(30, seed=1, vocabulary=10**6)
    original = generate_text(100, seed=2, vocabulary=10**6)
    overlapping = [
        (f"shared {passage} {generate_text(90, seed)}", 0) for seed in range(100)
    ]
    near_duplicates = [(f"shared {original} {i}", i % 2) for i in range(20)]
    model = train(spark, overlapping + near_duplicates)
    n_clean, n_toxic = len(overlapping) + 1, 1
    assert (n_toxic + 0.5) / np.exp(model.prior) - 1 == pytest.approx(n_clean)


def test_every_row_is_scored_on_its_full_text(spark, model):
    clean_text = generate_text(200_000, seed=1, vocabulary=300)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, clean_text]),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
    ]
    docs = table(spark, [*rows, (99, clean_text + " grumblewort" * 6_000)]).withColumn(
        "score", F.lit("theirs")
    )
    scores = {row.doc_id: row.score for row in score_toxicity(docs, model).collect()}
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[0] == scores[1] == pytest.approx(0.2, abs=0.01) and scores[99] > 0.5
    assert Counter(map(tuple, drop_toxic(docs, model).collect())) == Counter(
        (*row, "theirs") for row in rows
    )


@pytest.mark.parametrize(
    "examples", [[], [("only clean", 0)] * 5], ids=["no rows", "no toxic rows"]
)
def test_nothing_is_flagged_without_toxic_training_examples(spark, examples):
    model = train(spark, examples)
    assert (score_texts(spark, model, ["", "grumblewort", "only clean"]) < 0.5).all()
    assert score_toxicity(table(spark, []), model).collect() == []


def test_toxicity_query_does_not_leak_held_out_labels(spark, sample_data, tmp_path):
    scores = queries.toxicity_scores(spark, sample_data)
    labels = queries.read_corpus_table(spark, sample_data, "labels")
    held_out = scores.where("held_out").join(labels, "doc_id")
    accuracy, toxic_rate = held_out.agg(
        F.avg((F.col("predicted") == F.col("toxic")).cast("int")), F.avg("toxic")
    ).first()
    assert accuracy > max(0.95, 1 - toxic_rate)

    queries.read_corpus_table(spark, sample_data).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_labels = labels.join(scores, "doc_id").selectExpr(
        "doc_id", "if(held_out, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert collect_by_id(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == collect_by_id(scores)
