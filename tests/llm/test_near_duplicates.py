import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tasteflow.llm import near_duplicates, queries
from tasteflow.llm.batches import splitmix64_hash
from tasteflow.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tasteflow.llm.signatures import UNSET, Banding, super_minhash
from tasteflow.llm.words import SHINGLE_HASH_MULTIPLIER, HashLists
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    reference_connected_components,
    generate_text,
    generate_words,
    table,
)


def shingle_set(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_duplicate_groups(texts, width, min_percent=80):
    shingles = {key: shingle_set(text, width) for key, text in texts.items()}
    edges = [
        (left, right)
        for (left, a), (right, b) in combinations(
            sorted(shingles.items(), key=lambda item: len(item[1])), 2
        )
        if a
        and 100 * len(a) >= min_percent * len(b)
        and 100 * len(a & b) >= min_percent * len(a | b)
    ]
    group_ids = reference_connected_components(shingles, edges)
    return {
        key: (key, len(shingles[key]), group_ids[key], group_ids[key] == key)
        for key in shingles
    }


def apply_random_edits(words, n_edits, seed):
    rng, words = random.Random(seed), list(words)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def assign_random_ids(texts):
    return dict(zip(random.Random(0).sample(range(-(2**40), 2**40), len(texts)), texts))


def to_hash_lists(sets):
    return HashLists(
        np.array(list(map(len, sets))),
        splitmix64_hash(np.concatenate(sets).astype(np.uint64)),
    )


def test_early_stopping_matches_full_permutation_signatures(monkeypatch):
    monkeypatch.setattr("tasteflow.llm.signatures.ELEMENTS_AT_ONCE", 13)
    sets = to_hash_lists(
        [np.arange(size) + 1_000 * size for size in (1, 0, 2, 7, 40, 300)]
    )
    n_slots = 24
    expected = np.full((len(sets.sizes), n_slots), UNSET)
    for set_index, element in zip(sets.owners(), sets.hashes):
        slots = list(range(n_slots))
        for step, step_hash in enumerate(
            splitmix64_hash(
                element
                + np.arange(1, n_slots + 1, dtype="u8") * SHINGLE_HASH_MULTIPLIER
            ).tolist()
        ):
            swap_index = step + (step_hash >> 32) * (n_slots - step) // 2**32
            slots[step], slots[swap_index] = slots[swap_index], slots[step]
            expected[set_index, slots[step]] = min(
                expected[set_index, slots[step]], step * 2**32 + step_hash % 2**32
            )
    assert (super_minhash(sets, n_slots) == expected).all()


def test_estimates_are_unbiased_with_less_variance_than_minhash():
    left, right = (
        to_hash_lists([np.arange(45) + shift + 100 * trial for trial in range(1_500)])
        for shift in (0, 15)
    )
    estimates = (super_minhash(left, 128) == super_minhash(right, 128)).mean(axis=1)
    assert (
        estimates.mean() == pytest.approx(0.5, abs=0.005)
        and estimates.var() < 0.7 * 0.25 / 128
    )
    assert Banding.for_similarity(0.8).miss_rate(0.8) < 1e-5


@pytest.mark.parametrize(("width", "min_percent"), [(2, 80), (5, 80), (1, 50)])
def test_groups_match_brute_force(spark, width, min_percent):
    base_words = generate_words(400, seed=1)
    chain = [" ".join(base_words[start : start + 100]) for start in range(0, 300, 9)]
    variants = [
        apply_random_edits(generate_words(120, seed), n_edits, n_edits)
        for seed in range(2, 12)
        for n_edits in range(9)
    ]
    boundary_cases = [
        "a b c d e",
        "A B\tC d e f",
        "a b c d e f g h",
        "É x",
        "é x",
        "WORD",
        "",
        None,
    ]
    texts = assign_random_ids(
        [
            *EDGE_CASE_TEXTS,
            *chain,
            *variants,
            *boundary_cases,
            *["copied as it is"] * 30,
        ]
    )
    actual = near_duplicate_groups(table(spark, texts.items()), width, min_percent)
    assert collect_by_id(actual) == reference_duplicate_groups(
        texts, width, min_percent
    )


def test_tiled_verification_of_hot_buckets_matches_brute_force(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(near_duplicates, "SETS_PER_BLOCK", 12)
    monkeypatch.setattr(near_duplicates, "FEW_BLOCKS", 1)
    base_words = generate_words(100, seed=1)
    passage = generate_text(80, seed=2)
    variants = [
        apply_random_edits(base_words, 1 + seed % 7, seed) for seed in range(120)
    ]
    shared_prefix_texts = [
        f"{passage} {generate_text(30, 1_000 + seed % 55)} {seed}" for seed in range(60)
    ]
    texts = dict(
        enumerate(
            [
                apply_random_edits(base_words, 9, seed=-1),
                *variants,
                *shared_prefix_texts,
            ]
        )
    )
    assert collect_by_id(
        near_duplicate_groups(table(spark, texts.items()), 2)
    ) == reference_duplicate_groups(texts, 2)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long_doc_words = generate_words(150_000, seed=1, vocabulary=10**6)
    retained_rows = [
        (1, " ".join(long_doc_words)),
        (3, "same id, greater text"),
        (4, None),
        (5, None),
        (6, "twice"),
    ]
    dropped_rows = [
        (2, apply_random_edits(long_doc_words, 500, seed=1)),
        (3, "same id"),
        (6, "twice"),
        (7, "TWICE"),
        (None, "no id"),
    ]
    prefix_row = (8, " ".join(long_doc_words[:100_000]))
    docs = table(spark, [*retained_rows, *dropped_rows, prefix_row]).select(
        F.lit("x").alias("kept"), F.lit(0).alias("id"), "*"
    )
    assert sorted(drop_near_duplicates(docs).collect()) == [
        ("x", 0, *row) for row in [*retained_rows, prefix_row]
    ]


def test_empty_table(spark):
    assert near_duplicate_groups(table(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_data):
    texts = dict(
        queries.read_corpus_table(spark, sample_data).select("doc_id", "text").collect()
    )
    assert collect_by_id(
        queries.duplicate_documents(spark, sample_data)
    ) == reference_duplicate_groups(texts, 2)
