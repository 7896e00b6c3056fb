import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tasteflow.llm import anchors, queries, repeats
from tasteflow.llm.repeats import remove_repeats
from tasteflow.llm.suffix_buckets import bucket_pointers
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, generate_text, table


def reference_repeat_removal(texts, window):
    """Return the original byte count, removed spans and retained bytes for each document ID."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        content = (text or "").encode()
        repeat_mask = bytearray(len(content))
        for start in range(len(content) - window + 1):
            if content[start : start + window] in seen:
                repeat_mask[start : start + window] = b"x" * window
            seen.add(content[start : start + window])
        retained = bytes(
            byte for byte, is_repeat in zip(content, repeat_mask) if not is_repeat
        )
        results[doc_id] = (
            len(content),
            [match.span() for match in re.finditer(b"x+", repeat_mask)],
            retained,
        )
    return results


def assert_removal_matches_reference(docs, texts, window):
    actual = {
        key: row[1:4]
        for key, row in collect_by_id(remove_repeats(docs, window)).items()
    }
    assert actual == reference_repeat_removal(texts, window)


def make_texts_with_repeats(seed):
    """Generate texts with shared, unique and periodic passages, plus repeats around the 100-byte threshold."""
    rng = random.Random(seed)
    passages = [generate_text(60, i).replace("a", "ä") for i in range(6)]

    def make_segment():
        shared = rng.choice(passages)[rng.randrange(40) :][
            : rng.choice([60, 90, 95, 100, 400])
        ]
        return rng.choice(
            [
                shared,
                shared,
                generate_text(9, rng.random()),
                rng.choice(["a", "ab", "abc "]) * 52,
            ]
        )

    boundary_cases = [
        passages[0].replace("ä", "A")[:length] for length in (99, 99, 100, 101, 100)
    ] + ["z" * 101, "y" * 100]
    return [
        *EDGE_CASE_TEXTS,
        *boundary_cases,
        *("".join(make_segment() for _ in range(rng.randrange(6))) for _ in range(150)),
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"ab" * 9, b"a" * 20]), max_size=15),
    st.integers(8, 45),
)
def test_bucket_pointers_rank_suffixes_by_prefix(parts, depth):
    content = b"".join(parts)
    prefixes = [content[start : start + depth] for start in range(len(content))]
    ordered = sorted(prefixes)
    assert bucket_pointers(np.frombuffer(content, np.uint8), depth).tolist() == [
        ordered.index(p) + 1 for p in prefixes
    ]


@pytest.mark.parametrize("window", [8, 37, 100])
def test_removal_matches_brute_force(spark, window):
    texts = make_texts_with_repeats(window)
    texts = dict(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    assert_removal_matches_reference(table(spark, texts.items()), texts, window)


def test_hot_anchors_and_small_chunks_do_not_change_result(
    spark, monkeypatch, no_broadcasts
):
    limits = {
        "MAX_ANCHOR_BYTES": 1_500,
        "SORTING_BYTES": 400,
        "CUTTING_BYTES": 900,
        "ANCHORING_BYTES": 2_000,
    }
    for name, value in limits.items():
        monkeypatch.setattr(repeats, name, value)
    monkeypatch.setattr(anchors, "WINDOWS_PER_SLICE", 150)
    texts = dict(enumerate(make_texts_with_repeats(1)))
    assert_removal_matches_reference(table(spark, texts.items()), texts, 100)


def test_frequent_passage_does_not_emit_one_span_per_window(spark, monkeypatch):
    n_spans = spark.sparkContext.accumulator(0)
    original_find_repeats = repeats._find_repeats

    def find_and_count_repeats(batches, window):
        for spans in original_find_repeats(batches, window):
            n_spans.add(len(spans))
            yield spans

    monkeypatch.setattr(repeats, "_find_repeats", find_and_count_repeats)
    monkeypatch.setattr(repeats, "MAX_ANCHOR_BYTES", 1_500)
    passage = generate_text(150, seed=2)
    texts = {doc_id: f"{doc_id} {passage} {doc_id}" for doc_id in range(400)}
    assert_removal_matches_reference(table(spark, texts.items()), texts, 100)
    assert 0 < n_spans.value < len(texts) * len(passage) / 5


def test_long_texts_edge_case_ids_and_conflicting_column_names(spark):
    long_text = generate_text(60_000, seed=1)
    texts = {
        2**62: long_text + long_text[1_000:90_000],
        1: "b" * 150,
        -(2**62): long_text[200_000:],
        3: "a" * 300,
    }
    docs = table(
        spark,
        [*texts.items(), (None, long_text), (1, "a" * 150), (1, None), (3, "a" * 300)],
    )
    assert_removal_matches_reference(
        docs.withColumns({"items": F.lit(0), "kept": F.lit(0)}), texts, 100
    )


def test_split_multibyte_character_decodes_to_replacement_character(spark):
    cleaned = collect_by_id(
        remove_repeats(table(spark, [(1, "abcdefgä"), (2, "abcdefgö!")]), window=8)
    )
    assert (cleaned[2].kept, cleaned[2].text) == (b"\xb6!", "�!")


def test_empty_table(spark):
    assert remove_repeats(table(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_data):
    texts = dict(
        queries.read_corpus_table(spark, sample_data).select("doc_id", "text").collect()
    )
    expected = {
        key: (
            key,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for key, (n_bytes, spans, retained) in reference_repeat_removal(
            texts, 100
        ).items()
    }
    assert collect_by_id(queries.repeated_passages(spark, sample_data)) == expected
