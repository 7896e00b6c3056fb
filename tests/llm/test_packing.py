import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tasteflow.llm import queries
from tasteflow.llm.bin_plans import best_fit_decreasing, fix_dominant_bins, plan_bins
from tasteflow.llm.packing import assemble_sequences, pack_documents, pack_pieces
from tasteflow.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, unpack_token_ids, generate_text, table

CAPACITY = 30


def length_histogram(lengths, capacity=CAPACITY):
    return np.bincount(np.array(lengths, int), minlength=capacity + 1)


def expand_packing_plan(plan):
    return [
        list(Counter(dict(contents)).elements())
        for contents, n_bins in plan
        for _ in range(n_bins)
    ]


def optimal_bin_count(lengths):
    load_states = {()}
    for length in lengths:
        load_states = {
            tuple(sorted([*loads[:bin_index], load + length, *loads[bin_index + 1 :]]))
            for loads in load_states
            for bin_index, load in enumerate([*loads, 0])
            if load + length <= CAPACITY
        }
    return min(map(len, load_states))


def assert_contiguous(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(max_examples=800, deadline=None)
@given(st.lists(st.integers(1, CAPACITY) | st.integers(6, 16), max_size=9))
def test_fixing_dominant_bins_preserves_optimal_bin_count(lengths):
    fixed_plan, counts = fix_dominant_bins(length_histogram(lengths))
    bins = expand_packing_plan(fixed_plan)
    remaining = np.repeat(np.arange(CAPACITY + 1), counts).tolist()
    assert sorted(sum(bins, remaining)) == sorted(lengths) and all(
        sum(items) <= CAPACITY for items in bins
    )
    assert len(bins) + optimal_bin_count(remaining) == optimal_bin_count(lengths)


@given(st.lists(st.integers(1, CAPACITY), max_size=80))
def test_histogram_best_fit_matches_per_item_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= CAPACITY), default=0
        )
        loads = list((Counter(loads) - Counter([best_load])).elements()) + [
            best_load + length
        ]
    assert sorted(
        map(sum, expand_packing_plan(best_fit_decreasing(length_histogram(lengths))))
    ) == sorted(loads)


def test_reduction_saves_bins_and_plan_size_stays_bounded():
    counts = length_histogram([5, 4, 4, 3, 2, 2], capacity=10)
    assert (
        len(expand_packing_plan(best_fit_decreasing(counts))),
        len(expand_packing_plan(plan_bins(counts))),
    ) == (3, 2)
    assert len(plan_bins(length_histogram(range(1, CAPACITY + 1)) * 10**12)) <= CAPACITY


def test_sequences_contain_every_token_exactly_once(spark, no_broadcasts):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    capacity = 64
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(20_000, seed=0),
        "a " * 63,
        *(generate_text(seed, seed) for seed in range(60)),
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(5, "the same row")] * 40]
    docs = table(spark, rows).withColumns(
        {"length": F.lit("x"), "sequence_id": F.lit(1)}
    )
    packed = pack_documents(docs, path, 1, capacity)
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        expected.update(
            (doc_id, start // capacity, start, ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        )

    pieces = packed.collect()
    assert (
        Counter((*piece[:3], tuple(unpack_token_ids(piece.ids))) for piece in pieces)
        == expected
    )
    assert (
        assert_contiguous(pieces, capacity)
        <= math.ceil(sum(piece.length for piece in pieces) / capacity) + 1
    )
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed).collect()
    }
    assert all(
        sequences[p.sequence_id][p.offset : p.offset + p.length]
        == unpack_token_ids(p.ids)
        for p in pieces
    )


def test_packing_preserves_columns_and_rejects_oversized_pieces(spark):
    schema = "doc_id bigint, length int, salt string, before string, offset string"
    pieces = table(spark, [(doc_id, 4, "s", "b", "o") for doc_id in range(9)], schema)
    packed = pack_pieces(pieces, 12).collect()
    assert assert_contiguous(packed, 12) == 3 and {
        (piece.salt, piece.before) for piece in packed
    } == {("s", "b")}
    with pytest.raises(ValueError, match="9 pieces have no length between 1 and 3"):
        pack_pieces(pieces, 3)


def test_empty_table(spark):
    assert queries.packing_layout(table(spark, [])).collect() == []


def test_query_sequence_count_is_within_one_percent_of_lower_bound(spark, sample_data):
    pieces = queries.packed_sequences(spark, sample_data).collect()
    assert assert_contiguous(pieces, 4_096) <= 1.01 * math.ceil(
        sum(piece.length for piece in pieces) / 4_096
    )
