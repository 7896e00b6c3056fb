import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tasteflow.llm import queries
from tasteflow.llm.token_counts import count_tokens
from tasteflow.llm.tokenizing import resolve_tokenizer_path
from tasteflow.llm.unigram import PieceCounter, UnigramVocabulary, read_vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, table


def build_reference_tokenizer(vocabulary):
    byte_pieces = [
        (f"<0x{byte:02X}>", 0.0) for byte in range(256)
    ] * vocabulary.byte_fallback
    pieces = [("<unk>", 0.0), *byte_pieces, *vocabulary.scores.items()]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(resolve_tokenizer_path("piece_bpe_32k.model"))


@settings(max_examples=500, deadline=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
    ),
    st.booleans(),
    st.lists(st.text("aaabbé日", min_size=1, max_size=14), max_size=8),
)
def test_counts_match_reference_tokenizer_for_ties_and_unknown_characters(
    scores, byte_fallback, words
):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    counter = PieceCounter(vocabulary)
    reference_model = build_reference_tokenizer(vocabulary).model
    assert [counter.count(word) for word in words] == [
        len(reference_model.tokenize(word)) for word in words
    ]


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"a": -1.0, "b": -1.0, "cd": -1.0, "abc": -2.0, "d": -1.0, "c": -9.0}
    assert PieceCounter(UnigramVocabulary(scores)).count("abcd") == 3


def test_counts_tokens_for_every_row_including_edge_cases(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, generate_text(150_000, seed=1), "again", "again"]
    rows = [(None if text == "word" else i // 2, text) for i, text in enumerate(texts)]
    docs = table(spark, rows).withColumns({"N_TOKENS": F.lit("old"), "other": F.lit(1)})
    result = count_tokens(docs, vocabulary)
    tokenizer = build_reference_tokenizer(vocabulary)
    assert result.columns == [
        "doc_id",
        "text",
        "n_tokens",
        "other",
    ] and result.count() == len(rows)
    assert all(
        row.n_tokens == len(tokenizer.encode(row.text or ""))
        for row in result.collect()
    )


def test_empty_table(spark, vocabulary):
    assert count_tokens(table(spark, []), vocabulary).collect() == []


def test_read_vocabulary_loads_unigram_json_and_rejects_bpe_json(tmp_path):
    build_reference_tokenizer(UnigramVocabulary({"▁": -1.0, "a": -2.5})).save(
        str(tmp_path / "unigram.json")
    )
    assert read_vocabulary(str(tmp_path / "unigram.json")).scores["a"] == -2.5
    with pytest.raises(ValueError, match="no unigram model"):
        read_vocabulary(resolve_tokenizer_path("byte_bpe_50k.json"))


def test_query_matches_reference_tokenizer(spark, sample_data, vocabulary):
    tokenizer = build_reference_tokenizer(vocabulary)
    docs = queries.read_corpus_table(spark, sample_data).collect()
    expected = {row.doc_id: len(tokenizer.encode(row.text or "")) for row in docs}
    assert dict(queries.unigram_token_counts(spark, sample_data).collect()) == expected
