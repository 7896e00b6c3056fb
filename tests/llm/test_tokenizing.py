from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tasteflow.llm import tokenizing
from tasteflow.llm.tokenizing import TokenEncoder, resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, generate_text

TRICKY_TEXTS = st.lists(
    st.text("aSté1 \n\t\r.,!'<|≯́ \u0085 　Σ日🙂", max_size=30), max_size=6
)


@cache
def encoders(path):
    return TokenEncoder(path, end_id=7), Tokenizer.from_file(path)


def assert_same_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:])[:-1]
    ] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=600, deadline=None)
@given(TRICKY_TEXTS)
@example(EDGE_CASE_TEXTS[1:])
def test_fragment_encoding_matches_full_text_encoding(name, texts):
    encoder, tokenizer = encoders(resolve_tokenizer_path(name))
    assert encoder.cuts_texts
    assert_same_ids(encoder, tokenizer, texts)


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 10_000)
    encoder, tokenizer = encoders.__wrapped__(
        resolve_tokenizer_path("byte_bpe_50k.json")
    )
    for seed in range(5):
        assert_same_ids(encoder, tokenizer, [generate_text(200, seed, vocabulary=900)])


def test_text_splitting_is_disabled_for_incompatible_tokenizer(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    encoder = TokenEncoder(str(tmp_path / "prefixed.json"), end_id=7)
    assert not encoder.cuts_texts
    assert_same_ids(encoder, tokenizer, EDGE_CASE_TEXTS[1:])
