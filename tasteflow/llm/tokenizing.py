"""Tokenize text with a ``tokenizers`` file, caching token ids so that each distinct word is encoded only once.

A BPE tokenizer never merges across its pre-tokenizer's word boundaries. Texts are therefore split at guaranteed word
boundaries, and the library encodes only the fragments missing from the worker's cache.
"""

import os
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tasteflow.llm.batches import MEGABYTE, to_binary_array, to_byte_buffer

CHUNK_BYTES = 4 * MEGABYTE
MAX_REMEMBERED_BYTES = 32 * MEGABYTE
FRAGMENTS_PER_CALL = 128

# UTF-8 leading bytes that cannot start a whitespace character. Non-ASCII whitespace starts with C2, E1, E2 or E3.
_IS_NON_WHITESPACE_START = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_PUNCTUATION = np.isin(np.arange(256), list(b",.;:!?"))
# Sample text covering every type of split point, used to check pre-tokenizer compatibility.
_PROBE_TEXT = "One two,  three.\nFour's 55;\n\nsix \n seven?! é: (eight)\t nine...\n10"


def resolve_tokenizer_path(name: str, base_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``base_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(base_dir or os.environ["TOKENIZER_DIR"], name)


def _fragment_offsets(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into fragments.

    Splits occur before a space or around a line feed when followed by non-whitespace, and between a letter and
    punctuation.
    """
    before_non_whitespace = np.append(_IS_NON_WHITESPACE_START[content[1:]], False)[
        : len(content)
    ]
    before_non_whitespace[offsets[offsets > 0] - 1] = False
    line_feed = before_non_whitespace & (content == ord("\n"))
    is_boundary = np.append(
        line_feed | before_non_whitespace & (content == ord(" ")), False
    )
    is_boundary[1:] |= line_feed
    is_boundary[1:-1] |= _IS_LETTER[content[:-1]] & _IS_PUNCTUATION[content[1:]]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _split_into_fragments(text: str) -> list[str]:
    content, offsets = to_byte_buffer(pa.array([text]))
    return (
        to_binary_array(content, _fragment_offsets(content, offsets))
        .cast(pa.string())
        .to_pylist()
    )


def _supports_fragment_splitting(tokenizer: Tokenizer) -> bool:
    """Check whether pre-tokenizing a text's fragments yields the same words as pre-tokenizing the whole text."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text)
            if tokenizer.normalizer is not None
            else text
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.pre_tokenizer is not None
        and pre_tokenize(_PROBE_TEXT)
        == [
            word
            for fragment in _split_into_fragments(_PROBE_TEXT)
            for word in pre_tokenize(fragment)
        ]
        and not any(
            token.lstrip
            or token.rstrip
            or len(_split_into_fragments(f"a{token.content}a")) > 1
            for token in added_tokens
        )
    )


class TokenEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, followed by ``end_id``.

    The tokenizer file is read at construction time, so executors do not need access to it. Falls back to encoding
    whole texts if the tokenizer's words can span fragment boundaries.
    """

    def __init__(self, path: str, end_id: int):
        self.definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        tokenizer = Tokenizer.from_str(self.definition)
        self.largest_id = max(end_id, *tokenizer.get_vocab().values())
        self.cuts_texts = _supports_fragment_splitting(tokenizer)
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated 32-bit token ids of all texts and the offsets that delimit each text."""
        content, offsets = to_byte_buffer(texts)
        boundaries = (
            _fragment_offsets(content, offsets)
            if self.cuts_texts
            else np.unique(offsets)
        )
        fragments = to_binary_array(content, boundaries).dictionary_encode()
        ids = self._look_up(fragments.dictionary).take(fragments.indices)
        id_offsets = np.asarray(ids.offsets)[np.searchsorted(boundaries, offsets)]
        return np.insert(
            np.asarray(ids.values), id_offsets[1:], self.end_id
        ), id_offsets + np.arange(len(id_offsets))

    def _look_up(self, fragments: pa.Array) -> pa.ListArray:
        indices = np.array(pc.index_in(fragments, self._known).fill_null(-1))
        cache_misses = fragments.filter(indices < 0)
        indices[indices < 0] = len(self._known) + np.arange(len(cache_misses))
        batches = batched(
            cache_misses.cast(pa.string()).to_numpy(zero_copy_only=False),
            FRAGMENTS_PER_CALL,
        )
        ids = pa.concat_arrays([self._known_ids, *map(self._encode_each, batches)])
        if (
            self._known.nbytes + cache_misses.nbytes + ids.nbytes
            <= MAX_REMEMBERED_BYTES
        ):
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, cache_misses]),
                ids,
            )
        return ids.take(indices)

    def _encode_each(self, fragments: tuple[str, ...]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            fragments, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(
            encoding.word_ids, np.arange(len(fragments) + 1)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.array(encoding.ids, np.uint32))
