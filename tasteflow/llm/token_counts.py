"""Count tokens with a unigram vocabulary to budget a corpus without encoding it. Requires no shuffle."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteflow.llm.batches import MEGABYTE, sizes_to_offsets, text_slices
from tasteflow.llm.rows import sanitized_text
from tasteflow.llm.unigram import WORD_BOUNDARY_MARKER, PieceCounter, UnigramVocabulary
from tasteflow.session import broadcast_with_code

CHUNK_BYTES = 4 * MEGABYTE
MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_LENGTH = 32


class _CachedTokenCounter:
    """Sums per-word token counts. Each worker caches the first words it sees, which tend to be the common ones."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self._vocabulary, self._known = vocabulary, {}

    @cached_property
    def _pieces(self) -> PieceCounter:
        return PieceCounter(self._vocabulary)

    def count(self, texts: pa.Array) -> np.ndarray:
        normalized = pc.replace_substring(texts, WORD_BOUNDARY_MARKER, " ")
        word_lists = pc.split_pattern(normalized, " ")
        words = word_lists.flatten().dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        counts = np.array(
            [self._known.get(word) or self._count_word(word) for word in distinct_words]
        )
        totals = np.diff(
            sizes_to_offsets(counts[np.asarray(words.indices)])[
                np.asarray(word_lists.offsets)
            ]
        )
        # No word boundary marker is prepended if the text is empty or already starts with a space or marker.
        skip_prefix = pc.or_(pc.equal(normalized, ""), pc.starts_with(normalized, " "))
        return totals - np.asarray(skip_prefix) * self._count_word("")

    def _count_word(self, word: str) -> int:
        n_tokens = self._pieces.count(WORD_BOUNDARY_MARKER + word)
        if len(self._known) < MAX_CACHED_WORDS and len(word) <= MAX_CACHED_WORD_LENGTH:
            self._known[word] = n_tokens
        return n_tokens


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add an ``n_tokens`` column, which is 0 for null or empty text.

    Counts match a ``tokenizers`` Unigram model with a Metaspace pre-tokenizer and no normalizer or special tokens:
    a word begins at the start of the text and at every space.
    """
    counter_bc = broadcast_with_code(docs.sparkSession, _CachedTokenCounter(vocabulary))

    @F.arrow_udf("bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunk_counts = [
                counter_bc.value.count(texts[rows])
                for rows in text_slices(texts, CHUNK_BYTES)
            ]
            yield pa.array(np.concatenate(chunk_counts))

    return docs.withColumn("n_tokens", count_tokens_udf(sanitized_text()))
