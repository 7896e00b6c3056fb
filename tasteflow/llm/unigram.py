"""Count the tokens a unigram tokenizer produces for a word, without building the tokens themselves."""

import heapq
import json
import math
from collections.abc import Iterable
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import sentencepiece

# SentencePiece conventions: the whitespace marker, and the penalty below the minimum score for unknown characters.
WORD_BOUNDARY_MARKER = "▁"
UNKNOWN_PENALTY = 10.0


class UnigramVocabulary(NamedTuple):
    """The ``scores`` of the pieces. With ``byte_fallback``, an unknown character is one token per byte."""

    scores: dict[str, float]
    byte_fallback: bool = False


def read_vocabulary(path: str) -> UnigramVocabulary:
    """Read the normal pieces from a SentencePiece ``.model`` or a ``tokenizers`` JSON file with a Unigram model."""
    if path.endswith(".json"):
        model = json.loads(Path(path).read_text(encoding="utf-8"))["model"]
        if model.get("type") != "Unigram":
            raise ValueError(
                f"{path} holds no unigram model, so its pieces have no scores."
            )
        return UnigramVocabulary(
            dict(model["vocab"]), model.get("byte_fallback", False)
        )
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    scores = {
        model.id_to_piece(i): model.get_score(i)
        for i in ids
        if not any(check(i) for check in special_checks)
    }
    return UnigramVocabulary(scores, any(map(model.is_byte, ids)))


class PieceCounter:
    """Viterbi search that tracks only the best score and the piece count of each prefix.

    The automaton yields matches by end position, longest first, and only a strictly better score replaces an earlier
    one. Ties therefore go to the segmentation with the longest final piece, as in the ``tokenizers`` library.
    """

    def __init__(self, vocabulary: UnigramVocabulary):
        self._byte_fallback = vocabulary.byte_fallback
        self._unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        self._alphabet = {piece for piece in vocabulary.scores if len(piece) == 1}
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()

    def count(self, word: str) -> int:
        """Return the number of tokens in the best segmentation of a word."""
        scores = [0.0] + [-math.inf] * len(word)
        counts = [0] * (len(word) + 1)
        prev_unknown_end = None
        for last_index, (length, score, n_tokens) in self._matches(word):
            end = last_index + 1
            score += scores[end - length]
            if score > scores[end]:
                if n_tokens is None:
                    n_tokens = int(prev_unknown_end != last_index)
                    prev_unknown_end = end
                scores[end], counts[end] = score, counts[end - length] + n_tokens
        return counts[-1]

    def _matches(
        self, word: str
    ) -> Iterable[tuple[int, tuple[int, float, int | None]]]:
        """Return the last index, length, score and token count of each match.

        A count of None marks an unknown character that merges with adjacent unknown characters into one token.
        """
        known = self._automaton.iter(word)
        if self._alphabet.issuperset(word):
            return known
        unknown = (
            (
                index,
                (
                    1,
                    self._unknown_score,
                    len(character.encode()) if self._byte_fallback else None,
                ),
            )
            for index, character in enumerate(word)
            if character not in self._alphabet
        )
        return heapq.merge(known, unknown, key=itemgetter(0))
