"""Detect credentials in text using regex rules and formats inferred from examples.

Rules match credentials by context or by a well-known pattern. Their matches serve as labelled examples, from which
:mod:`automata` infers a format for each kind. The formats then detect the same kinds where no rule applies, such as a
token quoted without a preceding ``token =``. Document text is never shuffled.
"""

import heapq
import math
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tasteflow.llm.automata import Automaton
from tasteflow.llm.batches import MEGABYTE, Batches, text_slices
from tasteflow.llm.rows import sanitized_text
from tasteflow.operators.lookups import join_lookup_tables
from tasteflow.session import broadcast_with_code
from tasteflow.sources.storage import materialize


class DetectionRule(NamedTuple):
    """A regex whose ``value`` group captures the credential, which must have at least ``min_length`` characters."""

    kind: str
    pattern: re.Pattern
    min_length: int


# Built-in rules: assignments to sensitive names, cloud access key ids, and long hexadecimal strings.
_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)"""
RULES = (
    DetectionRule("assign", re.compile(_ASSIGNMENT_PATTERN, re.ASCII), 12),
    DetectionRule("access", re.compile(r"(?P<value>AKIA[A-Z0-9]+)"), 18),
    DetectionRule("hex", re.compile(r"(?P<value>[0-9a-f]{16,})"), 16),
)
# Candidates to score against the formats: long runs of token characters, excluding leading and trailing periods.
CANDIDATE_PATTERN = re.compile(r"[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{10,}[A-Za-z0-9+/_-]=*")
INFERRED, ORDINARY = "inferred", ""

MIN_EXAMPLES = 16
# Upper bound of the first length band. The bound doubles for each subsequent band, with no maximum.
SHORT_LENGTH = 256
# Character budget per band, enforced once it has MIN_EXAMPLES, so that long values do not dominate the sample.
CHARACTERS_PER_BAND = 1 << 20
# Minimum log-likelihood ratio of a candidate under a format versus the ordinary-word model.
MIN_LOG_ODDS = math.log(1000)
# How far a candidate's per-character log-likelihood may fall below that of the format's least likely example.
LIKELIHOOD_TOLERANCE = 0.5
CANDIDATE_CACHE_SIZE = 1 << 16

SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "log_odds": pa.float64(),
        }
    )
)


class Span(NamedTuple):
    """A match covering code points ``[start, end)`` and the credential it contains."""

    kind: str
    start: int
    end: int
    value: str


class Format(NamedTuple):
    """The automaton, range of example ``lengths`` and minimum per-character log-likelihood for a credential kind."""

    automaton: Automaton
    lengths: range
    floor: float

    @staticmethod
    def infer(examples: list[str]) -> "Format":
        """Infer the common format of the examples."""
        automaton = Automaton.infer(examples)
        lengths = list(map(len, examples))
        floor = (
            min(
                automaton.log_likelihood(example) / len(example) for example in examples
            )
            - LIKELIHOOD_TOLERANCE
        )
        return Format(automaton, range(min(lengths), max(lengths) + 1), floor)

    def log_likelihood(self, value: str) -> float:
        """Return the log-likelihood of ``value``, or negative infinity if it does not match this format."""
        if len(value) not in self.lengths:
            return -math.inf
        log_likelihood = self.automaton.log_likelihood(value)
        return (
            log_likelihood if log_likelihood >= self.floor * len(value) else -math.inf
        )


class SecretGrammar(NamedTuple):
    """Credential ``formats`` keyed by kind, and a background automaton for ``ordinary`` candidates."""

    formats: dict[str, Format]
    ordinary: Automaton

    def log_odds(self, value: str) -> float | None:
        """Return the log-likelihood ratio of the best format to the background model, or None if no format matches."""
        best_score = max(
            (fmt.log_likelihood(value) for fmt in self.formats.values()),
            default=-math.inf,
        )
        return (
            best_score - self.ordinary.log_likelihood(value)
            if best_score > -math.inf
            else None
        )


def _find_rule_spans(text: str) -> list[Span]:
    """Return each rule's leftmost non-overlapping matches, sorted by start offset and then by rule order."""
    spans = [
        Span(rule.kind, *match.span(), match["value"].strip("."))
        for rule in RULES
        for match in rule.pattern.finditer(text)
        if len(match["value"]) >= rule.min_length
    ]
    return sorted(spans, key=attrgetter("start"))


def _find_candidate_spans(text: str, rule_spans: list[Span]) -> list[Span]:
    """Return the candidate spans that do not overlap any rule match."""
    starts = [span.start for span in rule_spans]
    max_ends = [0, *accumulate((span.end for span in rule_spans), max)]
    return [
        Span(INFERRED, *match.span(), match[0])
        for match in CANDIDATE_PATTERN.finditer(text)
        if max_ends[bisect_left(starts, match.end())] <= match.start()
    ]


def _extract_spans(texts: pa.Array) -> Iterator[tuple[str, list[Span], list[Span]]]:
    """Yield each text with its rule matches and remaining candidate spans."""
    combined_pattern = "|".join(
        rule.pattern.pattern.replace("?P<value>", "?:") for rule in RULES
    )
    for rows in text_slices(texts, MEGABYTE):
        # Prefilter with Arrow, whose regex engine checks for a match ten times faster than Python's.
        match_mask = pc.match_substring_regex(texts[rows], combined_pattern).to_pylist()
        for text, has_match in zip(texts[rows].to_pylist(), match_mask):
            rule_spans = _find_rule_spans(text) if has_match else []
            yield text, rule_spans, _find_candidate_spans(text, rule_spans)


def _sampling_hash(value: str) -> int:
    """Hash a string to the same value as Spark's ``xxhash64``."""
    return int.from_bytes(xxhash.xxh64_digest(value.encode(), seed=42), signed=True)


def _length_band(length: int) -> int:
    return ((length - 1) // SHORT_LENGTH).bit_length()


def _has_capacity(
    n_values: int | Column, n_chars: int | Column, max_examples: int
) -> bool | Column:
    """Check whether a band holding ``n_values`` values and ``n_chars`` characters can accept another value."""
    return (n_values < max_examples) & (
        (n_chars < CHARACTERS_PER_BAND) | (n_values < MIN_EXAMPLES)
    )


def _sample_per_partition(docs: DataFrame, max_examples: int) -> DataFrame:
    """Within each partition, sample the distinct values with the lowest hashes per kind and length band."""

    def sample_band(values: set[str]) -> set[str]:
        sorted_values = heapq.nsmallest(max_examples, values, key=_sampling_hash)
        running_totals = enumerate(accumulate(map(len, sorted_values), initial=0))
        return {
            value
            for value, totals in zip(sorted_values, running_totals)
            if _has_capacity(*totals, max_examples)
        }

    def sample_partition(batches: Batches) -> Batches:
        samples = defaultdict(set)
        for batch in batches:
            for _, rule_spans, candidates in _extract_spans(batch["text"]):
                for kind, _, _, value in rule_spans + candidates:
                    if value:
                        samples[
                            ORDINARY if kind == INFERRED else kind,
                            _length_band(len(value)),
                        ].add(value)
            samples |= {key: sample_band(values) for key, values in samples.items()}
        for (kind, _), values in samples.items():
            yield pa.record_batch({"kind": [kind] * len(values), "value": list(values)})

    return docs.select(sanitized_text()).mapInArrow(
        sample_partition, "kind string, value string"
    )


def _sample_lowest_hashes(examples: DataFrame, max_examples: int) -> DataFrame:
    """Select the values with the lowest hashes for each kind, subject to each band's capacity.

    The combined partition samples grow with the corpus. To avoid sorting them all, values are counted by hash
    magnitude and only the required magnitudes are sorted. These hold at most about twice a band's capacity.
    """

    def limit_to_capacity(df: DataFrame, *order_by: str | Column) -> DataFrame:
        band_window = Window.partitionBy("band").orderBy(*order_by)
        preceding_totals = (
            F.sum(name).over(band_window) - F.col(name) for name in ("count", "size")
        )
        return df.withColumn(
            "has_room", _has_capacity(*preceding_totals, max_examples)
        ).where("has_room")

    value_hash = F.xxhash64("value")
    size = F.length("value")
    positive_hash = F.shiftright(value_hash, 2) + (1 << 61) + 1
    n_short_lengths = F.floor((size - 1) / SHORT_LENGTH)
    band = F.concat_ws(
        " ",
        F.when(n_short_lengths > 0, F.length(F.bin(n_short_lengths))).otherwise(0),
        "kind",
    )
    banded = materialize(
        examples.withColumns(
            {"band": band, "size": size, "magnitude": F.ceil(F.log2(positive_hash))}
        )
    )
    counts = banded.groupBy("band", "magnitude").agg(
        F.count("*").alias("count"), F.sum("size").alias("size")
    )
    cutoffs = (
        limit_to_capacity(counts, "magnitude")
        .groupBy("band")
        .agg(F.max("magnitude").alias("cutoff"))
    )
    eligible = (
        join_lookup_tables(banded, band=materialize(cutoffs))
        .where("magnitude <= cutoff")
        .withColumn("count", F.lit(1))
    )
    rank = F.row_number().over(Window.partitionBy("kind").orderBy(value_hash, "value"))
    return (
        limit_to_capacity(eligible, value_hash, "value")
        .withColumn("place", rank)
        .where(F.col("place") <= max_examples)
    )


def infer_secret_grammar(
    docs: DataFrame, credentials: DataFrame | None = None, max_examples: int = 2_000
) -> SecretGrammar:
    """Infer formats from rule matches in ``docs`` and optional ``credentials`` with ``kind`` and ``value`` columns.

    Each automaton is fitted to at most ``max_examples`` distinct values, sampled by hash across the corpus. Values of
    any length are sampled and fitted without truncation, while ``CHARACTERS_PER_BAND`` bounds the sample size. Kinds
    with fewer than ``MIN_EXAMPLES`` examples are skipped. Null and empty values are ignored.
    """
    examples = _sample_per_partition(docs, max_examples)
    if credentials is not None:
        examples = examples.unionByName(credentials.select("kind", "value"))
    valid_examples = examples.dropna().where(F.length("value") > 0).distinct()
    sample = _sample_lowest_hashes(valid_examples, max_examples)
    by_kind = dict(sample.groupBy("kind").agg(F.collect_list("value")).collect())
    background_model = Automaton.infer(by_kind.pop(ORDINARY, []))
    formats = {
        kind: Format.infer(values)
        for kind, values in by_kind.items()
        if len(values) >= MIN_EXAMPLES
    }
    return SecretGrammar(formats, background_model)


def _scan(
    docs: DataFrame,
    grammar: SecretGrammar,
    result_fn: Callable,
    result_type: pa.DataType,
) -> Column:
    """Build a column by applying ``result_fn`` to each text and its ``(kind, start, end, log_odds)`` detections."""
    grammar_bc = broadcast_with_code(docs.sparkSession, grammar)

    @F.arrow_udf(from_arrow_type(result_type))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_log_odds = lru_cache(CANDIDATE_CACHE_SIZE)(grammar_bc.value.log_odds)

        def score_span(span: Span) -> float | None:
            # Long values bypass the cache to limit its memory use.
            return (
                cached_log_odds
                if len(span.value) <= SHORT_LENGTH
                else grammar_bc.value.log_odds
            )(span.value)

        def detect(rule_spans: list[Span], candidates: list[Span]) -> list[tuple]:
            inferred = [
                span for span in candidates if (score_span(span) or 0) >= MIN_LOG_ODDS
            ]
            return [
                (*span[:3], score_span(span))
                for span in sorted(rule_spans + inferred, key=attrgetter("start"))
            ]

        for texts in batches:
            yield pa.array(
                [
                    result_fn(text, detect(*spans))
                    for text, *spans in _extract_spans(texts)
                ],
                result_type,
            )

    return scan(sanitized_text())


def find_secrets(docs: DataFrame, grammar: SecretGrammar) -> DataFrame:
    """Add a ``secrets`` column of spans, each with ``kind``, ``start``, ``end`` and the ``log_odds`` of its format.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, then by rule order, and spans from
    different rules may overlap. Spans detected only by a format have the kind "inferred". Null text has no spans.
    """
    return docs.withColumn(
        "secrets", _scan(docs, grammar, lambda _, detections: detections, SPANS_TYPE)
    )


def redact_secrets(
    docs: DataFrame, grammar: SecretGrammar, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace each group of overlapping spans with ``placeholder``. Nulls and texts without spans are unchanged."""

    def redact(text: str, detections: list[tuple]) -> str | None:
        segments, cursor = [], 0
        for _, start, end, _ in detections:
            if start >= cursor:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        return placeholder.join([*segments, text[cursor:]]) if detections else None

    return docs.withColumn(
        "text", F.coalesce(_scan(docs, grammar, redact, pa.string()), "text")
    )
