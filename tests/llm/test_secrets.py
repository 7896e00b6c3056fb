"""All credentials in these tests are randomly generated."""

import hashlib
import math
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from tasteflow.llm import queries
from tasteflow.llm.automata import N_SYMBOLS, Automaton
from tasteflow.llm.secrets import (
    Format,
    SecretGrammar,
    find_secrets,
    infer_secret_grammar,
    redact_secrets,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, generate_text, table

BASE62 = string.ascii_letters + string.digits
RULES_ONLY = SecretGrammar({}, Automaton.infer([]))


def make_token(prefix, seed, alphabet=BASE62, length=24):
    return prefix + "".join(random.Random(seed).choices(alphabet, k=length))


def reference_rule_spans(text):
    assignment = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment, text, re.I | re.A)
        if len(match[2]) >= 12
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def test_state_merging_preserves_prefix_and_loops_over_random_suffix():
    automaton = Automaton.infer(
        make_token("zq_", seed, "0123456789abcdef") for seed in range(300)
    )
    assert len(automaton.moves) <= 8
    for transitions in automaton.moves:
        seen_probability = sum(
            math.exp(log_prob)
            for symbol, (log_prob, _) in transitions.items()
            if symbol is not None
        )
        assert seen_probability + (N_SYMBOLS - len(transitions) + 1) * math.exp(
            transitions[None][0]
        ) == pytest.approx(1)
    held_out_log_likelihood = automaton.log_likelihood(
        make_token("zq_", 999, "0123456789abcdef")
    )
    assert held_out_log_likelihood == pytest.approx(24 * math.log(1 / 16), abs=6)
    assert (
        automaton.log_likelihood(make_token("qz_", 999, "0123456789abcdef"))
        < held_out_log_likelihood - 15
    )
    assert (
        automaton.log_likelihood(make_token("zq_", 999)) < held_out_log_likelihood - 50
    )


def test_rules_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = [
        "Token",
        "API_KEY",
        "apikey",
        "passwd",
        "ſecret",
        "toKen",
        "=",
        ":",
        " ",
        '"',
        "é🙂",
    ]
    parts += ["AKIA", "7Q2ZX9A", ".", "deadbeef", "0123456", "secret=", "\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=40)) for _ in range(400)),
        "f" * 500_000,
    ]
    docs = table(spark, [(None, text) for text in texts + texts[-5:]]).withColumn(
        "secrets", F.lit(1)
    )
    rows = find_secrets(docs, RULES_ONLY).collect()
    assert len(rows) == len(texts) + 5
    assert {span.kind for row in rows for span in row.secrets} == {
        "assign",
        "access",
        "hex",
    }
    assert all(
        [span[:3] for span in row.secrets] == reference_rule_spans(row.text or "")
        for row in rows
    )


def test_inferred_formats_detect_credentials_missed_by_rules(spark):
    prose = [generate_text(60, seed, vocabulary=10**14) for seed in range(200)]
    assignments = [
        f"{text} token = {make_token('zq_', seed)} more"
        for seed, text in enumerate(prose[:60])
    ]
    bare_tokens = {
        1_000: make_token("zq_", 1_000),
        1_001: make_token("mk-live-", 1_001, string.digits, 14),
    }
    hard_negative = "INTERNATIONALISATIONSREPORT some/long/path/to/a_file.txt 2024-01-02-03-04-05-06"
    rows = [
        *enumerate([*assignments, *prose[60:], hard_negative]),
        *((key, f"see é {value}.") for key, value in bare_tokens.items()),
    ]
    known_secrets = [
        ("mk", make_token("mk-live-", seed, string.digits, 14)) for seed in range(40)
    ] + [(None, "x"), ("mk", None)]
    docs = table(spark, rows)
    grammar = infer_secret_grammar(
        docs, table(spark, known_secrets, "kind string, value string"), max_examples=500
    )

    detections = collect_by_id(find_secrets(docs, grammar))
    inferred = {
        key: row.text[span.start : span.end]
        for key, row in detections.items()
        for span in row.secrets
        if span.kind == "inferred"
    }
    assert inferred == bare_tokens
    assert (
        detections[0].secrets[0].kind == "assign"
        and detections[0].secrets[0].log_odds > 20
    )
    assert (
        infer_secret_grammar(docs.repartition(5), max_examples=500).ordinary
        == grammar.ordinary
    )


def test_sampled_examples_match_full_sort_by_hash(spark):
    known_secrets = table(
        spark,
        [("zq", make_token("zq_", seed)) for seed in range(500)] * 2,
        "kind string, value string",
    )
    expected_sample = [
        row.value
        for row in known_secrets.distinct().orderBy(F.xxhash64("value")).take(20)
    ]
    assert infer_secret_grammar(
        table(spark, []), known_secrets, max_examples=20
    ).formats == {"zq": Format.infer(expected_sample)}


def test_long_bare_tokens_are_learned_and_redacted(spark):
    # Synthetic session tokens: one format is learned from assignments in the texts, the other only from labelled credentials.
    prose = [generate_text(60, seed, vocabulary=10**14) for seed in range(200)]
    assignments = [
        f"token={make_token('eyJ', seed, length=300 + 5 * seed)}" for seed in range(60)
    ]
    known_secrets = [
        ("mk", make_token("mk-live-", seed, string.ascii_uppercase, 3_000))
        for seed in range(40)
    ]
    bare_tokens = [make_token("eyJ", seed, length=seed) for seed in range(310, 590, 30)]
    bare_tokens.append(make_token("mk-live-", 1_000, string.ascii_uppercase, 3_000))
    docs = table(
        spark,
        enumerate(
            [*(f"Bearer {value} sent" for value in bare_tokens), *assignments, *prose]
        ),
    )
    grammar = infer_secret_grammar(
        docs, table(spark, known_secrets, "kind string, value string")
    )
    redacted = [
        row.text for row in redact_secrets(docs, grammar).orderBy("doc_id").collect()
    ]
    assert redacted.count("Bearer [REDACTED] sent") == len(bare_tokens)
    assert redacted[len(bare_tokens) :] == ["[REDACTED]"] * len(assignments) + prose


def test_long_examples_are_downsampled_without_dropping_short_ones(spark, monkeypatch):
    # Synthetic tokens.
    monkeypatch.setattr("tasteflow.llm.secrets.CHARACTERS_PER_BAND", 100_000)
    short_tokens, long_tokens = (
        [make_token("zq_", seed, length=length) for seed in range(60)]
        for length in (24, 4_997)
    )
    sampled_rows = (
        table(spark, zip(long_tokens), "value string")
        .orderBy(F.xxhash64("value"))
        .take(20)
    )
    docs = table(
        spark, enumerate(f"token={value}" for value in short_tokens + long_tokens)
    )
    assert infer_secret_grammar(docs).formats == {
        "assign": Format.infer([*short_tokens, *(row.value for row in sampled_rows)])
    }


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    text_with_secrets = f"a password={make_token('', 1, '0123456789abcdef')} é {make_token('AKIA', 2, string.ascii_uppercase, 16)}"
    texts = [*EDGE_CASE_TEXTS, text_with_secrets]
    redacted = (
        redact_secrets(table(spark, enumerate(texts)), RULES_ONLY)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in redacted] == [
        *EDGE_CASE_TEXTS,
        "a [REDACTED] é [REDACTED]",
    ]


def test_empty_table(spark):
    docs = table(spark, [])
    assert find_secrets(docs, infer_secret_grammar(docs)).collect() == []


def test_query_reports_rule_matches_without_flagging_prose(spark, sample_data):
    report = collect_by_id(queries.secret_report(spark, sample_data))
    for doc in queries.read_corpus_table(spark, sample_data).collect():
        spans = reference_rule_spans(doc.text or "")
        formatted_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert report[doc.doc_id][1:6] == (
            *counts,
            hashlib.sha256(formatted_spans.encode()).hexdigest(),
            formatted_spans,
        )
