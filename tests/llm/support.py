"""Small test corpora. All texts, insults and credentials in this directory are synthetic."""

import random

import numpy as np

from tasteflow.operators.reports import create_literal_table

DOCUMENT_SCHEMA = "doc_id bigint, text string"
EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "word",
    "  two  spaces,  trailing  ",
    "It's WE'LL don't\n\nNew line.\n indented\r\nend\n",
    "naïve café Straße ΟΔΟΣ İstanbul é ́x no break wide　space   em",
    "日本語のテキスト 🙂🙂 emoji ▁marked▁ a\x00b",
    "a <|endoftext|> b<|endoftext|>. c",
    "x" * 3_000,
    "12345 6,789.10 ... ?! --",
]


def generate_words(n_words, seed, vocabulary=5_000):
    rng = random.Random(seed)
    syllables = ["ba", "ke", "di", "lo", "mu", "ra", "se", "ti", "vo", "zu"]
    return [
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(n_words)
    ]


def generate_text(n_words, seed, vocabulary=5_000):
    return " ".join(generate_words(n_words, seed, vocabulary))


def table(spark, rows, schema=DOCUMENT_SCHEMA, n_partitions=3):
    return create_literal_table(spark, list(rows), schema).repartition(n_partitions)


def collect_by_id(df):
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def unpack_token_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def reference_connected_components(ids, edges):
    """Map each node to the smallest id in its connected component, using depth-first search."""
    neighbours = {node: [] for node in ids}
    component_by_node = {}
    for left, right in edges:
        neighbours[left].append(right)
        neighbours[right].append(left)
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_by_node:
                component_by_node[node] = root
                stack += neighbours[node]
    return component_by_node
