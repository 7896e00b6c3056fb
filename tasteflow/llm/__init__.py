"""Operators that prepare text corpora and embeddings for language model training.

Each operator takes a table of documents (``doc_id``, ``text``) or of vectors (``vec_id``, ``embedding``).
Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- empty input produces an empty result with the usual schema;
- extra input columns are ignored or passed through, and an output column replaces an input column of the same name.
"""
