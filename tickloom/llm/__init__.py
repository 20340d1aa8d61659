"""Prepare a text corpus for language-model training: filter, deduplicate, scan, score, tokenize, pack and shard it.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- Null text is treated as an empty string. Texts are always read in full, so task memory scales with the longest one.
- A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
- ``doc_id`` may be null or duplicated. Rows that differ in ID or text are distinct documents.
- Other columns are ignored regardless of name, and functions that return documents pass them through unchanged.
- An empty input produces an empty result with the usual schema.

Two operators, ``negatives`` and ``whitening``, take embeddings instead. Nothing else in the library
imports this package.
"""

from tickloom.session import register_pickle_by_value

register_pickle_by_value(__name__)
