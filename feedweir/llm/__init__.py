"""Corpus preprocessing for language model training: filtering, deduplication, tokenization and packing.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless an operator documents otherwise:

- A null text is treated as empty, and a null ``doc_id`` as the largest ID.
- Other columns pass through, whatever their names. A result column replaces an input column with the same name.
- An empty corpus produces an empty result with the usual schema.
- Texts are processed whole. Task memory scales with the longest text, not with corpus or group size.
"""
