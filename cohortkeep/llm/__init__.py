"""Operators that turn a text corpus into training data for language models.

Each takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless otherwise noted:

* null text is treated as an empty string;
* each input row produces one output row, even if its ``doc_id`` is null or duplicated;
* reports ignore extra columns and filters pass them through unchanged, regardless of their names;
* empty input produces an empty result with the usual schema.
"""
