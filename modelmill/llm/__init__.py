"""Prepare text corpora for training language models: filter, deduplicate, score, tokenise and shard them.

Document operators take a DataFrame with an integer ID column and a text column, by default `doc_id` and `text`.
Reporting operators read only these two columns, so other columns may have any name. Filtering operators
return a subset of the input rows with the schema unchanged.
"""
