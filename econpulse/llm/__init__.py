"""LLM training data preparation: extract, filter, deduplicate, mix and encode.

Document operators require the columns `doc_id` and `text`. Other columns pass through unchanged,
unless an output column of the same name overwrites them. `reports` applies each operator to a
directory of tables.
"""
