"""Text preprocessing for LLM training: extract, filter, deduplicate, mix and tokenise.

The operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless
documented otherwise, they follow these conventions:

- Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD.
- Texts are read in full. A task needs memory for a 0.5 MB batch or for its longest text.
- Other columns pass through, but an output column overwrites an input column of the same name.
- Row-wise operators return identical results for duplicate rows.
- Empty input produces an empty result with the usual schema.
"""
