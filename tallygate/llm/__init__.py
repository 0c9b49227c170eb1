"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column.
Unless an operator's docstring says otherwise:

- Null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD.
- Text is never truncated, regardless of its length.
- Each input row produces one output row, including duplicate rows and rows with a null id.
- Extra columns, whatever their names, are ignored by operators that compute document metrics and
  passed through unchanged by operators that filter or transform documents.
- Empty input produces an empty result with the usual schema.
"""
