"""Operators that preprocess a text corpus for language model training.

Documents are stored in DataFrames with an integer `doc_id` column and a `text` column. Unless
documented otherwise:

- Operators return one output row per input row, so empty input produces empty output.
- Null text is treated as an empty string, and input text is never truncated.
- Documents are ordered by `doc_id`, nulls last, with a hash of the text as the tiebreaker.
- Rows with the same ID and text are treated as one document and all receive the same result.
- Other columns pass through, except that an output column overwrites an input column of the same name.

Intermediate tables are written to the shared checkpoint directory, so losing an executor only
reruns its active tasks. Operators that run Python set the session's maximum Arrow batch size in
bytes, which limits worker memory without affecting results.
"""
