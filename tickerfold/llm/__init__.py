"""Operators that turn a table of documents into training data for language models.

The embedding and web archive operators document their own input schemas. All others expect a document table with an
integer ``doc_id`` and a ``text`` column, and some also read ``source`` or ``lang``.

The operators share the following edge-case behavior, and each documents any additional rules:

- Texts are never truncated. A null text is treated as empty.
- Every input row gets a result, including duplicates and rows with a null ``doc_id``. Empty input gives empty output.
- Operators that add columns preserve existing ones, overwriting any that share a name with an output column. Operators
  that return a new table ignore unused input columns.
- Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only reruns its active tasks.
"""
