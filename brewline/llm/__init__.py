"""Text corpus preparation for language model training: filtering, deduplication, mixing, output.

The operators take a DataFrame with ``doc_id`` and ``text`` and handle edge cases consistently:

* Null text is treated as empty, and empty input produces an empty result with the usual schema.
* Every row is a document, even if its id is null or repeated. Repeated rows count as duplicates.
* Other columns never affect the result. If an operator adds a column whose name already exists in
  the input, it overwrites that column.
* Documents are processed in full, so a task's memory use is proportional to its longest text.

Nothing outside this package depends on it.
"""
