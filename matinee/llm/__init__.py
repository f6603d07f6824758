"""LLM training corpus preparation: filtering, deduplication, scanning, mixing and packing.

Nothing else in the library depends on this package. Its operators handle edge cases as follows:

- Null text is treated as empty, and long text is never truncated.
- Columns that an operator does not reference are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.
- Results with *one row per document* are keyed by document id. Rows with a null id are dropped, and
  duplicate ids are resolved by keeping the row whose content sorts highest. Other operators process
  every row as is.
"""
