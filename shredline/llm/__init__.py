"""Text corpus preprocessing for language model training.

Each module implements one DataFrame operator; :mod:`shredline.llm.jobs` applies them to stored tables.

A document table has an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

* null text is treated as an empty string, and text is never truncated;
* rows with a null id cannot be referenced, so operators that compare documents exclude them from
  reports and retain them when filtering;
* duplicate rows count as one document;
* other columns are ignored regardless of name, and empty input produces empty output.
"""
