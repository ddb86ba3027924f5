"""Training corpus preparation: cleaning, deduplication, scanning, packing and sharding.

Operators take a DataFrame of documents with ``doc_id`` and ``text``. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- null ids, duplicate ids and duplicate rows are allowed: a report has one row per input row;
- extra columns may have any name: reports drop them and filters pass them through unchanged;
- empty input produces empty output.
"""
