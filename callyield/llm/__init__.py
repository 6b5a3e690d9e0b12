"""Text corpus preprocessing for language model training: filtering, deduplication and packing.

The rest of the library does not import this package. Operators take and return DataFrames, and
document operators require `doc_id` and `text` columns. Documents are identified by the composite
key of ID and text, so IDs may be null or duplicated. Other columns never affect the results,
regardless of their names.
"""
