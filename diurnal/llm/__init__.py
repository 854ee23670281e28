"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenization.

Every operator takes a DataFrame with `doc_id` and `text`, plus `source` or `lang` where documented. Operators select
their input columns before adding new ones, so extra columns cannot cause name collisions. The weather modules do not
depend on this package.
"""
