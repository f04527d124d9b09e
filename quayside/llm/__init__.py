"""Text corpus preparation for language model training.

The operators filter, deduplicate, decontaminate, mix, shard, tokenize and archive documents. Each
takes DataFrames and documents how it handles edge cases. ``queries`` applies them to whole tables.
Nothing else in the library depends on this package.
"""
