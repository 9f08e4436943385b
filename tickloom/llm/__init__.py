"""Text preprocessing for LLM training: extraction, filtering, deduplication, mixing, tokenization.

Nothing else in the library depends on this package.

Operators that add columns overwrite input columns of the same name and pass all others through.
Several evaluate their input more than once, so the input must be deterministic.
"""
