"""Operators that turn raw documents into training data for language models.

All operators follow three conventions. Null text is treated as empty. ``doc_id`` identifies a
document, so rows with the same id are assumed to be duplicates. Unused columns never affect an
operator, regardless of their names.
"""
