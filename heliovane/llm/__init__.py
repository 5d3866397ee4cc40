"""Corpus preparation for LLM training: language identification, filtering, deduplication, scoring, mixing and encoding.

A documents table has an integer ``doc_id`` and a string ``text``. Throughout this package, null text
is treated as empty, a null ``doc_id`` is a valid id that sorts last, and empty input produces empty
output. Extra columns never affect an operator. When they are passed through, any that share a name
with an output column are overwritten.
"""
