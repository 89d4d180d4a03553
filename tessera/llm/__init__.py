"""Preparing text for language-model training: cleaning, deduplicating, scoring, mixing, sharding and encoding.

Every operator takes and returns DataFrames and keeps its input's rows unless
its purpose is to drop some.  ``jobs`` applies the operators to a folder of tables.
"""
