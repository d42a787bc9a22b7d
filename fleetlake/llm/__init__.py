"""Preparing text corpora for language-model training: one module per operator.

Every operator takes and returns DataFrames; ``queries`` applies them to a
folder of tables.
"""
