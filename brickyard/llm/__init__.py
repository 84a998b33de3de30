"""Preparation of text corpora for language-model training.

Every module holds one operator: a general function over DataFrames, and a thin
function of (spark, tables folder) that applies it to a whole stored table.
Nothing outside this sub-package imports it.
"""
