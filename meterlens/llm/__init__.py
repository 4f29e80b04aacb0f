"""Preparing text corpora for language-model training, one operator per module.

Each operator takes and returns DataFrames.  At the end of each module stands
a ready job of ``(spark, folder)`` over the standard tables ``documents``,
``pages``, ``labels`` and ``benchmark``.
"""
