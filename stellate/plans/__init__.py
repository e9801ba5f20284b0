"""Datasets and reports built from the raw sources.

Each public ``*(spark, root, ...)`` function reads the raw sources under
``root`` and returns a lazy DataFrame; the ``build_*`` functions work on
DataFrames and know no paths.
"""
