"""Operators for preparing language-model training data.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to whole tables of a data folder.
"""
