"""Operators for preparing language-model training text, each a function of DataFrames.

They share one reading of the text table: a null text is an empty text, and
whole texts are always used. Work files go under the session's shared
checkpoint folder.
"""
