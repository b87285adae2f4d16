"""Operators for preparing text corpora that language models are trained on.

Every operator takes DataFrames and column names and returns a DataFrame.
Unless an operator says otherwise: a null text counts as an empty one; a row
whose id is null passes through but is never linked to another row; rows that
repeat an id and its text get the same answer; extra columns are ignored or
carried along untouched.
"""
