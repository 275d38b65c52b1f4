"""Operators that turn crawled text into training data: extraction, filtering, deduplication, mixing and tokenization.

Each operator takes DataFrames and reads only the columns listed in its docstring. Operators that return the input
rows pass all other columns through, except that an output column overwrites an input column of the same name.
"""
