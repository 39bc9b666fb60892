"""Operators that prepare text for training language models.

Each module holds one operator as functions from DataFrame to DataFrame.
``queries`` applies them to the stored tables.
"""
