"""Operators that prepare a corpus for training language models. Nothing else in the library depends on them.

They read columns by name (``doc_id``, ``text``, ``source`` and so on) and allow extra columns in the input.
When an operator adds a column to its input, it overwrites any existing column of the same name.
"""
