"""Operators that turn a text corpus into training data for language models.

Each module holds one operator and the job that applies it to a corpus folder. Jobs take
``(spark, base_dir)`` and read ``documents``, ``pages``, ``labels`` or ``benchmark`` from it.
Nothing else in the library imports this package.
"""
