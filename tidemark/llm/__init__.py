"""Operators that turn a raw corpus into training data for language models.

Unlike the rest of the library, these run NumPy and Arrow code on the executors, which therefore require
numpy, pyarrow, tokenizers, sentencepiece, pyahocorasick and xxhash. An operator that adds a column
overwrites any existing column with the same name.
"""
