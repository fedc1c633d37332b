"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and, at its end, a job that
applies it to a landing folder. Inside tasks, texts are handled as Arrow batches.
"""
