"""Operators that prepare text for training language models, each with a runnable job.

Nothing outside this package imports it.
"""
