"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames; :mod:`rewardloom.llm.queries` applies
them to the tables ``documents``, ``benchmark``, ``labels`` and ``embeddings``.
"""
