"""Operators for preparing text corpora for language-model training.

Each module holds one operator with its own parameters and full output;
``queries`` applies them to a ``documents`` table with production settings.
All of them read whole texts, work on rows spread over the cluster and give
the same result on every run.
"""
