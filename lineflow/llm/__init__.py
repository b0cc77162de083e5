"""Preparation of web-scale text for training language models.

Every module is one operator over DataFrames: language identification,
near-duplicate and repeated-passage removal, benchmark decontamination,
secret scanning, tokenization, token files, chat formatting, web archives
and exact vector search.
"""
