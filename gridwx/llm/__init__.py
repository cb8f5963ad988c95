"""Preparation of text corpora for training language models.

Each module holds one operation on tables of documents or messages:
deduplication, decontamination, fingerprints, language identification, licence
scans, language-model scoring, conversation building, packing and token files.
"""
