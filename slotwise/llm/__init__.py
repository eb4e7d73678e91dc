"""Preparation of training corpora: documents, web pages and embeddings at cluster scale.

Each module holds one operator with a general interface (DataFrame in,
DataFrame out); `queries` applies them to the tables of a corpus folder.
Nothing else in slotwise depends on this subpackage.
"""
