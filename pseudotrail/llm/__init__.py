"""Operators that prepare text corpora for training language models, one module each.

Every operator takes a DataFrame of documents and names its id and text columns; `queries` applies
them to the tables of a corpus folder.
"""
