"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame of documents (or pages) and names its
columns by argument; the functions of ``(spark, root)`` at the end of each
module apply it to the tables under ``root`` and return one row per document.
"""
