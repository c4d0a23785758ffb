"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and any
other columns), embeddings or conversations, reads only the columns it needs,
and returns a DataFrame.  Beside each operator stands the job that applies it
to a stored table: a function of ``(spark, root)``.
"""
