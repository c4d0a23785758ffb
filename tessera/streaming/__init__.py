"""Structured Streaming jobs over the store's tables.

Each job reads its table with the file stream source, keeps its progress in
a checkpoint folder, and returns its final result once all available input
is processed (``trigger(availableNow=True)``).  Starting a job again with the
same folders resumes where it stopped.
"""
