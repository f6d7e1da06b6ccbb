"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text` column. Spark partitions, shuffles and
joins them; within a task, numpy processes one bounded chunk at a time. `plans` applies each
operator to a dataset folder.
"""

from pyspark import cloudpickle

import cartilha

# Pickle this package by value, so executors need only numpy and Arrow installed, not cartilha.
cloudpickle.register_pickle_by_value(cartilha)
