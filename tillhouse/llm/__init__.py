"""Prepare text, web pages and embeddings as training data for language models.

Document operators read the columns ``doc_id`` and ``text``; page operators read ``page_id``,
``url`` and ``html``; vector operators read ``vec_id`` and ``embedding``. Other columns never affect
results, regardless of their names: reports drop them, and filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
