"""Corpus preparation for language model training: filtering, deduplication, counting and mixing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Nothing
else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
