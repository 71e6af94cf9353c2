"""Operators that prepare a text corpus for language-model training.

Nothing else in the library depends on this package. Documents are rows with an integer ``doc_id``
and a ``text``; null text is always treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
