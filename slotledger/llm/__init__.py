"""Prepare a text corpus for language-model training: filter, deduplicate, mix, tokenize, shard.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. ``queries`` applies
each of them to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
