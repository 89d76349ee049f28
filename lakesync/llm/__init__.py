"""Text preprocessing for language model training: scanning, filtering, deduplication, mixing and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless noted
otherwise, null text is treated as empty, empty input produces empty output, and other columns
pass through, except that an output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
