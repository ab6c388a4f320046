"""Preparation of text corpora for language-model training: extraction, filtering, deduplication and packing.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Row-wise operators append their
output columns, overwriting any with the same name. All other operators read only those two columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
