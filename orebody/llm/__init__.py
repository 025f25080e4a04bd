"""Preparing text corpora for language-model training.

Near-duplicate groups, URL rules, quality model and rules, language-model scores, packing,
sharding, chat formatting, source mixing and document fingerprints. ``queries`` applies them to
the document tables.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions that run in Python workers travel with the tasks, so the package need not be
# installed on the executors.
register_pickle_by_value(sys.modules[__name__])
