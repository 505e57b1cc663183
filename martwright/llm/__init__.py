"""Prepare text corpora for language model training: clean, deduplicate, mix and tokenize."""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
