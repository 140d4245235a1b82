"""Preparing text corpora for language-model training: cleaning, deduplicating, tokenising and packing."""

import sys

from pyspark import cloudpickle

# Tasks run a few routines from this package. Sending them along with each task means that the
# library doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
