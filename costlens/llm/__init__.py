"""Preparation of text corpora for language-model training, as Spark jobs over documents, conversations, pages and vectors."""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
