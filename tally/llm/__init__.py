"""Preparation of text corpora for training language models.

Each module holds one operation: language identification, near-duplicate
joins, packing, main-text extraction, exact inner-product search, subword
tokens, embedding groups, quality, sharding and toxicity.  ``queries`` applies
each to its corpus table.

Functions that run inside tasks travel with the task, so the executors need
numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
