"""Preparing text corpora for language-model training.

Each module holds one operator over plain DataFrames (documents, embeddings,
pages or conversations); ``queries`` applies them to whole tables of a folder.
Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their tasks, so the library need
# not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
