"""Operators that prepare text, pages and embeddings for language-model training.

Functions of this package that run on executors are shipped with the tasks, so
the workers need no installed copy.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
