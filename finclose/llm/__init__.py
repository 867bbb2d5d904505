"""Prepare a text corpus for training language models: extract, filter, deduplicate, mix and pack it.

Each operator is a DataFrame transformation, and ``queries`` applies them to the tables in an input
directory. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors only need the third-party libraries installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
