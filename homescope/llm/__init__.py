"""Operators that prepare text for language-model training.

Each module holds one operator: a function from DataFrame to DataFrame with its
own parameters. ``queries`` applies them to the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Tasks get this package's code with their job, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
