"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function from DataFrames to DataFrames;
``jobs`` applies them to the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Executors get the operators' Python functions with the tasks and need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
