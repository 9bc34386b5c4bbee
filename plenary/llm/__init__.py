"""Operators that turn raw text, pages and conversations into training data.

Each module holds one operator with a general interface; ``queries`` applies
them to the tables of a folder. Nothing else in the library imports this
subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so the package
# need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
