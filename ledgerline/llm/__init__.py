"""Operators that turn a raw document corpus into training data.

Each module holds one operator as a function over a ``documents`` DataFrame
(``doc_id``, ``text`` and any further columns) and a thin job
``job(spark, base_dir)`` that applies it to the whole stored table.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the plan, so executors need
# numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
