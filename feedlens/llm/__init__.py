"""Preparing text for language-model training: filtering, deduplication, mixing, packing.

Each module holds one operator as plain ``DataFrame -> DataFrame`` functions;
``queries`` applies them to a folder of tables.

Functions that run inside tasks are shipped with each task, so executors need
PySpark, NumPy and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
