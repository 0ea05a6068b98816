"""Preparing document collections as training data for language models.

Operators take a DataFrame and the names of its id and text columns; each module also has a function of
``(spark, tables_folder)`` that applies its operator to the whole ``documents`` table.

Task functions of this package travel with the job (pickled by value), so executors need no copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
