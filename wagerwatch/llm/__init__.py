"""Operators for preparing language-model training data with Spark.

Each module holds one operator on tables of documents, pages or conversations, and a
function of (spark, tables_dir) that applies it to a whole stored table.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so executors need numpy,
# pyarrow and the other libraries the operators name, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
