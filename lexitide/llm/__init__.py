"""Operators that turn raw documents into training data for language models.

Unless documented otherwise, they take DataFrames with ``doc_id`` and ``text`` columns.
``lexitide.llm.queries`` applies each operator to a directory of tables. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
