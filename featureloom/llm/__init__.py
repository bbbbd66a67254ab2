"""Preprocessing of text corpora and their embeddings for language model training.

All operators handle edge cases the same way:

- Rows with nulls, ties or duplicates are never dropped unless the operator's docstring says so.
- Columns that the operator does not read pass through, regardless of their names.
- An output column replaces an input column of the same name.
- Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
