"""Operators that turn a text corpus into training data: scoring, filtering, deduplication and encoding.

Nothing else in the library depends on this package. Unless an operator documents otherwise, null text
is treated as empty, rows with a null id are dropped, rows are deduplicated by id, extra columns are
ignored regardless of their names, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
