"""Operators that prepare text for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Null text is treated as empty,
and texts are never truncated. Added columns overwrite input columns of the same name, and empty
input produces empty output.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
