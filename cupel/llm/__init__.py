"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Null text is treated as empty. Operators
that add columns overwrite existing columns of the same name and preserve the rest. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that the package only needs to be installed on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
