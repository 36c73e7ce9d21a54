"""Operators that prepare a text corpus for training language models.

They read their required columns by name (`doc_id`, `text`, `source`, `lang`) and either ignore the others or
pass them through unchanged, so extra columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
