"""Operators that prepare a corpus of documents for training language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text``; some operators also read ``lang``
and ``source``. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Serialize this code into task closures so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
