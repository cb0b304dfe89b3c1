"""Operators that prepare a text corpus for training language models.

Text operators take a DataFrame with ``doc_id`` (an integer) and ``text``; searches take ``vec_id`` and ``embedding``.
Other columns pass through unchanged, unless an output column of the same name overwrites them.
If column names are duplicated (ignoring case), only the first occurrence is read or overwritten.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialise task code with each job, so executors need numpy and Arrow but do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
