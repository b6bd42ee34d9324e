"""Operators that prepare a text corpus for training language models.

The operators take a table of documents with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

* Null text is treated as an empty string, and invalid UTF-8 bytes are treated as replacement characters.
* Texts are never truncated, regardless of length.
* Each input row produces one output row, so duplicates are preserved and empty input produces empty output.
* Other columns pass through unchanged. An added column replaces any existing column of the same name.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the operators' NumPy functions by value, so executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
