"""Operators that prepare a text corpus for training language models.

They take a DataFrame of *documents* with an integer ``doc_id``, a ``text`` and, where needed, a ``source``.
No column is assumed to be unique or non-null. Unless an operator documents otherwise:

- null text is treated as an empty string, and a null source as a separate source;
- every input row gets its own result, including duplicate rows and rows with null IDs;
- text is never truncated, regardless of length;
- extra columns never affect the result, and are overwritten if they share a name with an output column;
- empty input produces an empty DataFrame with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
