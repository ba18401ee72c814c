"""Corpus preparation for language model training: filtering, deduplication, privacy and mixing.

Operators accept any DataFrame with an integer id column and a text column, by default ``doc_id``
and ``text``. Unless documented otherwise, all operators follow these rules:

- Null text is treated as empty, and text is never truncated.
- Reports have one row per input row, including duplicate rows and rows without an id.
- Filters return the input columns unchanged, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so that executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
