"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Documents are rows with `doc_id` and `text` columns. Unless documented otherwise, every operator follows these rules:

- Null text is treated as empty. Each text is processed in full regardless of length and must fit in task memory.
- Every input row produces a result. Empty input produces an empty result with the usual schema.
- Rows with the same ID and text produce the same result. Null IDs sort last, and different texts with
  the same ID are ordered by their hash.
- Other columns are ignored. Columns added by an operator overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
