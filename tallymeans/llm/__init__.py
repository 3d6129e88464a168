"""LLM training data preparation: filtering, deduplication, tokenization and sequence packing.

Operators take documents with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- each input row produces one output row, even if it is a duplicate or its ``doc_id`` is null;
- empty input produces an empty result with the usual schema;
- an output column overwrites an input column of the same name, and other columns have no effect.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
