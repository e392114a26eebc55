"""Prepare text for language model training: extraction, filtering, deduplication, tokenization and sharding.

Operators take and return DataFrames, and follow these conventions:

- A document is a row with an integer `doc_id` and a `text`; both are nullable. Other columns pass
  through, unless they share a name with one of the operator's output columns, which overwrites them.
- Documents are ordered by `doc_id`, nulls last. Rows with the same id and text are treated as one document
  and get the same result. Rows that share only the id are distinct documents, in a deterministic order.
- Intermediate tables are written to `spark.checkpoint.dir`, so results survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with tasks and executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
