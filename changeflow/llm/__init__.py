"""Operators that prepare LLM training data from documents in a data lake.

Documents are rows with an integer `doc_id` and a `text` column. Unless an operator documents otherwise:

- every input row is a document, including duplicate rows and rows with a null or duplicate `doc_id`;
- null text is treated as empty, and long texts are never truncated;
- extra columns may have any name, but are overwritten by a result column of the same name;
- empty input produces an empty result with the usual schema.

Spark handles all partitioning and shuffling. Within a task, numpy processes a few megabytes at a time.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value with the task closures, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
