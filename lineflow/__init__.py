"""lineflow: text, log and order-stream analytics on Spark DataFrames.

The package is organised by role:

* ``functions``  - column expressions (tokenizer, message decoders, formatters).
* ``operators``  - DataFrame -> DataFrame building blocks (counts, joins, ordering).
* ``sources``    - readers and writers at the edges (text files, topics, sinks).
* ``streaming``  - Structured Streaming jobs built from the same operators.
* ``plans``      - complete jobs over a folder of landed tables.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run in Python workers (pandas operators,
# partition writers) are shipped with the task instead of being imported
# there, so executors need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
