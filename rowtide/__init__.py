"""rowtide: land database change streams in a data lake with Spark.

Turns tables into change events, decodes schema-tagged Avro change logs,
lands each table's post-change rows in its own checkpointed lake table (in
batch or with Structured Streaming), rebuilds current and historical table
state from the log, and checks and reports on change logs, lake tables and
source tables.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside tasks (the Avro codec, mapInArrow bodies) are
# shipped by value, so executors need not have this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__version__ = "0.1.0"
