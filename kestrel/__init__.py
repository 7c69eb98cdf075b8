"""kestrel: event, sensor and request analytics as plain PySpark DataFrame jobs.

Sub-packages:

* ``sources``   - declared-schema table loading, CSV, keyed-log codecs, streams and sinks
* ``functions`` - scalar column helpers (formatting, JSON, record lines)
* ``operators`` - DataFrame -> DataFrame operators (joins, windows, scans, buckets, sketches)
* ``plans``     - complete jobs over a data folder, one function per named query
* ``streaming`` - Structured Streaming forms of the jobs, with checkpointed state
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Tasks carry this library's functions by value, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
