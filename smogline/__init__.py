"""smogline: Spark jobs for hourly readings of air-quality monitoring networks.

The package turns the wide daily export (one row per station, pollutant and
day, with 24 hourly columns) into a repaired, timestamped bronze table and
runs the analyses built on it: summaries by time and place, series views,
data-quality checks, register reconciliation, delivery merges and streams,
and spatial queries between stations.

Python code that runs inside Spark tasks (Arrow-batched functions) is shipped
by value with each job, so executors need no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
