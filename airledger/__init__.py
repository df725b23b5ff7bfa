"""airledger: Spark jobs for an air-quality landing bucket.

Readings of weather stations, particulate monitors and low-cost sensors arrive
as CSV files under ``<dataset>/<location folder>/<dd-MM-yyyy>/<file>``.  The
package loads them into typed Parquet, enriches them with daily visitor
estimates, keeps a streaming ledger of file arrivals and reports how pollution
moves with visitor numbers.  Everything is expressed with DataFrames, Spark SQL
and Structured Streaming; Python runs on executors only for file and network
I/O.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run on executors travel with their code, so the package has to be
# installed only where the driver runs.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
