"""quarry: master-data ingestion, staging and normalization on Apache Spark.

The library lands uploaded CSV/JSON files as immutable, checksummed raw rows,
stages them one-to-one, normalizes them to a declared canonical model through
data-driven field mappings and rule chains, and answers the operational
questions about that data (duplicate lineage, reconciliation, audit search,
diffs, state checks, configuration quality).  Every job is a DataFrame plan;
configuration rows are compiled to Column expressions so Catalyst optimizes
them like hand-written code.
"""

import sys

from pyspark import cloudpickle

# The few vectorized Python helpers run on executors; ship this package with
# them by value so executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
