"""martops: warehouse data operations as Spark jobs.

Mart quality checks, incremental loading of nested JSON e-mail events, keyed
merges with soft deletes, a BI catalog with lineage from dashboards to marts,
pipeline-run monitoring and product records extracted from crawled shop pages.
Every operator takes and returns DataFrames; I/O stays at the edges.
"""

import sys

from pyspark import cloudpickle

# Python code that runs on executors (UDFs, the event-log data source) is
# shipped by value, so workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
