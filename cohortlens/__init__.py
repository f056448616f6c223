"""cohortlens: statistical analysis of school cohorts on Apache Spark.

Every operator takes DataFrames and column names and returns DataFrames, so the
same code profiles a 150-row class or a national table of marks. The package is
organised as:

- ``sources``: readers and writers (Parquet tables, roster CSV lines, CSV
  folders, JSON result documents).
- ``functions``: column expressions shared by operators (rounding, cleaning,
  distribution functions, name keys, reproducible random numbers).
- ``operators``: the statistics (profiles, outliers, correlation, regression,
  clustering, classification, evaluation, data cleaning and synthesis).
- ``plans``: whole analyses and the named jobs that read a folder of tables.
- ``streaming``: incremental versions of the ingestion jobs.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Pandas UDFs defined in this package are shipped to executors by value, so the
# workers need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
