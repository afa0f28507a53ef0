"""cobble: exploration, cleaning and modeling jobs for tabular data on Spark.

Every job is a function from Spark DataFrames (or table paths) to a Spark
DataFrame.  Statistics, filters relative to statistics, top-k reports,
dictionary rewrites, classifiers, clustering and matrix factorization all run
as Spark plans; nothing whole is collected to the driver.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions of this package that run inside Python workers (per-group learners,
# row functions) are shipped with the task, so workers need NumPy and pandas
# but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
