"""strata: layered cleaning, imputation and classification of patient intake records on Spark."""

import sys

from pyspark import cloudpickle

# Functions that run on executors (pandas UDFs, workbook parsing) are shipped
# by value with each task, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
