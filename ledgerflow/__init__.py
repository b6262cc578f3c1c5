"""ledgerflow: transfer netting on Apache Spark.

Reads transfer legs, portfolio-to-account maps and paired transfers, pairs legs into
directed transfers between accounts and shrinks them product by product (merging
parallel routes, offsetting opposite routes, cancelling short cycles) while keeping
every account's net position. Every step is a DataFrame-to-DataFrame function.
"""

import sys

from pyspark import cloudpickle

# Python workers must be able to run the Arrow helpers of this package even when it is
# not installed on the executors, so its functions travel by value with each task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
