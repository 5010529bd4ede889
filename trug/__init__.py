"""Market-basket mining and reproducible k-means for set-valued data on Apache Spark.

A *basket* is a named set of items. ``trug.operators`` mines baskets and clusters them or their items,
``trug.jobs`` and ``trug.streaming`` run those operators on input files and store the results, and ``trug.plans``
applies them to the flora (plant distribution) tables.
"""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
