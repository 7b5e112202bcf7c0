"""Payment analytics and fraud detection on Spark.

``operators``, ``ml`` and ``retrieval`` transform DataFrames, ``streaming`` keeps state between micro-batches,
``jobs`` connect them to stored tables, and ``plans`` run each job over a directory of landed tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
