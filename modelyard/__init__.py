"""Modelyard: Spark data pipelines for machine learning.

``plans`` contains the runnable queries and jobs. They are composed from ``sources`` (readers and
output tables), ``operators`` (DataFrame transformations), ``functions`` (column expressions),
``models`` (training and scoring) and ``streaming``.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value to ship the numeric kernels with each task, so executors don't need the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
