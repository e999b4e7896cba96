"""Per-partition kernels that process Arrow batches in Python workers.

Each reduces its partition to a small partial result that Spark shuffles and merges. Kernels are
pickled by value with the task, so the package only has to be installed where jobs are submitted.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
