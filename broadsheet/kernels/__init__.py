"""NumPy kernels that run inside Spark tasks, on one bounded batch of rows at a time.

They are pickled by value and import nothing else from the package, so executors do not need it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
