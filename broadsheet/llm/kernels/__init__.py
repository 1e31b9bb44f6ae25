"""NumPy kernels that the corpus operators run inside Spark tasks, one bounded batch of rows at a time.

Kernel modules are pickled by value and import only each other, so executors do not need the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
