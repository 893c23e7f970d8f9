"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package. Its few Python kernels are pickled by value
and shipped with the tasks that use them, so the package need not be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
