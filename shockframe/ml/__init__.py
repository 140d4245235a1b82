"""Feature scaling, PCA, market regimes and the shock classifier."""

import sys

from pyspark import cloudpickle

# Tasks run a few NumPy routines from this package. Pickle them by value so that
# the library doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
