"""Text operators for preparing training corpora: formatting, filtering, deduplication, mixing.

Functions that run inside tasks are sent to the executors by value, so this
library has to be installed only where the session is created.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
