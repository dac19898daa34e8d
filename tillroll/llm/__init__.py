"""Text preprocessing for language models: filtering, deduplication, extraction, archives, token counts and packing.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
