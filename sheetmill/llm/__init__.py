"""Text preprocessing for language models: deduplication, filtering, scoring, encoding and packing.

Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Serialize these modules' code with each task so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
