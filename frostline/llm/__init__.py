"""Text corpus preparation for language-model training: auditing, filtering, deduplication, formatting and mixing.

Nothing else in the library depends on this package.
"""

from pyspark import cloudpickle

import frostline

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(frostline)
