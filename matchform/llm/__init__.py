"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Document tables have an integer ``doc_id`` column and a
``text`` column; null text is always treated as empty. Nothing else in the library depends on this
subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
