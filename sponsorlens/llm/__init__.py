"""Prepare text corpora for language-model training: extract, filter, deduplicate, mix and pack.

All operators follow three conventions: null text is treated as an empty string, output columns
overwrite input columns of the same name, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
