"""Operators that prepare text corpora for language-model training.

Each module holds one operator and the thin job that runs it over the stored
tables. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so this package needs to
# be installed only where the session is started.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
