"""Preparation of text for language-model training, as Spark jobs.

Each module holds one operator with its general interface and, in
``queries``, the jobs that run the operators over whole tables. Nothing else
in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions sent to the executors travel by value, so executors need the
# Python dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
