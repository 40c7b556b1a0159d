"""Preparing text corpora for language-model training, as Spark jobs.

Nothing else in the library depends on this subpackage. Its functions run
inside executors; their code travels with each job, so executors need
Spark, numpy, pyarrow and the text libraries, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
