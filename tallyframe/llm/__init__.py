"""Training-data operators: filtering, deduplication, extraction and tokenisation of text.

Every operator takes a DataFrame and returns a DataFrame; text work runs in
Arrow batches inside Spark tasks and Spark moves the rows.  The functions that
run inside tasks are shipped with their code, so executors need only the
third-party libraries (numpy, pyarrow, pandas, regex, zstandard), not this
package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
