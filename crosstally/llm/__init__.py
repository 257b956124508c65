"""Operators that prepare text, embeddings, chats and web pages as training data.

Every operator takes and returns DataFrames. The Python parts run inside Spark
tasks on Arrow or pandas batches. They are shipped to the workers by value, so
executors need the third-party packages but not this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
