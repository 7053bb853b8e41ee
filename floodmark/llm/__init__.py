"""Operators that prepare a text corpus for training a language model.

Documents have the columns `doc_id` and `text`, vectors `vec_id` and `embedding`, and web pages
`page_id`, `url` and `html`. An operator either returns the id with its results and ignores all
other columns, or adds its results to the input and replaces columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so this package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
