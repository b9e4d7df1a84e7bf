"""Operators that turn raw text, web pages and chats into training data for language models.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
