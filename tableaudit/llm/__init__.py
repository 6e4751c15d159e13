"""Operators that turn a table of documents into training data for language models.

Operators take a DataFrame with an integer `doc_id` column and a string `text` column. Null text is always treated as
empty, and whitespace means the space character and the ASCII control characters from tab to carriage return. Nothing
else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle UDFs and their helpers by value so this package doesn't have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
