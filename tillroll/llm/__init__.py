"""Text corpus preprocessing for language model training.

By default, operators read a document's text from the `text` column and its id from `doc_id`.
Null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD.
"""

from pyspark import cloudpickle

import tillroll

# Pickle the package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(tillroll)
