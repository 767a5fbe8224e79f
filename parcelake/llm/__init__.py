"""Text corpus preprocessing for language model training.

Operators take DataFrames of documents (``doc_id``, ``text``) or pages (``page_id``, ``url``,
``html``). Operators that add columns overwrite existing columns of the same name; the others
ignore extra columns. Empty input produces an empty result with the usual schema.

Python helpers are pickled by value, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
