"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this subpackage. Its code is pickled by value and shipped with
the tasks, so it only needs to be installed on the driver.

Ids must be integers or null unless an operator documents otherwise. Any other id fails the job with
an error that reports the invalid value.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
