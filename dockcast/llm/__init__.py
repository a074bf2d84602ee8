"""Text corpus preparation for language-model training: scoring, scanning, deduplication and mixing.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Operators read only the
columns they reference, so additional columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
