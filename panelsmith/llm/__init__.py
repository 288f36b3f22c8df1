"""Operators that turn a raw crawl into training data for language models.

Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

from panelsmith.functions import markup

# Pickle task code by value so that executors do not need this package installed. Models are bounded
# in size and serialized in the same closures; Spark broadcasts large closures automatically.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(markup)
