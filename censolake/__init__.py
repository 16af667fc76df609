"""censolake: a Spark-native engine for messy statistical publications.

It turns downloaded census files (zipped dBase and CSV tables in legacy
encodings, presentation-style workbooks) into one catalogued record table,
then answers filtered, paged and full-text queries over it and exports
selections.  Every job is a DataFrame-in, DataFrame-out function so that
Catalyst plans the work and the cluster runs it.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Executors need the functions the Python tasks run (file readers, the JSON
# member splitter) but may not have this package installed: ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
