"""Retail invoice analytics on Spark.

Clean invoice lines, summarise sales, build Recency / Frequency / Monetary
(RFM) customer features, segment customers with k-means and recommend
products by item-to-item cosine similarity.  Every step is a function from
DataFrames to a DataFrame so that Catalyst plans the whole chain.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The few numpy kernels that run inside tasks are shipped with the task
# itself, so executors do not need this package installed to run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
