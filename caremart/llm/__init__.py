"""Text preprocessing for LLM training: extraction, filtering, deduplication and tokenization.

Operators take DataFrames with `doc_id` and `text`, or `page_id`, `url` and `html`. Null text is
always treated as an empty string, and empty input returns an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
