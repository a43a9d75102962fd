"""Text preprocessing for LLM training: extraction, scoring, redaction, deduplication and packing.

Nothing else in the library depends on this package. Its functions are pickled by value and shipped
with each task, so executors need NumPy, Arrow and the other dependencies, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
