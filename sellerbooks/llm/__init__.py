"""Text preprocessing for LLM training: extraction, filtering, deduplication, mixing and tokenization.

Nothing else in the library depends on this package. Its operators add columns to the input DataFrame,
replacing any existing column with the same name. All other columns pass through, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that the library need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
