"""Text preprocessing for language model training: cleaning, deduplication, mixing and tokenization.

Document operators read ``doc_id`` and ``text``; some also read ``source`` or ``lang``. Unless its
docstring says otherwise, each returns every input row with its output columns added. Other columns
pass through, but an output column replaces an input column of the same name. Null text is treated
as empty, duplicate rows get identical results, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
