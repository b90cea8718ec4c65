"""Text preprocessing for language model training data.

Unless noted otherwise, an operator takes *documents*: any DataFrame with an integer ``doc_id`` and a string ``text``.
It returns one row per input row, with its results in added columns. All operators follow these conventions:

* Null text is treated as an empty string, and text is never truncated.
* Ids may be duplicated or null. Null ids sort last. Rows with the same id and text get the same results.
* Other columns pass through unchanged, including nulls. A column with the same name as an output is overwritten.
* Empty input produces an empty result with the usual output columns.

Intermediate tables are written to ``spark.checkpoint.dir``, so results survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
