"""Text corpus preprocessing for language model training: filtering, deduplication, mixing, tokenization, sharding.

Operators read the columns ``doc_id`` and ``text``, and some also read ``source`` or ``lang``. Unless documented
otherwise, all operators handle edge cases as follows:

* Null text is treated as an empty string, and texts are never truncated.
* A null ``doc_id`` ranks after every non-null id.
* Each input row produces one output row, so duplicate rows are preserved.
* Empty input produces an empty DataFrame with the usual output schema.
* Input columns may have any names. On a name collision, the output column replaces the input column.

The package is pickled by value, so executors need its third-party dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
