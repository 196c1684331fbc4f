"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its operators share these conventions:

- A word is a run of characters other than the space and U+0009 to U+000D.
- Null text is treated as empty, and texts of any length are processed without truncation.
- An operator that adds columns overwrites input columns of the same name and passes all others
  through, regardless of their names.
- An empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
