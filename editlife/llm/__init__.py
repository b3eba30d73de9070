"""Operators that turn a text corpus into training data for language models.

They take a DataFrame with ``doc_id`` and ``text`` columns. Null text is treated as empty, and other columns are ignored
or passed through regardless of name. Each operator's docstring describes how it handles null and duplicate ids.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy, pyarrow and tokenizers installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
