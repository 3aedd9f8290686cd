"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its Python task code is pickled by value, so
executors need numpy, pandas and pyarrow but do not need Daybook installed.

Each operator documents its handling of nulls, ties and duplicate rows. All follow these rules:
texts are never truncated, empty input produces empty output, and unreferenced columns are ignored
or passed through unchanged, unless overwritten by an output column with the same name.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
