"""Operators that turn raw documents into training data for language models.

All operators take a DataFrame with an integer ``doc_id`` and a ``text``, and follow these rules:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Ids may be null or duplicated. Rows with the same id and text get the same result.
- An output column replaces an input column of the same name. No other column names are reserved.

Their Python functions are pickled by value, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
