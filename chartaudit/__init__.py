"""chartaudit: clinical document search and hospital coding audit on Spark.

The library reads a nested clinical document collection (medical reports,
tumour records and billing stays), nested patient records, a billing-group
table and keyword rules, and answers two families of questions:

* search: which report sentences match keyword rules under context tags
  (negation, hypothesis, history), for which patients and documents;
* coding audit: which sentences name a condition whose diagnosis code is
  missing from the billing record of the stay the report belongs to.

Every operator is a plain function from DataFrames to a DataFrame, so the
plans compose and Catalyst optimises them end to end.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

__all__ = ["__version__"]
__version__ = "0.1.0"

# The few Arrow-batched helpers (fuzzy verification, text decoding, LCS,
# workbook parsing) are shipped with the tasks by value, so executors need
# no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
