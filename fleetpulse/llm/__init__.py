"""Preparing text corpora for language-model training.

Every operator takes and returns DataFrames and keeps its own module; ``queries``
applies them to the stored tables.

Conventions shared by the operators: a word is a maximal run of characters other
than ASCII white space, a null text counts as empty, and only the columns that an
operator names are read, so further columns never clash with its own.
"""

import sys

from pyspark import cloudpickle

# Functions go to the workers by value, so these need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
