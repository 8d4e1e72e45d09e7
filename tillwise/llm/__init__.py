"""Text corpus preprocessing for language-model training. Nothing else in the library depends on this package.

* Cleaning: ``main_text``, ``toxicity``, ``secret_scan``, ``decontamination``.
* Deduplication: ``near_duplicates``, ``repeated_lines``, ``repeated_passages``.
* Tokenization: ``token_counts``, ``byte_pairs``.
* Archives and search: ``warc``, ``neighbours``, ``lexical``, ``hard_negatives``.
* ``queries`` applies each of them to the standard tables.

Text operators take a DataFrame and the names of its integer id and text columns. Other columns may have any names.
If an operator adds a column whose name already exists, the new column replaces the existing one.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
