"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions from DataFrame to DataFrame;
``queries`` applies them to the tables of a folder. Functions that run in
Python workers travel with the job, so executors need only numpy, pyarrow
and the tokenizer libraries, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
