"""Preparing text corpora for language-model training: filters, near-duplicates, personal
data, archives, search, scoring, decontamination, mixing and sharding, as Spark jobs."""

import sys

from pyspark.cloudpickle.cloudpickle import register_pickle_by_value

# Functions of this package travel with the tasks, so executors needn't have it installed.
register_pickle_by_value(sys.modules[__name__])
