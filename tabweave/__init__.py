"""Fit synthesizers to mixed-type tables, then generate and evaluate synthetic data on Spark."""

import sys

from pyspark import cloudpickle

from tabweave.spec import Field, FieldType, TableSpec

# Pickle this package by value, so executors need NumPy, pandas and PyArrow installed but not tabweave.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Field", "FieldType", "TableSpec"]
