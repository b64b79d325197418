"""Vectorized Protobuf and Avro encoding and decoding over Arrow batches inside Spark tasks.

Spark's own converters require optional jars and take a single schema, while a topic mixes schema
versions. These codecs support only the types that the four streams use.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
