"""Small NumPy routines that run on data already aggregated by Spark."""

from pyspark import cloudpickle

from liftworks.functions.kernels import beta, logistic

# These modules run inside tasks. Pickle them by value so executors don't need liftworks installed.
for _module in (beta, logistic):
    cloudpickle.register_pickle_by_value(_module)
