"""Rank places on a map by importance with Spark.

The package turns raw place feeds (XML lines), parent-child links, GPS traffic,
search clicks and rule tables into per-city importance ranks.  Every operator is
a function from DataFrames to DataFrames; the jobs in ``placerank.plans`` wire
them together and write their tables.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value when Spark sends them to workers.

    Grouped pandas functions (the k-means kernel) then run on executors that do
    not have the package installed or on their import path.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
