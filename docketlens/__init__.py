"""docketlens: court-docket ETL and analytics as Spark DataFrame operators.

Operators take DataFrames (and plain Python parameters) and return
DataFrames; nothing is collected to the driver except scalars such as date
bounds or short, bounded key lists. Jobs in :mod:`docketlens.jobs` bind the
operators to a folder of Parquet tables.
"""

__all__ = ["Selection"]

from docketlens.selection import Selection


def _ship_by_value() -> None:
    """Pickle this package's functions by value when Spark sends them to
    Python workers, so pandas operators run on executors that do not have
    the package installed (a cluster can still ship it with --py-files)."""
    try:
        from pyspark import cloudpickle
        import sys

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except Exception:
        pass


_ship_by_value()
