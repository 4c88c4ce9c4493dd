"""Marketplace seller analytics and reconciliation as Spark jobs.

The package turns landed marketplace data (settlement flat files, order
documents, fulfilment reports, inventory pages, API logs, payouts) and the
seller's ERP tables into clean, de-duplicated and reconciled tables.

Layout:

* ``functions`` - column expressions (amount, date and text cleaning).
* ``operators`` - reusable DataFrame operators (unique links, latest row).
* ``sources``   - readers for landed tables and writers for results.
* ``plans``     - the jobs themselves, one module per subject.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value when they run in Python workers.

    Arrow-batched UDFs of the package then work on executors that do not
    have the package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
