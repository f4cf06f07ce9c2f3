"""quarry: Spark-native reports and extraction jobs for shop, payroll and document tables.

Every operator is a plain function from DataFrame(s) to a DataFrame built from Spark's
public DataFrame API, so it composes with ``DataFrame.transform`` and stays lazy until
the caller runs an action. Jobs in :mod:`quarry.plans` wire operators to stored tables.
"""

__all__ = ["session"]
