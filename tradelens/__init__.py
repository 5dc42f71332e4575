"""tradelens: marketplace analytics on Apache Spark.

Raw order, item, payment, review, product, customer, seller and geolocation
tables become cleaned marts and dashboard reports, all as lazy DataFrame
transformations. Start with :mod:`tradelens.jobs` (one function per report)
or ``python -m tradelens --list``.
"""

__version__ = "0.1.0"
