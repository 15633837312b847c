"""tallyhall: a Spark-native order warehouse.

The library turns raw marketplace deliveries (orders, sellers, customers,
products) into a star schema with replay-safe partition replacement, checks
each business date against quality rules before it is published, and builds
daily, seller, category and customer KPIs in batch or incrementally.

Packages:

* ``sources``    readers and writers for feeds, archives, REST, CSV and JDBC
* ``functions``  column expressions: strict parsers, date parts, JSON bodies
* ``operators``  DataFrame -> DataFrame building blocks (conform, quality,
                 upsert, KPIs, analytics, sketches, time series, events)
* ``plans``      whole jobs over a folder of input tables and a warehouse root
* ``streaming``  Structured Streaming versions of the ingestion and event jobs
"""

__version__ = "0.1.0"
