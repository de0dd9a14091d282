"""rewind: replay archived events at scale on Spark.

The library reads capture archives, other files or the result of any Spark SQL
query, gives every event a destination partition (at random or by key), cuts the
timeline into slices and publishes each (slice, destination) group in time
order, in size-limited and paced batches, to a table or a pluggable sink.
Delivery statistics and failures come back as DataFrames.

Subpackages:

* ``rewind.sources``    readers for capture archives, named inputs and catalog tables
* ``rewind.functions``  column functions: capture-time parsing, routing, JSON fields
* ``rewind.operators``  event conforming, slicing, ordering, batching, publishing
* ``rewind.plans``      whole jobs: replays, delivery-log and archive reports
* ``rewind.streaming``  Structured Streaming variants of the replay and ingest jobs
"""

__version__ = "0.1.0"
