"""Outgoing messages: body, partition key text and string properties."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ORIGINAL_TS = "original_ts"


def message_properties(props, ts) -> Column:
    """The event's properties plus ``original_ts`` (epoch ms as text), which wins a clash."""
    p = F.col(props) if isinstance(props, str) else props
    t = F.col(ts) if isinstance(ts, str) else ts
    base = F.coalesce(p, F.create_map().cast("map<string,string>"))
    kept = F.map_filter(base, lambda k, v: k != F.lit(ORIGINAL_TS))
    return F.map_concat(kept, F.create_map(F.lit(ORIGINAL_TS), F.unix_millis(t).cast("string")))


def partition_key_text(eh_partition) -> Column:
    """The destination number sent as the message's partition key."""
    c = F.col(eh_partition) if isinstance(eh_partition, str) else eh_partition
    return c.cast("string")
