"""Column functions: all are native Spark expressions, usable over whole tables."""

from rewind.functions.timeparse import capture_time, iso_utc_time, epoch_millis, utc_date
from rewind.functions.routing import (
    java_string_hash,
    key_partition,
    random_partition,
    json_text,
    json_key_partition,
)

__all__ = [
    "capture_time",
    "iso_utc_time",
    "epoch_millis",
    "utc_date",
    "java_string_hash",
    "key_partition",
    "random_partition",
    "json_text",
    "json_key_partition",
]
