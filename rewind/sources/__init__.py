"""Readers: capture archives, declared inputs and catalog tables."""

from rewind.sources.inputs import (
    AVRO,
    Input,
    capture_day,
    capture_scan,
    catalog_table,
    is_archive_format,
    read_input,
    register_inputs,
)

__all__ = [
    "AVRO",
    "Input",
    "capture_day",
    "capture_scan",
    "catalog_table",
    "is_archive_format",
    "read_input",
    "register_inputs",
]
