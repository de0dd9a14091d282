"""Plain-Python versions of the replay rules, used to check the Spark jobs."""

from __future__ import annotations

import datetime as dt
import re

CAPTURE_RE = re.compile(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} (AM|PM)$")


def java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def java_partition(s: str, n: int) -> int:
    h = java_hash(s)
    r = abs(h) % n
    return r


def capture_time(text):
    if text is None or not CAPTURE_RE.match(text):
        return None
    try:
        t = dt.datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p")
    except ValueError:
        return None
    return t.replace(tzinfo=dt.timezone.utc)


def next_fit(sizes, limit):
    out, used, b = [], None, -1
    for s in sizes:
        if used is None or used + s > limit:
            b += 1
            used = s
        else:
            used += s
        out.append(b)
    return out
