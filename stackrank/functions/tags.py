"""Reading ``key=value`` tags from the ``kvps`` array of an auction.

A tag value is taken from the first array element that *contains* ``key=``
anywhere, while the qualification count only credits elements that *start*
with ``key=``.  Both match the key literally (no wildcard characters).
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five control tags every auction job reads, in their documented order.
CONTROL_KEYS = ("fs_auction_id", "fs_clientservermask", "fs_testgroup", "floors_rtt", "fs_session_id")
# Tags an auction must carry to enter the bidder experiment.
EXPERIMENT_KEYS = CONTROL_KEYS
# Tags an auction must carry to be counted as traffic.
TRAFFIC_KEYS = ("fs_testgroup", "fs_session_id", "floors_rtt")

MODE_KEYS = {"experiment": EXPERIMENT_KEYS, "traffic": TRAFFIC_KEYS}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tag_value(kvps: Column | str, key: str) -> Column:
    """Text after the first ``key=`` of the first element containing it, else NULL."""
    token = f"{key}="
    element = F.get(F.filter(_col(kvps), lambda e: e.contains(token)), 0)
    return F.get(F.split(element, re.escape(token), 2), 1)


def prefix_count(kvps: Column | str, keys: tuple[str, ...]) -> Column:
    """Number of elements starting with one of ``key=``; repeated keys count again."""
    tokens = [f"{k}=" for k in keys]
    matched = F.filter(_col(kvps), lambda e: reduce(lambda a, b: a | b, [e.startswith(t) for t in tokens]))
    return F.when(matched.isNull(), 0).otherwise(F.size(matched)).cast("int")


def has_required_tags(kvps: Column | str, keys: tuple[str, ...]) -> Column:
    return prefix_count(kvps, keys) >= F.lit(len(keys))
