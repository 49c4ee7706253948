"""Plain-Python models of the record semantics, used as brute-force checks."""

from __future__ import annotations

import pandas as pd


def decode(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def distinct_records(df: pd.DataFrame) -> pd.DataFrame:
    return df.drop_duplicates(["topic", "partition", "offset"])


def tag_records(records: pd.DataFrame, first: int = 2) -> pd.DataFrame:
    """Serial tagging: order by offset then partition, one counter from ``first``."""
    r = distinct_records(records).sort_values(["offset", "partition"]).reset_index(drop=True)
    r["seq"] = range(first, first + len(r))
    r["key_text"] = r["key"].map(decode)
    r["payload"] = r["value"].map(lambda v: "null" if v is None else decode(v))
    return r


def fold_reduce(tagged: pd.DataFrame) -> dict:
    """The reducer run record by record: split on '-', add counters, rejoin with ' - '."""
    table: dict = {}
    for key, payload, seq in zip(tagged["key"], tagged["payload"], tagged["seq"]):
        if key is None:
            continue
        k = bytes(key)
        if k not in table:
            table[k] = {"head": payload, "n": 1, "total": seq}
        else:
            t = table[k]
            t["n"] += 1
            t["total"] += seq
    return table
