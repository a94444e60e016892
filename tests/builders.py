"""Small landed tables built inside tests.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

UTC = dt.timezone.utc

MESSAGE_ARROW = pa.schema([
    ("log_offset", pa.int64()), ("topic", pa.string()), ("log_partition", pa.int32()),
    ("written_at", pa.timestamp("us", tz="UTC")), ("msg_key", pa.string()), ("value", pa.string()),
])


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def body(uid, time, procode="p1", **extra) -> str:
    return json.dumps({"uid": uid, "procode": procode, "time": time, **extra})


class Feed:
    """Messages of one landed table; offsets count up per (topic, partition)."""

    def __init__(self):
        self.rows: list[dict] = []
        self._next: dict = {}

    def add(self, topic: str, value: str | None, written_at: str, partition: int = 0) -> "Feed":
        off = self._next.get((topic, partition), 0)
        self._next[(topic, partition)] = off + 1
        self.rows.append({"log_offset": off, "topic": topic, "log_partition": partition,
                          "written_at": ts(written_at), "msg_key": None, "value": value})
        return self

    def write(self, path: str) -> None:
        pq.write_table(pa.Table.from_pylist(self.rows, schema=MESSAGE_ARROW), path)


def write_tables(root: str, clicks: Feed | None = None, purchases: Feed | None = None) -> str:
    os.makedirs(root, exist_ok=True)
    (clicks or Feed()).write(os.path.join(root, "click_feed.parquet"))
    (purchases or Feed()).write(os.path.join(root, "purchase_feed.parquet"))
    return root


def write_lines(root: str, name: str, values: list[str], with_arrival: bool = False,
                source_file: str = "f.txt") -> str:
    os.makedirs(root, exist_ok=True)
    cols = {"seq": pa.array(range(len(values)), pa.int64()),
            "source_file": pa.array([source_file] * len(values), pa.string())}
    if with_arrival:
        base = ts("2025-03-01 00:00:00")
        cols["arrived_at"] = pa.array([base + dt.timedelta(seconds=i) for i in range(len(values))],
                                      pa.timestamp("us", tz="UTC"))
    cols["value"] = pa.array(values, pa.string())
    pq.write_table(pa.table(cols), os.path.join(root, f"{name}.parquet"))
    return root
