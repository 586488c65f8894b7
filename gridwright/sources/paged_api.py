"""Offset-paged REST API reader as a Spark Python data source.

The number of pages is found by asking for pages further and further on until one holds no
records, then halving the gap; the total that the API announces may be absent or wrong and is not
used.  Executors then fetch one page per input partition in parallel.  Pages are requested in a
stable order, so offsets address disjoint slices.

The transport is an option: ``http`` (``urllib`` with a timeout, the default) or
``dir:<folder>``, which serves saved responses from ``<folder>/<offset>.json``, a folder that every
executor can open, so the reader can be replayed offline.  Offsets without a file lie past the end.

Each record is returned as ``fields`` (map from JSON key to text, numbers as written).
"""

from __future__ import annotations

import json
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "request_offset int, record_index int, fields map<string, string>"


def http_transport(url: str, params: dict, timeout: float = 30.0) -> str:
    query = urllib.parse.urlencode(params, doseq=True)
    with urllib.request.urlopen(f"{url}?{query}", timeout=timeout) as resp:
        if resp.status != 200:
            raise IOError(f"HTTP {resp.status} from {url}")
        return resp.read().decode("utf-8")


def saved_transport(folder: str, params: dict) -> str:
    path = Path(folder, f"{params['offset']}.json")
    return path.read_text(encoding="utf-8") if path.exists() else "{}"


def request_params(frequency: str, start: str, end: str, facets: dict[str, list[str]], measures: Sequence[str],
                   order: Sequence[str] = ("period",)) -> dict[str, str | list[str]]:
    """Query parameters of a request: months, facets and measures, sorted so that offsets stay stable."""
    listed = {f"data[{i}]": m for i, m in enumerate(measures)} | {f"facets[{k}][]": v for k, v in facets.items()}
    for i, column in enumerate(order):
        listed |= {f"sort[{i}][column]": column, f"sort[{i}][direction]": "asc"}
    return {"frequency": frequency, "start": start, "end": end} | listed


def _records(body: str) -> list[dict]:
    doc = json.loads(body, parse_float=str, parse_int=str)
    resp = doc.get("response") if isinstance(doc, dict) else None
    data = resp.get("data") if isinstance(resp, dict) else None
    return data if isinstance(data, list) else []


def page_count(has_records: Callable[[int], bool]) -> int:
    """How many pages hold records, when none does after the first that lacks them."""
    past = 1
    while has_records(past - 1):
        past *= 2
    held = past // 2  # pages known to hold records; page past - 1 holds none
    past -= 1
    while held < past:
        middle = (held + past) // 2
        held, past = (middle + 1, past) if has_records(middle) else (held, middle)
    return held


class _Page(InputPartition):
    def __init__(self, offset: int):
        self.offset = offset


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.params = json.loads(options.get("params", "{}"))
        self.page_size = int(options.get("page_size", "5000"))
        self.transport = options.get("transport", "http")

    def _fetch(self, offset: int) -> str:
        params = dict(self.params, offset=offset, length=self.page_size)
        if self.transport.startswith("dir:"):
            return saved_transport(self.transport[4:], params)
        return http_transport(self.url, params)

    def partitions(self) -> list[_Page]:
        pages = page_count(lambda page: bool(_records(self._fetch(page * self.page_size))))
        return [_Page(page * self.page_size) for page in range(pages)]

    def read(self, partition: _Page) -> Iterator[tuple]:
        for i, rec in enumerate(_records(self._fetch(partition.offset))):
            if isinstance(rec, dict):
                yield partition.offset, i, {k: (v if isinstance(v, str) else json.dumps(v))
                                            for k, v in rec.items() if v is not None}


class PagedApiDataSource(DataSource):
    """``spark.read.format("paged_api").option("url", ...).option("params", json).load()``."""

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> PagedApiReader:
        return PagedApiReader(self.options)
