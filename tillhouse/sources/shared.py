"""Parse each feed once for all models that use it, reading only the required fields."""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable

from pyspark.sql import DataFrame

from tillhouse.operators.frames import materialize
from tillhouse.sources.feeds import Feed
from tillhouse.sources.records import read_records, with_unread_fields

# A single read of a feed and the field paths it requires.
FeedRead = tuple[Feed, Collection[str]]


class SharedRecordCache:
    """Thread-safe record cache for feeds read more than once or with a subset of their fields."""

    def __init__(self, reads: Iterable[FeedRead]) -> None:
        self._reads: dict[Feed, list[set[str]]] = defaultdict(list)
        for feed, paths in reads:
            self._reads[feed].append(set(paths))
        self._locks = {
            feed: threading.Lock()
            for feed, projections in self._reads.items()
            if projections != [set(feed.fields)]
        }
        self._records: dict[Feed, DataFrame] = {}

    def __contains__(self, feed: Feed | None) -> bool:
        return feed in self._locks

    def read(self, feed: Feed, load_documents: Callable[[], DataFrame]) -> DataFrame:
        """Return a feed's records, parsing them on first access.

        Records with multiple readers are materialized to the scratch directory.
        """
        with self._locks[feed]:
            if feed not in self._records:
                projections = self._reads[feed]
                paths = set().union(*projections)
                records = read_records(load_documents(), feed, paths)
                if len(projections) > 1:
                    records = materialize(records)
                self._records[feed] = with_unread_fields(records, feed, paths)
            return self._records[feed]
