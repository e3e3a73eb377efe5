"""Build a globally sorted index over many WARC archives using an external merge sort.

Each archive's captures are sorted by the task that reads it and written as a sorted run. The runs are then
range-partitioned into partitions of bounded size, and one task merges each partition's run segments with a loser
tree (Knuth, "The Art of Computer Programming", section 5.4.1).
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from grantbook.llm.arrays import is_run_start
from grantbook.llm.warc import RECORD_SCHEMA, read_archive_files, parse_archives
from grantbook.workspace import write_scratch_table

# Archive and offset are tie-breakers, so that the captures of one URL can be split across range partitions.
ORDER = ("url_key", "timestamp", "archive", "offset")
CAPTURES_PER_RANGE = 200_000

_CAPTURE_SCHEMA = pa.schema(
    [
        ("url_key", pa.string()),
        ("timestamp", pa.string()),
        *(field for field in RECORD_SCHEMA if field.name != "payload"),
    ]
)
_RUN_SCHEMA = _CAPTURE_SCHEMA.append(pa.field("position", pa.int64()))
_URL_PATTERN = re.compile(
    r"://(?:[^/?#]*@)?(?:www\d*\.)?([^/?#]*?)(?::(\d+))?(/[^?#]*)?(?:\?([^#]*))?(?:#|$)"
)
_DEFAULT_PORTS = (None, "80", "443")
_EXHAUSTED_SENTINEL = (True, ())


def index_captures(
    spark: SparkSession, archive_dir: str, captures_per_range: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Return every capture in ``archive_dir``, sorted by ``ORDER`` within and across partitions.

    Each URL's captures are contiguous, oldest first. The columns are ``url_key``, the 14-digit ``timestamp``
    and all record columns except the payload. A directory without records returns an empty DataFrame.
    """
    runs_df = write_scratch_table(
        read_archive_files(spark, archive_dir).mapInArrow(
            _sort_runs, from_arrow_schema(_RUN_SCHEMA)
        ),
        "capture-runs",
    )
    num_partitions = max(
        math.ceil(runs_df.count() / captures_per_range),
        spark.sparkContext.defaultParallelism,
    )
    # A shuffle does not preserve row order, so re-sort each run segment by position.
    partitioned_df = runs_df.repartitionByRange(
        num_partitions, *ORDER
    ).sortWithinPartitions("archive", "position")
    return partitioned_df.drop("position").mapInArrow(
        _merge_range, from_arrow_schema(_CAPTURE_SCHEMA)
    )


def url_key(url: str) -> str:
    """The URL in a form that sorts by site: ``https://www.Example.org/a?z=1&b=2`` is ``org,example)/a?b=2&z=1``."""
    url_match = _URL_PATTERN.search(url.lower())
    if not url_match:
        return url.lower()
    host, port, path, query = url_match.groups()
    host_key = ",".join(reversed(host.split("."))) + (
        "" if port in _DEFAULT_PORTS else f":{port}"
    )
    return f"{host_key}){path or '/'}" + (
        f"?{'&'.join(sorted(query.split('&')))}" if query else ""
    )


def _sort_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for records in parse_archives(batches):
        run = sorted(map(_to_capture, records), key=itemgetter(*ORDER))
        yield pa.RecordBatch.from_pylist(
            [capture | {"position": pos} for pos, capture in enumerate(run)],
            _RUN_SCHEMA,
        )


def _to_capture(record: dict) -> dict:
    timestamp = re.sub(r"\D", "", record["date"])[:14]
    return record | {
        "url_key": url_key(record["url"]),
        "timestamp": timestamp,
        "payload": None,
    }


def _merge_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batch_list := list(batches)):
        return
    captures = pa.Table.from_batches(batch_list)
    keys = list(
        zip(*(captures[name].to_pylist() for name in ORDER), range(len(captures)))
    )
    run_starts = np.flatnonzero(is_run_start(captures["archive"].to_numpy()))
    runs = [keys[start:end] for start, end in pairwise([*run_starts, len(keys)])]
    yield from captures.take([key[-1] for key in merge_runs(runs)]).to_batches()


def merge_runs(runs: Sequence[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge k sorted runs with a loser tree, using one comparison per tree level for each item.

    Node n has children 2n and 2n + 1, and run r is leaf k + r. Each internal node stores the run that lost the
    comparison there, so advancing the winning run only repeats the comparisons on its path to the root.
    """
    if not runs:
        return
    iterators = [((False, item) for item in run) for run in runs]
    heads = [next(iterator, _EXHAUSTED_SENTINEL) for iterator in iterators]
    num_runs = len(runs)
    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(
            winners[2 * node : 2 * node + 2], key=heads.__getitem__
        )
    winner = winners[1]
    while heads[winner] is not _EXHAUSTED_SENTINEL:
        yield heads[winner][1]
        heads[winner] = next(iterators[winner], _EXHAUSTED_SENTINEL)
        node = num_runs + winner
        while node := node // 2:
            if heads[losers[node]] < heads[winner]:
                winner, losers[node] = losers[node], winner
