"""Moving very many small records through Spark's shuffle as packed arrays.

Hashes of all word windows of a corpus outnumber its documents a thousand
times.  One Spark row for each would cost several times the text itself, so a
task packs the records that go to the same bucket into one row of binary
columns.  Buckets are ordinary group keys: Spark partitions, shuffles and
retries them as usual.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from sheaf.llm.words import from_planes, planes

#: Buckets for each shuffle partition; small buckets even out and fit a worker's memory.
BUCKETS_PER_PARTITION = 2

#: One row of packed records: runs of equal owners, then a column of numbers for each record.
PACKED = "bucket int, owners binary, runs binary, places binary, hashes binary"
_SCHEMA = pa.schema([("bucket", pa.int32())] + [(n, pa.binary()) for n in ("owners", "runs", "places", "hashes")])


def bucket_count(spark: SparkSession) -> int:
    """Number of buckets: follows ``spark.sql.shuffle.partitions``, which is sized to the data."""
    return BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")) + 1


def pack(bucket: np.ndarray, owner: np.ndarray, place: np.ndarray,
         hashes: np.ndarray | None = None) -> pa.RecordBatch:
    """Rows of records by bucket.  Records should come in the order of their owners and places."""
    order = np.argsort(bucket.astype(np.uint32), kind="stable")
    bucket, owner, place = bucket[order], owner[order], place[order]
    hashes = None if hashes is None else hashes[order]
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    rows: dict[str, list] = {name: [] for name in _SCHEMA.names}
    for a, b in zip(starts, [*starts[1:], len(bucket)]):
        runs = np.flatnonzero(np.concatenate([[True], owner[a + 1 : b] != owner[a : b - 1]]))
        rows["bucket"].append(int(bucket[a]))
        rows["owners"].append(planes(owner[a:b][runs]))
        rows["runs"].append(planes(np.diff(runs, append=b - a).astype("<u4")))
        rows["places"].append(planes(place[a:b].astype("<u4")))
        rows["hashes"].append(None if hashes is None else hashes[a:b].tobytes())
    return pa.RecordBatch.from_pydict(rows, _SCHEMA)


def unpack(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owners, places and hashes (empty where none were packed) of all records of the rows."""
    def column(name: str, kind: str) -> np.ndarray:
        return np.concatenate([np.zeros(0, kind), *(from_planes(x.as_py(), kind) for x in rows[name])])

    hashes = np.frombuffer(b"".join(x.as_py() or b"" for x in rows["hashes"]), "<u8")
    return np.repeat(column("owners", "<i8"), column("runs", "<u4")), column("places", "<u4"), hashes
