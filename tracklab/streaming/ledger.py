"""The ledger of an ingest job: what has been taken from the topic, and which batches hold it.

One small file per micro-batch holds the whole state after it: running totals, the next offset
of each partition, and every batch with its files.  It is written once, after the
files that it names.  Whatever an entry doesn't name doesn't count, so a run that
was stopped half-way leaves nothing behind that a later one could take for data.
"""

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession


@dataclass
class Batch:
    """A batch; times are microseconds since 1970.  Without `written_at` it is still open."""
    n_rows: int = 0
    oldest_at: int = None
    newest_at: int = None
    written_at: int = None
    folders: list = field(default_factory=list)


@dataclass
class Entry:
    """The state of an ingest job after micro-batch `epoch` of its run number `run`."""
    run: int = 0
    epoch: int = -1
    n_messages: int = 0
    n_accepted: int = 0
    n_rejected: int = 0
    n_batched: int = 0
    n_overflow: int = 0
    # Ordinal of the next accepted message; batches are numbered by it.
    next_ordinal: int = 0
    offsets: dict = field(default_factory=dict)
    batches: dict = field(default_factory=dict)
    # Folders of the positions, overflow and rejected messages of all micro-batches.
    logs: list = field(default_factory=list)


class Ledger:
    def __init__(self, spark: SparkSession, path: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.root = self._path(path)
        self.fs = self.root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def last(self) -> Entry:
        """The newest entry; an empty one before the first."""
        if not self.fs.exists(self.root):
            return Entry()
        names = [f.getPath().getName() for f in self.fs.listStatus(self.root)]
        names = sorted(n for n in names if n.endswith(".json"))
        if not names:
            return Entry()
        stream = self.fs.open(self._path(self.root, names[-1]))
        try:
            state = json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
        state["offsets"] = {int(p): o for p, o in state["offsets"].items()}
        state["batches"] = {int(n): Batch(**b) for n, b in state["batches"].items()}
        return Entry(**state)

    def add(self, entry: Entry) -> None:
        """Write an entry under its own name; it appears whole or not at all."""
        name = f"{entry.run:08d}-{entry.epoch:012d}.json"
        part = self._path(self.root, f"_{name}.part")
        stream = self.fs.create(part, True)
        try:
            stream.write(bytearray(json.dumps(asdict(entry)).encode()))
        finally:
            stream.close()
        if not self.fs.rename(part, self._path(self.root, name)):
            raise RuntimeError(f"ledger entry {name} exists already; two runs must not share a ledger at once")
