"""The commit log of a publish folder: one small JSON record per commit, numbered from 0.

A record names every folder of files that makes up every published table at that moment, so a reader needs the
newest record only, and an older record still describes the older state.  A record appears by a rename that
fails if its number is taken: of two runs that commit at the same time, one notices.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_LOG = "_commits"


@dataclass
class Part:
    """One folder of a table's files, with its schema: ``v`` is the newest commit whose rows it holds.

    A ``whole`` part is the full table at that moment and takes the place of everything before it.
    """

    folder: str
    v: int
    writer: str
    schema: str
    level: int = 0
    whole: bool = False


@dataclass
class Table:
    """How the parts add up: 'rows' (all count) or 'keyed' (per ``key`` the newest row)."""

    kind: str = "rows"
    key: str | None = None
    parts: list[Part] = field(default_factory=list)

    def current(self) -> list[Part]:
        """The parts that readers need: the newest whole one, if any, and all later ones."""
        return self.parts[max((i for i, p in enumerate(self.parts) if p.whole), default=0):]


@dataclass
class Record:
    """State after one commit; ``versions``: each writer's last version, its commit and the highest ids before it."""

    number: int = -1
    tables: dict[str, Table] = field(default_factory=dict)
    versions: dict[str, list] = field(default_factory=dict)
    highest: dict[str, int] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Record:
        raw = json.loads(text)
        tables = {n: Table(t["kind"], t["key"], [Part(**p) for p in t["parts"]]) for n, t in raw.pop("tables").items()}
        return cls(tables=tables, **raw)


class CommitConflict(RuntimeError):
    """Another run committed under this number first."""


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _record_path(root: str, number: int) -> str:
    return f"{root}/{_LOG}/{number:010d}.json"


def read_record(spark: SparkSession, root: str, number: int | None = None) -> Record:
    """The record of a commit, by default of the newest one; an empty record if nothing was published yet."""
    if number is None:
        _, folder, files = _file_system(spark, f"{root}/{_LOG}")
        names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
        number = max((int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()), default=-1)
        if number < 0:
            return Record()
    jvm, path, files = _file_system(spark, _record_path(root, number))
    stream = files.open(path)
    try:
        return Record.from_json(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_record(spark: SparkSession, root: str, record: Record) -> None:
    """Make ``record`` the newest one; raises ``CommitConflict`` if its number is taken."""
    jvm, draft, files = _file_system(spark, f"{root}/{_LOG}/.{uuid.uuid4().hex}")
    stream = files.create(draft)
    stream.write(record.to_json().encode())
    stream.close()
    kind = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(kind, 1)
    options[0] = kind.NONE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(draft, jvm.org.apache.hadoop.fs.Path(_record_path(root, record.number)), options)
    except Py4JJavaError as e:
        files.delete(draft, False)
        if "FileAlreadyExists" in e.java_exception.getClass().getName():
            raise CommitConflict(f"commit {record.number} of {root} was made by another run") from e
        raise
