"""Publishing changed tables as complete versions (all or none).

A store is a folder of versions ``v000001``, ``v000002``, ... Each version
holds the tables a job changed, written as ``<table>.parquet`` folders, and
a ``_published`` marker written last that lists the path of every table
of that version, changed or not. Readers only follow markers, so a job
that stops before writing its marker leaves the previous version as the
readable one, and a table path is never overwritten while a plan reads it.
A version can also add rows to a table: they go to a folder of their own,
partitioned by version, and readers of a version take the rows added up to it.
Everything goes through Spark's own readers and writers, so the store
works on any file system Spark can write to. Single writer per store.
"""

from __future__ import annotations

import hashlib
import json
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.schema import SPECS
from workledger.session import shared_root
from workledger.sources.tables import table_path, typed_scan

MARKER = "_published"


@dataclass
class Version:
    number: int
    tables: dict[str, str]
    meta: dict = field(default_factory=dict)
    added: dict[str, int] = field(default_factory=dict)  # table: first version that added rows to it


class Store:
    """Versioned tables under ``root``; ``base`` is the folder version 0 reads from."""

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self.seen: Version | None = None

    def version(self, number: int) -> Version | None:
        """A complete version, or None where there is none."""
        try:
            lines = self.spark.read.text(f"{self.root}/v{number:06d}/{MARKER}").collect()
        except AnalysisException:
            return None
        doc = json.loads(lines[0].value)
        return Version(doc["version"], doc["tables"], doc.get("meta", {}), doc.get("added", {}))

    def latest(self) -> Version | None:
        """The newest complete version.

        Versions are numbered without gaps, so a search from the last one seen
        reads few markers.
        """
        found, step = self.seen, 1
        while (later := self.version((found.number if found else 0) + step)) is not None:
            found, step = later, 2 * step
        while step > 1:
            step //= 2
            found = self.version((found.number if found else 0) + step) or found
        self.seen = found
        return found

    def path(self, name: str, version: Version | None = None) -> str:
        version = version or self.latest()
        if version is not None and name in version.tables:
            return version.tables[name]
        if self.base is None:
            raise KeyError(f"table {name} not in store {self.root}")
        return table_path(self.base, name)

    def read(self, name: str, version: Version | None = None) -> DataFrame:
        """A table of the newest complete version (or of ``version``)."""
        version = version or self.latest()
        if version is not None and name in version.added:
            since = version.added[name]
            added = self.spark.read.parquet(self._added(name)).where(F.col("version").between(since, version.number)).drop("version")
            if name not in version.tables and name not in SPECS:
                return added
            return self._whole(name, version).unionByName(added)
        return self._whole(name, version)

    def _added(self, name: str) -> str:
        return f"{self.root}/added/{name}.parquet"

    def _whole(self, name: str, version: Version | None) -> DataFrame:
        path = self.path(name, version)
        if name in SPECS:
            return typed_scan(self.spark, path, SPECS[name])
        return self.spark.read.parquet(path)

    def tables(self, names, version: Version | None = None) -> dict[str, DataFrame]:
        version = version or self.latest()
        return {n: self.read(n, version) for n in names}

    def publish(self, tables: dict[str, DataFrame], meta: dict | None = None,
                added: dict[str, DataFrame] | None = None) -> Version:
        """Write ``tables`` as the next version, and only the rows of ``added`` to others; the marker goes last."""
        previous = self.latest()
        number = (previous.number if previous else 0) + 1
        folder = f"{self.root}/v{number:06d}"
        paths = dict(previous.tables) if previous else {}
        targets = {name: table_path(folder, name) for name in tables}
        extra = {name: f"{self._added(name)}/version={number}" for name in added or {}}
        since = {name: n for name, n in (previous.added if previous else {}).items() if name not in tables}
        since = {name: number for name in extra} | since

        def write(name: str) -> None:
            rows, target = (tables[name], targets[name]) if name in tables else (added[name], extra[name])
            rows.write.mode("overwrite").parquet(target)

        # Independent tables are written as concurrent Spark jobs; the
        # marker is written only after every one of them succeeded.
        with ThreadPoolExecutor(max_workers=4) as pool:
            for future in [pool.submit(write, name) for name in [*targets, *extra]]:
                future.result()
        paths.update(targets)
        doc = {"version": number, "tables": paths, "meta": meta or {}, "added": since}
        marker = self.spark.createDataFrame([(json.dumps(doc),)], "value string")
        marker.coalesce(1).write.mode("overwrite").text(f"{folder}/{MARKER}")
        self.seen = Version(number, paths, meta or {}, since)
        return self.seen


def _code_version() -> str:
    """Digest of this package's code and SQL, so stores of other versions are never reused."""
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    h = hashlib.sha1()
    for folder, _, files in sorted(os.walk(package)):
        for name in sorted(files):
            if name.endswith((".py", ".sql")):
                with open(os.path.join(folder, name), "rb") as fh:
                    h.update(name.encode())
                    h.update(fh.read())
    return h.hexdigest()[:10]


CODE_VERSION = _code_version()


def job_store(spark: SparkSession, root: str, job: str) -> Store:
    """The store a job publishes into when it reads its tables from ``root``.

    It lives under the session's shared folder (see
    ``workledger.session.shared_root``), starts from ``root``'s tables, and
    is specific to this version of the library: a stream restarted by the
    same code resumes from its checkpoint, while changed code starts over.
    """
    digest = hashlib.sha1(os.path.abspath(root).encode()).hexdigest()[:12]
    return Store(spark, f"{shared_root(spark)}/workledger/{job}-{CODE_VERSION}-{digest}", base=root)
