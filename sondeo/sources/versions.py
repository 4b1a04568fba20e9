"""Stored tables that switch from one content to the next at once.

Data files always go to a fresh folder. A small JSON file, numbered and put in
place by a rename, then names the folders that make up the table. Readers take
the newest one, so a stop while data is written leaves the table as it was, and
a reader never sees half of a load. Superseded folders stay until someone
clears them; no reader looks at them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

MOST_TRIES = 20


class VersionedTable:
    """The description of one stored table: a JSON object that changes as a whole."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm, self._conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        self._folder = self._at("_versiones")
        self._fs = self._folder.getFileSystem(self._conf)

    def _at(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")

    def _newest(self) -> int:
        if not self._fs.exists(self._folder):
            return 0
        names = (status.getPath().getName() for status in self._fs.listStatus(self._folder))
        return max((int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()), default=0)

    def _read(self, number: int) -> dict:
        if not number:
            return {}
        stream = self._fs.open(self._at(f"_versiones/{number:08d}.json"))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def current(self) -> dict:
        """What was last published; empty if nothing was."""
        return self._read(self._newest())

    def new_folder(self) -> str:
        """The name of an unused data folder below ``path``."""
        return f"datos-{uuid.uuid4().hex[:12]}"

    def publish(self, change: Callable[[dict], dict]) -> dict:
        """Make ``change(current)`` the table's description; tried again if another writer was faster."""
        written = self._at(f"_versiones/.{uuid.uuid4().hex}")
        for _ in range(MOST_TRIES):
            number = self._newest()
            content = change(self._read(number))
            stream = self._fs.create(written, True)
            try:
                stream.write(bytearray(json.dumps(content, sort_keys=True), "utf-8"))
            finally:
                stream.close()
            target = self._at(f"_versiones/{number + 1:08d}.json")
            if not self._fs.exists(target) and self._fs.rename(written, target):
                return content
        raise RuntimeError(f"{self.path} keeps changing; nothing was published")
