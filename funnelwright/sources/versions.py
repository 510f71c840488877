"""A commit log of numbered version files, where the latest describes the current state of a store."""

import json
from collections.abc import Callable
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from funnelwright.sources.files import Folder, OwnFiles

Version = dict[str, Any]

# Maximum number of recent commit IDs recorded in a version's lineage.
_MAX_LINEAGE_LENGTH = 64


class VersionLog:
    """A commit log with optimistic concurrency control: on conflict, a writer retries against the latest version.

    This requires a file system where publishing a file fails if the target already exists, such as HDFS or a local
    file system. On object stores without that guarantee, use a single writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._folder = Folder(spark, path)
        self._own = OwnFiles()

    def numbers(self) -> list[int]:
        return [
            int(name.removesuffix(".json"))
            for name in self._folder.names()
            if name.endswith(".json")
        ]

    def file(self, number: int) -> str:
        return f"{self._path}/{_name(number)}"

    def read(self, number: int) -> Version:
        return json.loads(self._folder.read_text(_name(number)))

    def current(self) -> Version:
        """Return the latest version, or an empty dict if nothing has been committed."""
        version_numbers = self.numbers()
        return self.read(version_numbers[-1]) if version_numbers else {}

    def commit(self, build_updates: Callable[[Version], Version | None]) -> None:
        """Commit the current version merged with the result of ``build_updates``, unless it returns no updates."""
        commit_id = uuid4().hex
        while updates := build_updates(base_version := self.current()):
            number = base_version.get("number", 0) + 1
            lineage = [*base_version.get("lineage", []), commit_id][
                -_MAX_LINEAGE_LENGTH:
            ]
            payload = json.dumps(
                base_version | updates | {"number": number, "lineage": lineage}
            )
            try:
                self._own.publish_text(self._spark, self._path, _name(number), payload)
            except FileExistsError:
                continue
            if commit_id not in self.current()["lineage"]:
                raise RuntimeError(
                    f"{self.file(number)} had been used and had expired while this job stalled"
                )
            return

    def forget(self, number: int) -> None:
        """Delete a version file if this instance wrote it."""
        if self.file(number) in self._own:
            self._own.remove(self.file(number))


def _name(number: int) -> str:
    return f"{number:012d}.json"
