"""Write-audit-publish for multi-part reports: stage the parts, validate them on write and commit atomically."""

from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelwright.operators.reshape import union_all
from funnelwright.sources.files import OwnFiles
from funnelwright.sources.versions import VersionLog


class RuleViolationError(ValueError):
    """Raised when staged rows fail validation. ``counts`` maps each violated rule to its number of failing rows."""

    def __init__(self, part: str, counts: Mapping[str, int]) -> None:
        details = "; ".join(
            f"{count} rows break '{rule}'" for rule, count in counts.items()
        )
        super().__init__(f"{part} is not published: {details}")
        self.counts = dict(counts)


class Edition:
    """One version of a report in its own directory. Each part has one sorted file per ``key`` partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        parts: Mapping[str, dict] | None = None,
    ) -> None:
        self._spark = spark
        self._key = key
        self.path = path
        self.parts = dict(parts or {})

    def write(
        self,
        part: str,
        df: DataFrame,
        order_by: Sequence[str],
        rules: Mapping[str, Column] | None = None,
        text: str | None = None,
    ) -> None:
        """Write a part as Parquet, or as plain text from the ``text`` column, and raise if any row violates a rule.

        Violations are counted as observed metrics during the write, so validation needs no extra pass. As with a SQL
        CHECK constraint, a rule that evaluates to null passes.
        """
        rules = {
            f"a row has a {self._key}": F.col(self._key).isNotNull(),
            **(rules or {}),
        }
        metrics = (F.count_if(~rule).alias(name) for name, rule in rules.items())
        partitioned_df = df.repartition(
            self._spark.sparkContext.defaultParallelism, self._key
        )
        sorted_df = partitioned_df.observe(
            observation := Observation(), *metrics
        ).sortWithinPartitions(self._key, *order_by)
        output_df, file_format = (
            (sorted_df, "parquet")
            if text is None
            else (sorted_df.select(text, self._key), "text")
        )
        output_df.write.save(f"{self.path}/{part}", file_format, partitionBy=self._key)
        if violations := {
            name: count for name, count in observation.get.items() if count
        }:
            raise RuleViolationError(part, violations)
        self.parts[part] = {
            "format": file_format,
            "schema": output_df.schema.jsonValue(),
        }

    def read(self, part: str) -> DataFrame:
        schema = StructType.fromJson(self.parts[part]["schema"])
        return self._spark.read.load(
            f"{self.path}/{part}", self.parts[part]["format"], schema
        ).select(schema.names)


class Publication:
    """Tracks the published edition for each value of a partition ``key``, such as each country."""

    def __init__(self, spark: SparkSession, path: str, key: str) -> None:
        self._spark = spark
        self._path = path
        self._key = key
        self._log = VersionLog(spark, f"{path}/versions")

    @contextmanager
    def publishing(self, key_values: Collection[str]) -> Iterator[Edition]:
        """Yield a staged edition and commit it, for ``key_values`` only, if the block succeeds.

        On error it is deleted and readers still see the previous one. Jobs for different values may run concurrently.
        """
        staged_files = OwnFiles()
        edition = Edition(
            self._spark,
            staged_files.new_folder(self._spark, f"{self._path}/editions/"),
            self._key,
        )
        try:
            yield edition
        except Exception:
            staged_files.remove(edition.path)
            raise
        entry = {
            "folder": edition.path.removeprefix(f"{self._path}/"),
            "parts": edition.parts,
        }
        self._log.commit(
            lambda version: {
                "editions": version.get("editions", {})
                | dict.fromkeys(key_values, entry)
            }
        )

    def editions(self) -> dict[str, Edition]:
        """Return the current edition for each published key value."""
        return {
            value: Edition(
                self._spark,
                f"{self._path}/{entry['folder']}",
                self._key,
                entry["parts"],
            )
            for value, entry in self._log.current().get("editions", {}).items()
        }

    def read(self, part: str, key_values: Collection[str] | None = None) -> DataFrame:
        """Read a published part, optionally filtered to ``key_values``."""
        editions = self.editions()
        values_by_path = defaultdict(list)
        for value, edition in editions.items():
            if key_values is None or value in key_values:
                values_by_path[edition.path].append(value)
        if not values_by_path:
            raise FileNotFoundError(
                f"nothing of that has been published in {self._path} yet"
            )
        return union_all(
            *(
                editions[values[0]].read(part).filter(F.col(self._key).isin(values))
                for values in values_by_path.values()
            )
        )
