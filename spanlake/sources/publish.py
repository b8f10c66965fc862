"""Tables whose readers always see one complete version.

A table lives in a folder: data versions are written under ``_data/`` and a
numbered commit file under ``_commits/`` names the data folders that make up
the table.  A writer first writes and validates its data folder, then
publishes by renaming a fully written commit file to the next number; the
rename either happens or not, so readers see the old rows or the new rows,
never an empty or partial table.  A stopped writer leaves an unreferenced
data folder and the previous commit in force, and a rerun simply publishes
again.  Appends may carry a tag: an append whose tag is already committed
is skipped, which makes reruns idempotent.  One writer per table is assumed.

A merge writes only its batch.  The commit then names the key columns, and readers take each key's rows from the newest
data folder that has the key.  After some merges, ``compact`` writes the table anew as one folder.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from spanlake.sources.hadoopfs import HadoopFS


# Data folders of a merged table before the next merge writes them as one.
MERGES = 8


class PublishError(RuntimeError):
    pass


class PublishedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = HadoopFS(spark, self.root)

    # Commit log.

    def _commits(self) -> list[int]:
        return sorted(int(n.split(".")[0]) for n in self.fs.list_names(f"{self.root}/_commits")
                      if n.endswith(".json") and n.split(".")[0].isdigit())

    def current(self) -> dict | None:
        commits = self._commits()
        if not commits:
            return None
        return json.loads(self.fs.read_text(f"{self.root}/_commits/{commits[-1]:09d}.json"))

    def exists(self) -> bool:
        return self.current() is not None

    def tags(self) -> set[str]:
        state = self.current()
        return set(state.get("tags", [])) if state else set()

    def _commit(self, parts: list[str], schema_json: str, tags: list[str], keys: list[str] | None = None) -> None:
        commits = self._commits()
        number = (commits[-1] + 1) if commits else 1
        self.fs.mkdirs(f"{self.root}/_commits")
        tmp = f"{self.root}/_commits/.pending-{uuid.uuid4().hex}"
        self.fs.write_text_new(tmp, json.dumps({"version": number, "parts": parts, "schema": schema_json,
                                               "tags": tags, "keys": keys or []}))
        if not self.fs.rename(tmp, f"{self.root}/_commits/{number:09d}.json"):
            raise PublishError(f"another writer committed version {number} of {self.root}")

    # Reads.

    def read(self) -> DataFrame:
        state = self.current()
        if state is None:
            raise PublishError(f"no published version at {self.root}")
        from pyspark.sql.types import StructType
        schema = StructType.fromJson(json.loads(state["schema"]))
        if not state["parts"]:
            return self.spark.createDataFrame([], schema)
        if not state.get("keys"):
            return self.spark.read.schema(schema).parquet(*state["parts"])
        parts = [self.spark.read.schema(schema).parquet(p).withColumn("_part", F.lit(i)) for i, p in enumerate(state["parts"])]
        newest = F.max("_part").over(Window.partitionBy(*state["keys"]))
        return (reduce(DataFrame.unionByName, parts).withColumn("_newest", newest).filter("_part = _newest")
                .drop("_part", "_newest"))

    # Writes.

    def _write_version(self, df: DataFrame) -> tuple[str, int]:
        path = f"{self.root}/_data/{uuid.uuid4().hex}"
        obs = Observation("published_rows")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        written = int(obs.get["rows"])
        read_back = self.spark.read.parquet(path).count()
        if read_back != written:
            raise PublishError(f"staged version holds {read_back} rows, expected {written}")
        return path, written

    def replace(self, df: DataFrame, expected_rows: int | None = None, tag: str | None = None) -> int:
        """Publish ``df`` as the whole table; returns the number of rows loaded."""
        path, rows = self._write_version(df)
        if expected_rows is not None and rows != expected_rows:
            raise PublishError(f"staged {rows} rows, expected {expected_rows}; the old version stays")
        self._commit([path], df.schema.json(), [tag] if tag else [])
        return rows

    def append(self, df: DataFrame, tag: str | None = None) -> int:
        """Add ``df``'s rows (creating the table if missing); returns rows loaded, 0 when ``tag`` was applied."""
        state = self.current()
        if tag and state and tag in state.get("tags", []):
            return 0
        if state and state.get("keys"):
            # Appended rows stand beside older ones of the same key.
            self.compact()
            state = self.current()
        if state is not None and json.loads(state["schema"]) != json.loads(df.schema.json()):
            df = df.select(*[F.col(f.name) for f in self.read().schema.fields])
        path, rows = self._write_version(df)
        parts = (state["parts"] if state else []) + [path]
        tags = (state.get("tags", []) if state else []) + ([tag] if tag else [])
        schema_json = state["schema"] if state else df.schema.json()
        self._commit(parts, schema_json, tags)
        return rows

    def merge(self, batch: DataFrame, keys: list[str], tag: str | None = None) -> int:
        """Upsert by ``keys``: batch rows replace rows with the same keys, new keys are inserted, nothing is deleted.

        Returns the number of rows written, that of the batch's different keys; 0 when ``tag`` was applied.
        """
        state = self.current()
        if tag and tag in self.tags():
            return 0
        # Rows that were appended in several folders are one version: all of them are older than the batch.
        if state and len(state["parts"]) > (MERGES if state.get("keys") == keys else 1):
            self.compact()
            state = self.current()
        batch = batch.dropDuplicates(keys)
        if state:
            batch = batch.select(*[f["name"] for f in json.loads(state["schema"])["fields"]])
        path, rows = self._write_version(batch)
        tags = sorted(self.tags() | ({tag} if tag else set()))
        self._commit([*(state["parts"] if state else []), path], state["schema"] if state else batch.schema.json(), tags, keys)
        return rows

    def compact(self) -> int:
        """Write the table's current rows as one data folder; returns their number."""
        state = self.current()
        path, rows = self._write_version(self.read())
        self._commit([path], state["schema"], state.get("tags", []))
        return rows


def write_audit(spark: SparkSession, df: DataFrame, target: str, truncate: bool = False) -> int:
    """Append audit rows to ``target`` (created when missing), or replace them in truncate mode.
    Returns the loaded row count."""
    table = PublishedTable(spark, target)
    return table.replace(df) if truncate else table.append(df)
