"""Versioned output tables with atomic commits.

Spark's overwrite mode deletes the old files first, so a job that fails midway leaves a partial table,
and a job cannot overwrite a table that it also reads. Here every write goes to a new subdirectory and
then commits a versioned manifest that lists the table's current segments. Readers use the latest
manifest, so they see either the old snapshot or the new one. Files are never deleted.

A segment holds the rows of one write and the keys that it deletes from earlier segments, so write cost
depends on the data written rather than the table size. Whenever the last ``SEGMENTS_PER_TIER`` segments
are in the same tier, they are compacted into one, keeping the segment count logarithmic in the number of writes.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clausemill.sources.files import Folder

MANIFEST_DIR = "_versions"
SEGMENTS_PER_TIER = 8


class StoredTable:
    """A versioned table stored in a directory. Concurrent writers are not supported.

    ``notes`` are small JSON metadata values that are committed atomically with the rows and carried forward
    to later versions, such as a model's labels or the ID of the last committed micro-batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._version = 0

    def exists(self) -> bool:
        return self._manifest() is not None

    def notes(self) -> dict:
        manifest = self._manifest()
        return manifest["notes"] if manifest else {}

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered by a semi join on all columns of ``only``."""
        manifest = self._required_manifest()
        return self._resolve(manifest, manifest["segments"], only)

    def locations(self) -> list[str]:
        """Return the data directories of the current snapshot, for external readers."""
        segments = self._required_manifest()["segments"]
        if any(segment["drops"] for segment in segments):
            raise ValueError(
                f"The files of {self.folder.path} still hold outdated rows. Compact the table first."
            )
        return [f"{self.folder.path}/{segment['path']}" for segment in segments]

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        notes: Mapping | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as read back from storage."""
        manifest = self._manifest()
        layout = {
            "schema": rows.schema.jsonValue(),
            "format": file_format,
            "partition_by": list(partition_by),
        }
        data_path = self._write(rows, layout)
        self._publish(
            manifest, layout, [{"path": data_path, "drops": [], "tier": 0}], notes
        )
        return self._load(layout, [data_path])

    def append(self, rows: DataFrame, notes: Mapping | None = None) -> DataFrame:
        """Append ``rows``, creating the table if needed, and return them as read back from storage."""
        manifest = self._manifest()
        if manifest is None:
            return self.replace(rows, notes=notes)
        data_path = self._write(self._conform(rows, manifest), manifest)
        self._extend(manifest, {"path": data_path, "drops": [], "tier": 0}, notes)
        return self._load(manifest, [data_path])

    def merge(
        self,
        rows: DataFrame,
        on: Sequence[str],
        outdated: DataFrame | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Atomically delete the existing rows that match ``outdated`` on the key columns ``on`` and insert ``rows``.

        ``outdated`` defaults to ``rows``, which makes this an upsert. Deletes are merge-on-read and need no table scan.
        """
        manifest = self._manifest()
        if manifest is None:
            self.replace(rows, notes=notes)
            return
        data_path = self._write(self._conform(rows, manifest), manifest)
        keys_path = (
            data_path
            if outdated is None
            else self._write(outdated.select(*on), manifest)
        )
        self._extend(
            manifest,
            {
                "path": data_path,
                "drops": [{"on": list(on), "path": keys_path}],
                "tier": 0,
            },
            notes,
        )

    def compact(self) -> DataFrame:
        """Rewrite the table into evenly sized files, omitting deleted rows."""
        manifest = self._required_manifest()
        df = self.read().hint("rebalance", *manifest["partition_by"])
        return self.replace(df, manifest["partition_by"], manifest["format"])

    def _manifest(self) -> dict | None:
        """Load the latest manifest, if any. Once a version is known, probe for newer ones instead of listing again."""
        if not self._version:
            self._version = int(
                (self.folder.last(f"{MANIFEST_DIR}/*.json") or "0").removesuffix(
                    ".json"
                )
            )
        while self.folder.exists(_manifest_name(self._version + 1)):
            self._version += 1
        return (
            json.loads(self.folder.read(_manifest_name(self._version)))
            if self._version
            else None
        )

    def _required_manifest(self) -> dict:
        manifest = self._manifest()
        if manifest is None:
            raise FileNotFoundError(f"There is no stored table at {self.folder.path}.")
        return manifest

    def _conform(self, rows: DataFrame, manifest: dict) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        if manifest["partition_by"]:
            raise ValueError(
                f"{self.folder.path} is partitioned and can only be replaced as a whole."
            )
        if dict(rows.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise ValueError(
                f"{self.folder.path} holds {schema.simpleString()}, not {rows.schema.simpleString()}."
            )
        return rows.select(*schema.names)

    def _load(self, layout: dict, paths: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(layout["schema"])
        full_paths = [f"{self.folder.path}/{path}" for path in paths]
        return self.spark.read.load(
            full_paths, format=layout["format"], schema=schema
        ).select(*schema.names)

    def _resolve(
        self, layout: dict, segments: Sequence[dict], only: DataFrame | None = None
    ) -> DataFrame:
        """Read ``segments``, excluding rows deleted by a later segment in the sequence."""
        delete_keys = self._dropped_keys(layout, segments)
        if delete_keys:
            parts = (self._load(layout, [segment["path"]]) for segment in segments)
            df = reduce(
                DataFrame.union,
                (part.withColumn("_segment", F.lit(i)) for i, part in enumerate(parts)),
            )
        else:
            df = self._load(layout, [segment["path"] for segment in segments])
        if only is not None:
            df = df.join(only, only.columns, "left_semi").select(*df.columns)
        for on, keys in delete_keys.items():
            deletes = (
                keys.groupBy(*on)
                .agg(F.max("_segment").alias("_segment"))
                .select(F.struct("*").alias("_drop"))
            )
            join_conditions = [F.col(name) == F.col("_drop")[name] for name in on]
            df = df.join(
                deletes,
                [*join_conditions, F.col("_segment") < F.col("_drop._segment")],
                "left_anti",
            )
        return df.drop("_segment")

    def _dropped_keys(
        self, layout: dict, segments: Sequence[dict]
    ) -> dict[tuple[str, ...], DataFrame]:
        keys_by_columns = defaultdict(list)
        for index, segment in enumerate(segments):
            for delete in segment["drops"]:
                keys = self._load(layout, [delete["path"]]).select(
                    *delete["on"], F.lit(index).alias("_segment")
                )
                keys_by_columns[tuple(delete["on"])].append(keys)
        return {
            on: reduce(DataFrame.union, keys) for on, keys in keys_by_columns.items()
        }

    def _extend(self, manifest: dict, segment: dict, notes: Mapping | None) -> None:
        segments = [*manifest["segments"], segment]
        while (
            sum(other["tier"] == segments[-1]["tier"] for other in segments)
            >= SEGMENTS_PER_TIER
        ):
            earlier = segments[:-SEGMENTS_PER_TIER]
            to_compact = segments[-SEGMENTS_PER_TIER:]
            keys = self._dropped_keys(manifest, to_compact) if earlier else {}
            deletes = [
                {
                    "on": on,
                    "path": self._write(keys[on].select(*on).distinct(), manifest),
                }
                for on in keys
            ]
            compacted_path = self._write(
                self._resolve(manifest, to_compact).hint("rebalance"), manifest
            )
            segments = [
                *earlier,
                {
                    "path": compacted_path,
                    "drops": deletes,
                    "tier": to_compact[0]["tier"] + 1,
                },
            ]
        self._publish(manifest, manifest, segments, notes)

    def _write(self, rows: DataFrame, layout: dict) -> str:
        name = f"v{self._version + 1:06d}-{uuid.uuid4().hex[:12]}"
        writer = rows.write.format(layout["format"]).partitionBy(
            *layout["partition_by"]
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).save(
            f"{self.folder.path}/{name}"
        )
        return name

    def _publish(
        self,
        previous: dict | None,
        layout: dict,
        segments: list[dict],
        notes: Mapping | None,
    ) -> None:
        version, previous_notes = (
            (previous["version"] + 1, previous["notes"]) if previous else (1, {})
        )
        manifest = {
            **layout,
            "version": version,
            "segments": segments,
            "notes": {**previous_notes, **(notes or {})},
        }
        self.folder.create(_manifest_name(version), json.dumps(manifest).encode())
        self._version = version


def _manifest_name(version: int) -> str:
    return f"{MANIFEST_DIR}/{version:012d}.json"
