"""A typed table that is updated incrementally as CSV files of unknown schema arrive in a folder.

Each batch stores its records twice: as raw text, and as a typed part containing only the columns that have values.
Adding a column therefore leaves earlier parts unchanged. When a column's type widens, the parts with values in it are
rebuilt from the raw text under new names. A batch commits by publishing a manifest of the parts, which makes it atomic
for readers and across restarts.
"""

import dataclasses
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, explode, lit, transform
from pyspark.sql.types import StructType

from shutterwatch.functions.delimited import FIELD_TYPES, WITHOUT_VALUES
from shutterwatch.functions.expressions import array_of
from shutterwatch.operators.headers import Headers
from shutterwatch.operators.joins import lookup_join
from shutterwatch.runtime.concurrency import map_concurrently, run_concurrently
from shutterwatch.runtime.small import create_small_df
from shutterwatch.sources import filesystem
from shutterwatch.sources.csv_folder import (
    CsvFolder,
    Describe,
    field_places,
    typed_records,
)
from shutterwatch.sources.tables import TableStore, require_inputs
from shutterwatch.sources.versions import VersionStore
from shutterwatch.streaming.feeds import MAX_FILES_PER_BATCH, run_available_now
from shutterwatch.streaming.sinks import AppendTable

_KEYS = ("file_name", "record_no")
_KEY_SCHEMA = "file_name string, record_no long"
_FILE_SCHEMA = (
    "file_name string, names array<string>, kinds array<string>, reason string"
)
_CHANGE_SCHEMA = (
    "batch_id long, column_name string, change string, old_type string, new_type string"
)
_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
# By default Spark ignores files more than a week older than the newest one, which could skip copied files.
_MAX_FILE_AGE = "36500d"


class _Part(NamedTuple):
    """The typed output of one ``batch``, with the batch it was last ``written_by`` and its populated columns."""

    batch: int
    written_by: int
    columns: list[str]

    @property
    def name(self) -> str:
        return f"{self.batch}-{self.written_by}.parquet"


@dataclass(frozen=True)
class _Manifest:
    """The table's schema, parts and schema history after ``batches`` committed batches."""

    batches: int = 0
    kinds: dict[str, str | None] = field(default_factory=dict)
    parts: list[_Part] = field(default_factory=list)
    changes: list[tuple] = field(default_factory=list)

    @property
    def types(self) -> dict[str, str]:
        return {name: dtype or WITHOUT_VALUES for name, dtype in self.kinds.items()}

    @property
    def headers(self) -> Headers:
        return Headers.assign(self.kinds, reserved=_KEYS)

    def _changes_to(self, new_types: dict[str, str], batch_id: int) -> Iterator[tuple]:
        old_types = self.types
        for name, dtype in new_types.items():
            if dtype != old_types.get(name):
                yield batch_id, name, (
                    "retyped" if name in old_types else "added"
                ), old_types.get(name), dtype

    def after(self, batch_id: int, batch_types: dict[str, str | None]) -> "_Manifest":
        """Return the next manifest, merging the batch's inferred column types into the schema."""
        rank = [None, *FIELD_TYPES].index
        merged = self.kinds | {
            name: max(self.kinds.get(name), dtype, key=rank)
            for name, dtype in batch_types.items()
        }
        widened = {name for name, dtype in self.kinds.items() if dtype != merged[name]}
        parts = [
            part._replace(written_by=batch_id) if widened & set(part.columns) else part
            for part in self.parts
        ]
        new_part = _Part(
            batch_id, batch_id, [name for name, dtype in batch_types.items() if dtype]
        )
        manifest = _Manifest(batch_id + 1, merged, [*parts, new_part])
        return dataclasses.replace(
            manifest,
            changes=[*self.changes, *self._changes_to(manifest.types, batch_id)],
        )


class CsvTable:
    """A table stored under ``root``. After each batch it matches a :class:`CsvFolder` of all ingested files."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._checkpoint = f"{root}/checkpoint"
        self._manifests = VersionStore(spark, f"{root}/manifests")
        self._parts = TableStore(spark, f"{root}/typed")
        self._files, self._texts = (
            AppendTable(TableStore(spark, f"{root}/{name}"), StructType.fromDDL(schema))
            for name, schema in (
                ("files", _FILE_SCHEMA),
                ("texts", f"{_KEY_SCHEMA}, fields array<string>"),
            )
        )

    def _manifest(self) -> _Manifest:
        if (folder := self._manifests.path()) is None:
            return _Manifest()
        metadata = filesystem.read_json(self._spark, f"{folder}/manifest.json")
        return _Manifest(
            **metadata | {"parts": [_Part(*part) for part in metadata["parts"]]}
        )

    def follow(
        self,
        folder: str,
        describe: Describe,
        files_per_batch: int = MAX_FILES_PER_BATCH,
    ) -> None:
        """Ingest the files added to the folder since the last call. Files must be placed there atomically."""

        def ingest_batch(listing_df: DataFrame, batch_id: int) -> None:
            # Deduplicate paths: Spark lists a batch's files again for each file name that looks like a glob pattern.
            self._apply(
                sorted({row.path for row in listing_df.collect()}), describe, batch_id
            )

        require_inputs(self._spark, folder)
        reader = self._spark.readStream.format("binaryFile").schema(_LISTING_SCHEMA)
        paths_df = (
            reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE)
            .load(folder)
            .select("path")
        )
        run_available_now(
            paths_df.writeStream.foreachBatch(ingest_batch), self._checkpoint
        )

    def _apply(self, paths: list[str], describe: Describe, batch_id: int) -> None:
        old_manifest = self._manifest()
        if not paths or batch_id < old_manifest.batches:
            return
        escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
        csv_batch = CsvFolder.read(
            escaped_paths, describe([path.rpartition("/")[2] for path in paths])
        )
        run_concurrently(
            self._spark,
            lambda: self._files.write(csv_batch.files, batch_id),
            lambda: self._texts.write(csv_batch.records(), batch_id),
        )
        manifest = old_manifest.after(batch_id, csv_batch.kinds)

        def write_part(part: _Part) -> None:
            positions = self._files.read_batch(part.batch).select(
                "file_name", field_places(part.columns)
            )
            records = lookup_join(
                self._texts.read_batch(part.batch),
                positions,
                ["file_name"],
                "record_no",
                "inner",
            )
            types = {name: manifest.kinds[name] for name in part.columns}
            self._parts.save(
                part.name, typed_records(records, _KEYS, types, manifest.headers)
            )

        map_concurrently(
            self._spark,
            write_part,
            [part for part in manifest.parts if part.written_by == batch_id],
        )
        self._manifests.publish(
            lambda path: filesystem.write_note(
                self._spark, f"{path}/manifest.json", vars(manifest)
            )
        )

    def _read(self, manifest: _Manifest) -> DataFrame:
        headers = manifest.headers
        columns = (
            headers.label(lit(None).cast(dtype), name)
            for name, dtype in manifest.types.items()
        )
        empty_df = create_small_df(self._spark, [], _KEY_SCHEMA).select(
            *_KEYS, *columns
        )
        paths = [self._parts.path(part.name) for part in manifest.parts]
        return (
            self._spark.read.schema(empty_df.schema).parquet(*paths)
            if paths
            else empty_df
        )

    def read(self) -> DataFrame:
        """Return each record's ``file_name``, ``record_no`` and a typed column per header; see :class:`Headers`."""
        return self._read(self._manifest())

    def changes(self) -> DataFrame:
        """Return the schema history: each column a batch ``added`` or ``retyped``, with its old and new type."""
        return create_small_df(self._spark, self._manifest().changes, _CHANGE_SCHEMA)

    def refused(self, folder: str) -> DataFrame:
        """Return the ``file_name`` and ``reason`` of each rejected file.

        Empty files never reach a batch, so they are found by listing the folder.
        """
        empty = [
            (name, "no_header")
            for name, size in filesystem.get_file_sizes(self._spark, folder).items()
            if not size
        ]
        invalid = (
            self._files.read(self._manifest().batches)
            .where("reason IS NOT NULL")
            .select("file_name", "reason")
        )
        return invalid.union(
            create_small_df(self._spark, empty, "file_name string, reason string")
        )

    def cells(self, catalogue: DataFrame) -> DataFrame:
        """Unpivot the table to the format of :meth:`CsvFolder.cells`, using ids from a catalogue of all its files.

        ``type_file_id`` is the lowest id among the files whose own inferred type matches the column's type.
        """
        manifest = self._manifest()
        types, headers = manifest.types, manifest.headers
        files = (
            self._files.read(manifest.batches)
            .where("reason IS NULL")
            .join(catalogue, "file_name")
        )
        file_types = files.selectExpr(
            "file_id", "inline(arrays_zip(names, kinds))"
        ).where("kinds IS NOT NULL")
        min_ids = {
            (name, dtype): min_id
            for name, dtype, min_id in file_types.groupBy("names", "kinds")
            .min("file_id")
            .collect()
        }
        positions = transform(
            "names", lambda name: array_position(array_of(types), name).cast("int") - 1
        )
        files = files.select("file_name", "file_id", positions.alias("places"))

        arrays_by_type = (
            array(
                *(
                    headers.column(name) if dtype == field_type else lit(None)
                    for name, dtype in types.items()
                )
            )
            .cast(f"array<{field_type}>")
            .alias(field_type)
            for field_type in FIELD_TYPES
        )
        records = lookup_join(
            self._read(manifest).select(*_KEYS, *arrays_by_type),
            files,
            ["file_name"],
            "record_no",
            "inner",
        )
        position = col("at")
        return records.select(
            "file_id", "record_no", *FIELD_TYPES, explode("places").alias("at")
        ).select(
            "file_id",
            "record_no",
            array_of(types)[position].alias("column_name"),
            array_of(types.values())[position].alias("inferred_type"),
            *(
                col(field_type)[position].alias(f"{field_type}_value")
                for field_type in FIELD_TYPES
            ),
            array_of(map(min_ids.get, types.items()), "long")[position].alias(
                "type_file_id"
            ),
        )
