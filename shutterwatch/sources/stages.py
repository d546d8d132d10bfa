"""``pyspark.ml`` persistence for pipeline stages defined as dataclasses.

A stage's fields are serialised as JSON in its ML metadata. Fields that hold a DataFrame, columnar arrays
(such as tree nodes) or a built-in Spark model are saved alongside the metadata.
Nothing is pickled, and only dataclasses from this package can be deserialised.
"""

import dataclasses
import importlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.param import Params
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession

from shutterwatch.runtime.batches import to_batch
from shutterwatch.sources import filesystem

_PACKAGE = __name__.partition(".")[0]
# Spark ML reads a saved stage's class name from this file.
_METADATA = "metadata/part-00000"


def _are_equal_length_vectors(fields: dict) -> bool:
    shapes = {
        value.shape if isinstance(value, np.ndarray) else ()
        for value in fields.values()
    }
    return len(shapes) == 1 and len(shapes.pop()) == 1


def _encode(value, folder: str, part_ids: Iterator[int], spark: SparkSession):
    if dataclasses.is_dataclass(value):
        fields = {
            field.name: getattr(value, field.name)
            for field in dataclasses.fields(value)
        }
        state = _encode(fields, folder, part_ids, spark)
        return {
            "module": type(value).__module__,
            "class": type(value).__name__,
            "fields": state,
        }
    if isinstance(value, dict) and _are_equal_length_vectors(value):
        name = f"columns-{next(part_ids)}"
        table = pa.table(value)
        spark.createDataFrame(
            table.append_column("_row", [np.arange(len(table))])
        ).write.parquet(f"{folder}/{name}")
        return {"columns": name}
    if isinstance(value, np.ndarray):
        return {
            "array": value.ravel().tolist(),
            "shape": value.shape,
            "dtype": value.dtype.name,
        }
    if isinstance(value, DataFrame):
        name = f"table-{next(part_ids)}"
        value.write.parquet(f"{folder}/{name}")
        return {"table": name}
    if isinstance(value, MLWritable):
        name = f"stage-{next(part_ids)}"
        Pipeline(stages=[value]).save(f"{folder}/{name}")
        return {"stage": name}
    if isinstance(value, dict):
        return {
            "items": [
                [key, _encode(item, folder, part_ids, spark)]
                for key, item in value.items()
            ]
        }
    if isinstance(value, list | tuple):
        return [_encode(item, folder, part_ids, spark) for item in value]
    return value.item() if isinstance(value, np.generic) else value


def _decode(value, folder: str, spark: SparkSession):
    match value:
        case {"module": module, "class": name, "fields": fields} if module.startswith(
            f"{_PACKAGE}."
        ):
            cls = getattr(importlib.import_module(module), name, None)
            if not dataclasses.is_dataclass(cls):
                raise ValueError(f"Unknown stored class {module}.{name}")
            return cls(**_decode(fields, folder, spark))
        case {"array": values, "shape": shape, "dtype": dtype}:
            return np.array(values, dtype=dtype).reshape(shape)
        case {"columns": name}:
            return to_batch(
                spark.read.parquet(f"{folder}/{name}")
                .toArrow()
                .sort_by("_row")
                .drop_columns("_row")
            )
        case {"table": name}:
            return spark.read.parquet(f"{folder}/{name}")
        case {"stage": name}:
            return Pipeline.load(f"{folder}/{name}").getStages()[0]
        case {"items": items}:
            return {key: _decode(item, folder, spark) for key, item in items}
        case dict():
            raise ValueError(f"Unknown stored value with keys {sorted(value)}")
        case list():
            return [_decode(item, folder, spark) for item in value]
    return value


class _StageWriter(MLWriter):
    def __init__(self, stage: "StoredStage"):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        stage_cls = type(self._stage)
        state = _encode(self._stage, path, count(), self.sparkSession)
        metadata = {
            "class": f"{stage_cls.__module__}.{stage_cls.__name__}",
            "uid": self._stage.uid,
            "state": state,
        }
        filesystem.write_note(self.sparkSession, f"{path}/{_METADATA}", metadata)


class _StageReader(MLReader):
    def __init__(self, kind: type):
        super().__init__()
        self._kind = kind

    def load(self, path: str):
        metadata = filesystem.read_json(self.sparkSession, f"{path}/{_METADATA}")
        stage = _decode(metadata["state"], path, self.sparkSession)
        if not isinstance(stage, self._kind):
            raise TypeError(
                f"{path} holds a {type(stage).__name__}, not a {self._kind.__name__}"
            )
        # Restore the UID because saved validators use it to reference each param's parent stage.
        return stage._resetUid(metadata.get("uid", stage.uid))


class StoredStage(Params, MLWritable, MLReadable):
    """Mixin that adds ``Pipeline``-compatible ``save`` and ``load`` to a dataclass ``Estimator`` or ``Model``."""

    def __post_init__(self) -> None:
        Params.__init__(self)

    def write(self) -> MLWriter:
        """Return the ``MLWriter`` used by ``save``."""
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return the ``MLReader`` used by ``load``, which restores the subclass that was saved."""
        return _StageReader(cls)
