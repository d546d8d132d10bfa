"""Expose dataclass fields as Spark ML params."""

import dataclasses
from collections.abc import Mapping
from typing import Self

from pyspark.ml.param import Param, Params


def _apply_params(value: object, extra: dict[Param, object]) -> object:
    """Return a field's value with the ``extra`` params applied to any nested stages."""
    if isinstance(value, Params):
        return value.copy(extra)
    return (
        {key: _apply_params(item, extra) for key, item in value.items()}
        if isinstance(value, Mapping)
        else value
    )


class FieldParams(Params):
    """Lets ``ParamGridBuilder``, ``CrossValidator`` and ``fit(df, params)`` set the fields of a dataclass.

    ``learner.c`` remains the plain value, and ``learner.getParam("c")`` returns its param. The params of nested
    stages, such as the members of an ensemble, can be set through the outer stage.
    """

    def _declare_params(self) -> None:
        fields = dataclasses.fields(self)
        description = f"a setting of {type(self).__name__}"
        self._params = [Param(self, field.name, description) for field in fields]
        for param, field in zip(self._params, fields, strict=True):
            self._paramMap[param] = getattr(self, field.name)
            if field.default is not dataclasses.MISSING:
                self._defaultParamMap[param] = field.default

    def hasParam(self, paramName: str) -> bool:
        return any(param.name == paramName for param in self.params)

    def getParam(self, paramName: str) -> Param:
        for param in self.params:
            if param.name == paramName:
                return param
        raise ValueError(f"{type(self).__name__} has no setting {paramName!r}")

    def set(self, param: Param, value: object) -> None:
        super().set(param, value)
        setattr(self, param.name, value)

    def clear(self, param: Param) -> None:
        setattr(self, param.name, self._defaultParamMap[param])
        super().clear(param)

    def copy(self, extra: dict[Param, object] | None = None) -> Self:
        extra = extra or {}
        values = {
            param.name: _apply_params(
                extra.get(param, getattr(self, param.name)), extra
            )
            for param in self.params
        }
        return dataclasses.replace(self, **values)._resetUid(self.uid)
