"""Schema-level column operators: lift, flatten, drop, rename, select, ensure.

All of them only rewrite the projection, so Catalyst folds them into the
scan's column pruning; none adds a stage.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def lift_struct_fields(df: DataFrame, mapping: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Lift ``struct.field`` to top-level ``new`` columns and drop the struct.

    ``mapping`` holds (struct, field, new name). The lifted columns take the
    struct's place in the column order. A struct missing from ``df`` leaves
    the table unchanged; a null struct gives nulls.
    """
    by_struct: dict[str, list[tuple[str, str]]] = {}
    for struct, fld, new in mapping:
        by_struct.setdefault(struct, []).append((fld, new))
    present = {s for s in by_struct if s in df.columns}
    if not present:
        return df
    cols: list[Column] = []
    for name in df.columns:
        if name in present:
            cols.extend(F.col(f"{_q(name)}.{_q(fld)}").alias(new) for fld, new in by_struct[name])
        else:
            cols.append(F.col(_q(name)))
    return df.select(*cols)


def _flatten(prefix: str, path: str, dtype: DataType) -> list[Column]:
    if isinstance(dtype, StructType):
        out: list[Column] = []
        for f in dtype.fields:
            out.extend(_flatten(f"{prefix}_{f.name}", f"{path}.{_q(f.name)}", f.dataType))
        return out
    return [F.col(path).alias(prefix)]


def flatten_structs(df: DataFrame) -> DataFrame:
    """Flatten nested structs recursively into ``parent_child`` columns.

    Field order is kept, depth first. Arrays (even of structs) stay whole.
    """
    cols: list[Column] = []
    for f in df.schema.fields:
        if isinstance(f.dataType, StructType):
            cols.extend(_flatten(f.name, _q(f.name), f.dataType))
        else:
            cols.append(F.col(_q(f.name)))
    return df.select(*cols)


def drop_by_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Drop every column whose name starts with ``prefix`` (case-sensitive)."""
    doomed = [c for c in df.columns if c.startswith(prefix)]
    return df.drop(*doomed) if doomed else df


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | Iterable[tuple[str, str]]) -> DataFrame:
    """Rename by ``old -> new``; unlisted columns stay, absent ones are ignored."""
    pairs = dict(mapping.items() if isinstance(mapping, Mapping) else mapping)
    found = {old: new for old, new in pairs.items() if old in df.columns}
    return df.withColumnsRenamed(found) if found else df


def select_existing(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Project the requested columns that exist, in request order."""
    have = set(df.columns)
    return df.select(*[F.col(_q(n)) for n in names if n in have])


def ensure_columns(df: DataFrame, required: Sequence[tuple[str, str | DataType]]) -> DataFrame:
    """Append each missing ``(name, type)`` as a typed null, in request order."""
    have = set(df.columns)
    extra = {n: F.lit(None).cast(t) for n, t in required if n not in have}
    return df.withColumns(extra) if extra else df
