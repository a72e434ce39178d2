"""Table definitions: types, keys, defaults and ON DELETE rules.

Parquet enforces none of these, so loads, audits and deletes all rely on these definitions.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType


class SchemaError(ValueError):
    """Raised when a DataFrame or file is missing required columns."""


class OnDelete(StrEnum):
    RESTRICT = "restrict"
    CASCADE = "cascade"
    SET_NULL = "set null"


@dataclass(frozen=True)
class Field:
    """A column definition. If ``parent`` is set, the column is a foreign key to that table's primary key."""

    name: str
    type: DataType
    required: bool = True
    max_length: int | None = None
    default: object = None
    parent: str | None = None
    on_delete: OnDelete | None = None


def id_field(name: str) -> Field:
    return Field(name, LongType())


def text(
    name: str,
    max_length: int | None = None,
    *,
    required: bool = True,
    default: str | None = None,
) -> Field:
    return Field(name, StringType(), required, max_length, default)


def foreign_key(name: str, parent: str, on_delete: OnDelete) -> Field:
    return Field(
        name,
        LongType(),
        on_delete != OnDelete.SET_NULL,
        parent=parent,
        on_delete=on_delete,
    )


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is the primary key, and the first unique key is the merge key for loads."""

    name: str
    fields: list[Field]
    unique: list[list[str]]

    @property
    def primary_key(self) -> str:
        return self.fields[0].name

    @property
    def natural_key(self) -> list[str]:
        return self.unique[0]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def links(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def describe(self) -> dict[str, str]:
        """Return a human-readable summary of the table definition."""
        columns = (
            f"{f.name} {f.type.simpleString()}" + (" not null" if f.required else "")
            for f in self.fields
        )
        return {
            "table_name": self.name,
            "columns": ", ".join(columns),
            "primary_key": self.primary_key,
            "unique_keys": ", ".join(f"({', '.join(key)})" for key in self.unique),
            "foreign_keys": ", ".join(
                f"{f.name} -> {f.parent} on delete {f.on_delete}" for f in self.links
            ),
            "defaults": ", ".join(
                f"{f.name} = {f.default}" for f in self.fields if f.default is not None
            ),
        }

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame that the optimizer recognizes as empty, so it can eliminate joins against it."""
        null_exprs = [
            f"CAST(NULL AS {field.type.simpleString()}) AS {field.name}"
            for field in self.fields
        ]
        return spark.range(0).selectExpr(*null_exprs).limit(0)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of ``df`` to match this table's schema.

        Missing columns are filled with their defaults, and explicit nulls are preserved. Raises
        ``SchemaError`` if a required column with no default is missing.
        """
        input_types = {field.name: field.dataType for field in df.schema}
        missing_cols = [
            f.name
            for f in self.fields
            if f.name not in input_types and f.required and f.default is None
        ]
        if missing_cols:
            raise SchemaError(
                f"rows for {self.name} lack the required columns {', '.join(missing_cols)}"
            )

        def conform_column(field: Field) -> Column | str:
            if input_types.get(field.name) == field.type:
                return field.name
            value = (
                F.col(field.name) if field.name in input_types else F.lit(field.default)
            )
            return value.cast(field.type).alias(field.name)

        return df.select([conform_column(field) for field in self.fields])


class Catalog(dict[str, Table]):
    """Related table definitions, keyed by table name."""

    def __init__(self, tables: Iterable[Table]):
        super().__init__((table.name, table) for table in tables)

    def links_to(
        self, parent: str, on_delete: OnDelete | None = None
    ) -> list[tuple[Table, Field]]:
        """Return the foreign keys that reference ``parent``, optionally filtered by ON DELETE rule."""
        return [
            (table, field)
            for table in self.values()
            for field in table.links
            if field.parent == parent and on_delete in (None, field.on_delete)
        ]

    def with_parents(self, names: Iterable[str]) -> list[str]:
        """Return ``names`` plus the names of all tables they reference, directly or transitively."""
        table_names = list(names)
        for name in table_names:
            parents = (
                dict.fromkeys(field.parent for field in self[name].links)
                if name in self
                else ()
            )
            table_names += [parent for parent in parents if parent not in table_names]
        return table_names
