"""Table definitions: schema, keys and partitioning."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from tiffin.functions.keys import (
    DEFAULT_PARTITION,
    derive_partition_month,
    surrogate_id,
)
from tiffin.operators.rules import VALIDATION_COLUMNS

# Every stored row has its partition month and the number of the load that last changed it.
MONTH, LOAD_NO = "filed_month", "load_no"
_MERGE_COLUMNS = (
    "row_change",
    "row_slot",
    "row_hash",
    "row_values",
    "row_before",
    "row_replaced",
)
_METADATA_COLUMNS = (*VALIDATION_COLUMNS, MONTH, LOAD_NO, *_MERGE_COLUMNS)


@dataclass(frozen=True)
class ForeignKey:
    """A reference to a parent row: ``column`` holds its natural key, ``name`` its surrogate id."""

    name: str
    column: str
    parent: Table


@dataclass(frozen=True, eq=False)
class Table:
    """A table's location, schema and key.

    Attributes:
        columns: The SQL type of each column, in order.
        key: The natural key used for upserts.
        has_id: Whether rows also store a surrogate ``id`` derived from their key.
        links: Foreign keys, which are also stored as surrogate ids.
        defaults: SQL default values for columns missing from the input schema.
        evidence: Extra diagnostic columns, populated only for quarantined and pending rows.
        filed_by: The id column, timestamp column or date expression that gives the partition month.
            It must never change for a key. If unset, the table has a single partition.
        also_by: A second source column for partitioning. Partition names then contain both months,
            e.g. ``2024-03.2024-02``, and can be pruned by either.
        held_by: Overrides the partition source column for quarantined and pending rows.
        keeps_rejects: Whether to retain a rejected row once its key has a newer validation result.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    has_id: bool = False
    links: tuple[ForeignKey, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    evidence: Mapping[str, str] = field(default_factory=dict)
    filed_by: str | None = None
    also_by: str | None = None
    held_by: str | None = None
    keeps_rejects: bool = False

    def __post_init__(self) -> None:
        for name in (self.layer, self.name, *self.types):
            if not (name.isidentifier() and name.isascii()):
                raise ValueError(f"{name!r} is not a plain identifier")
        if reserved := set(self.types) & {*_METADATA_COLUMNS, *self.surrogates}:
            raise ValueError(
                f"the warehouse keeps these column names to itself: {sorted(reserved)}"
            )
        if not self.key or not set(self.key) <= set(self.columns):
            raise ValueError(
                f"the key of {self.name} must be one or more of its columns"
            )

    def __repr__(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def types(self) -> dict[str, str]:
        """The SQL type of each column, including diagnostic columns."""
        return {**self.columns, **self.evidence}

    @property
    def surrogates(self) -> dict[str, str]:
        """The SQL expression for each surrogate id column."""
        primary_id = {"id": surrogate_id(self.key)} if self.has_id else {}
        return primary_id | {fk.name: surrogate_id([fk.column]) for fk in self.links}

    @property
    def link_columns(self) -> dict[Table, str]:
        """The foreign key column that holds each parent table's natural key."""
        return {fk.parent: fk.column for fk in self.links}

    @property
    def filing(self) -> list[str]:
        """The source columns or expressions used to partition loaded rows."""
        return [source for source in (self.filed_by, self.also_by) if source]

    def month(self, held: bool = False) -> str:
        """Return the partition expression for loaded or ``held`` (quarantined or pending) rows."""
        sources = [self.held_by] if held and self.held_by else self.filing
        month_exprs = [
            derive_partition_month(source, self.types.get(source, "date"))
            for source in sources
        ]
        return " || '.' || ".join(month_exprs) or f"'{DEFAULT_PARTITION}'"

    def with_column(self, name: str, sql_type: str) -> Table:
        """Return a copy with a new nullable column. Stored rows read as null without a rewrite."""
        if self.columns.get(name, sql_type) != sql_type:
            raise ValueError(
                f"{self.name}.{name} already exists as {self.columns[name]}"
            )
        return replace(self, columns={**self.columns, name: sql_type})

    def with_link(self, foreign_key: ForeignKey) -> Table:
        """Return a copy with a new nullable foreign key (natural key and surrogate id)."""
        [parent_key] = foreign_key.parent.key
        extended_table = self.with_column(
            foreign_key.column, foreign_key.parent.columns[parent_key]
        )
        return replace(
            extended_table, links=tuple(dict.fromkeys((*self.links, foreign_key)))
        )

    def conform(self, df: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Conform ``df`` to the table schema by column name, keeping ``passthrough_columns``.

        Values are cast to the declared types. A missing column gets its default, or null.
        """
        input_columns = set(df.columns)
        cast_exprs = [
            f"cast({name if name in input_columns else self.defaults.get(name, 'null')} as {sql_type})"
            f" as {name}"
            for name, sql_type in self.types.items()
        ]
        return df.selectExpr(*cast_exprs, *passthrough_columns)
