"""Declarative description of an entity: its columns, key, version and rules."""

from __future__ import annotations

from dataclasses import dataclass, field

# Kinds of typed columns and the Spark type each one is stored as.
SPARK_TYPES = {
    "text": "string",
    "timestamp": "timestamp",
    "int": "int",
    "money": "decimal(12,2)",
    "bool": "boolean",
    "date": "date",
}


@dataclass(frozen=True)
class Rule:
    """A named quality rule; ``bad_when`` is a SQL predicate true for bad rows."""

    name: str
    bad_when: str


@dataclass(frozen=True)
class EntitySpec:
    """One business entity as it flows from raw text to current state.

    ``columns`` lists the business fields in stored order with their kind.
    ``date_column`` is derived as the UTC date of ``date_source`` and is the
    partition column of the current-state table. Tables without one are
    partitioned by a hash of the key.
    """

    name: str
    raw_table: str
    state_table: str
    key: str
    columns: tuple[tuple[str, str], ...]
    rules: tuple[Rule, ...]
    version: str = "updated_at"
    # When true, typing also trims the landing path like every other text column.
    trim_source_file: bool = False
    date_column: str | None = None
    date_source: str | None = None
    lineage: tuple[str, ...] = field(
        default=("source_system", "source_file", "ingestion_ts", "batch_id", "processed_ts")
    )

    @property
    def field_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def typed_names(self) -> list[str]:
        """Business fields plus the derived partition date, in output order."""
        return self.field_names + ([self.date_column] if self.date_column else [])

    @property
    def partition_column(self) -> str:
        return self.date_column or "key_bucket"

    @property
    def mark_key(self) -> str:
        return f"silver.{self.name}"

    def typed_schema(self) -> str:
        cols = [f"{c} {SPARK_TYPES[k]}" for c, k in self.columns]
        if self.date_column:
            cols.append(f"{self.date_column} date")
        return ", ".join(cols)

    def state_schema(self) -> str:
        return self.typed_schema() + (
            ", source_system string, source_file string, ingestion_ts timestamp,"
            " batch_id string, processed_ts timestamp"
        )
