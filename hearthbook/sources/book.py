"""Catalog of the insurer's source tables, each read with its declared schema."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from hearthbook.schema import (
    CLAIM,
    CODE_LIST,
    COVERAGE_OPTIONS,
    CUSTOMER_SOURCE,
    PAYMENT,
    SECURITY_SYSTEM,
    TABLES,
    Table,
)
from hearthbook.sources.storage import Folder

# A folder containing ``<table>.parquet`` for each table, a mapping of table names to DataFrames, or
# a list of sources in priority order, where each table is read from the first source that has it.
Source = str | Mapping[str, DataFrame] | Sequence["Source"]

# Written last by a database build, so it serves as a completion marker.
LOAD_SUMMARY = "load_summary"

_CODE_LISTS = {CUSTOMER_SOURCE: "source", COVERAGE_OPTIONS: "coverage"}


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select, order and cast columns to match the table's schema, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({name if name in existing_columns else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in table.columns.items()
        )
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame by embedding ``rows``, including nulls, as a literal in the query plan.

    Unlike ``createDataFrame``, this needs no Python workers on the executors.
    """
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows], default=str
    )
    parsed_rows = F.from_json(
        F.lit(rows_json), ArrayType(row_type), {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed_rows))


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create an empty DataFrame with the table's schema."""
    return conform_to_schema(spark.range(0).limit(0), table)


class SourceCatalog:
    """Lazy access to source tables by name: ``catalog["payment"]`` returns that table as stored.

    Channels and coverages are derived from ``code_list``, and security systems from the arrays in
    ``house_info``, unless the source has them as separate tables. A job writes only the tables it
    changes, so to read the updated dataset, layer its output over its source: ``[output, source]``.
    """

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self.spark = spark
        self._layers = _resolve_layers(spark, source)

    def __contains__(self, name: str) -> bool:
        """Return whether the source has ``name`` as a separate table."""
        return any(_has_table(layer, name) for layer in self._layers)

    def __getitem__(self, name: str) -> DataFrame:
        df = self.as_extracted(TABLES[name])
        return df.dropna(subset="system_type") if name == SECURITY_SYSTEM.name else df

    def as_extracted(self, table: Table) -> DataFrame:
        """Return the raw table for loading and validation, keeping null security system elements as rows."""
        if table in _CODE_LISTS and table.name not in self:
            codes = self._read(CODE_LIST).filter(
                F.col("list_name") == _CODE_LISTS[table]
            )
            return codes.select("code_id", "code_name").toDF(*table.columns)
        if (
            table is CODE_LIST
            and table.name not in self
            and COVERAGE_OPTIONS.name in self
        ):
            channels, coverages = (
                self._read(lookup_table)
                .toDF("code_id", "code_name")
                .withColumn("list_name", F.lit(list_name))
                for lookup_table, list_name in _CODE_LISTS.items()
            )
            return conform_to_schema(channels.union(coverages), table)
        if table is SECURITY_SYSTEM and table.name not in self:
            return self["house_info"].select(
                "house_id", F.explode("security_systems").alias("system_type")
            )
        return self._read(table)

    def may_hold_copies(self, table: Table) -> bool:
        """Return whether the table may contain duplicates. Tables from a completed database build never do."""
        return table.may_repeat and not _has_table(
            self._layer_with(table.name), LOAD_SUMMARY
        )

    def without_copies(self, table: Table) -> DataFrame:
        """Return the table deduplicated by its auto-increment id, or by all columns if it has none."""
        df = self[table.name]
        if not self.may_hold_copies(table):
            return df
        return df.dropDuplicates([table.id_column]) if table.numbered else df.distinct()

    def claims(self, *columns: str | Column) -> DataFrame:
        """Return ``claim_id`` and ``columns`` of deduplicated claims. Joining on the id needs no second shuffle."""
        claims = self["claim_history"].select("claim_id", *columns)
        return (
            claims.dropDuplicates(["claim_id"])
            if self.may_hold_copies(CLAIM)
            else claims
        )

    def payments(
        self, *columns: str | Column, where: Column | None = None
    ) -> DataFrame:
        """Return ``payment_id`` and ``columns`` of deduplicated payments that match ``where``."""
        payments = self["payment"] if where is None else self["payment"].filter(where)
        payments = payments.select("payment_id", *columns)
        # The id is enough to identify duplicates, and hashing wide decimals would take a third of the runtime.
        dedup_columns = [
            column for column in payments.columns if column != "amount_paid"
        ]
        return (
            payments.dropDuplicates(dedup_columns)
            if self.may_hold_copies(PAYMENT)
            else payments
        )

    def _read(self, table: Table) -> DataFrame:
        layer = self._layer_with(table.name)
        return (
            layer.read(table.name, table.ddl)
            if isinstance(layer, Folder)
            else conform_to_schema(layer[table.name], table)
        )

    def _layer_with(self, name: str) -> Folder | Mapping[str, DataFrame]:
        """Return the first layer that has the table, falling back to the last, which raises on read if it is missing."""
        return next(
            (layer for layer in self._layers[:-1] if _has_table(layer, name)),
            self._layers[-1],
        )


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view without materialising it, and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def _resolve_layers(
    spark: SparkSession, source: Source
) -> list[Folder | Mapping[str, DataFrame]]:
    if isinstance(source, str | os.PathLike):
        return [Folder(spark, source)]
    return (
        [source]
        if isinstance(source, Mapping)
        else [layer for item in source for layer in _resolve_layers(spark, item)]
    )


def _has_table(layer: Folder | Mapping[str, DataFrame], name: str) -> bool:
    return layer.has(name) if isinstance(layer, Folder) else name in layer
