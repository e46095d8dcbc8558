"""Build the validated database from raw extracts and delimited files."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.operators.constraints import (
    FAULT,
    check_business_rule,
    check_lengths,
    check_foreign_keys,
    check_not_null,
    normalise_key,
    flag_violation,
    split_duplicate_candidates,
)
from hearthbook.operators.id_sets import IdSet
from hearthbook.operators.joins import mark_matches, union_by_name
from hearthbook.plans.computed import (
    DirectorySource,
    resolve_email_directory,
    publish_views,
)
from hearthbook.rules import VALUATION_DATE
from hearthbook.schema import (
    ADDRESS,
    CASE,
    CASE_COVERAGE,
    CLAIM,
    CODE_LIST,
    COMMUNITY,
    CUSTOMER,
    EMAIL_DIRECTORY,
    EXTRACT_TABLES,
    HOUSE,
    PAYMENT,
    POSSESSION,
    SECURITY_SYSTEM,
    Table,
    get_child_tables,
)
from hearthbook.session import session_settings
from hearthbook.sources.book import (
    LOAD_SUMMARY,
    SourceCatalog,
    Source,
    create_empty_df,
    create_literal_df,
)
from hearthbook.sources.delimited import (
    CORRUPT_RECORD_COLUMN,
    read_delimited,
    write_delimited,
)
from hearthbook.sources.storage import (
    Folder,
    prepare_job_folder,
    materialise,
    run_concurrently,
)

# Tables in a stage reference only earlier stages. Cases load before claims, so that a house's
# later claims don't invalidate its existing cases.
LOAD_STAGES = (
    (CODE_LIST, COMMUNITY),
    (ADDRESS,),
    (HOUSE, CUSTOMER),
    (SECURITY_SYSTEM, POSSESSION, CASE),
    (CASE_COVERAGE, CLAIM),
    (PAYMENT,),
)

# With aggregate pushdown, the DataSource V2 Parquet reader gets counts from file footers without scanning rows.
_COUNT_FROM_FOOTERS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def validate_extract(
    df: DataFrame,
    table: Table,
    loaded: SourceCatalog,
    ids: Mapping[Table, IdSet] | None = None,
) -> DataFrame:
    """Deduplicate rows and validate them against the ``loaded`` tables, adding ``copies`` and the first ``fault``.

    Only rows with a potentially duplicate key are shuffled in full, once, to count duplicates. Key
    conflicts are detected from the same exchange, which Spark can reuse as long as no filter is
    pushed down into one of its consumers.
    """
    unique_df, candidates_df = split_duplicate_candidates(df, table)
    key = F.struct(*(normalise_key(table, key_col) for key_col in table.key))
    deduped_df = (
        candidates_df.groupBy(*table.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("_key", key)
    )
    version_counts = deduped_df.groupBy("_key").agg(
        F.count_if(F.col("copies") > 0).alias("versions")
    )
    flagged_df = mark_matches(
        deduped_df,
        version_counts.filter(F.col("versions") > 1).select("_key"),
        "_conflict",
    )
    flagged_df = union_by_name(
        [
            unique_df.withColumns({"copies": F.lit(1), "_conflict": F.lit(False)}),
            flagged_df.drop("_key"),
        ]
    )
    df = check_lengths(
        flag_violation(
            check_not_null(flagged_df, table), F.col("_conflict"), "repeated_key"
        ),
        table,
    )
    df = check_foreign_keys(df, table, loaded, ids=ids)
    return check_business_rule(df, table, loaded).select(
        *table.columns, "copies", FAULT
    )


def database_build(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    directory: DirectorySource = None,
    as_of: date | datetime | None = VALUATION_DATE,
) -> DataFrame:
    """Load the raw extracts into typed, validated tables, parents first, and publish the views.

    Rows that violate a constraint go to ``<table>_rejected`` with their ``fault``, as do rows that
    reference them; ``<table>_repeated`` holds the key and number of ``copies`` of duplicated rows.
    The e-mail directory is stored unchanged. The views ``customers``, ``houses``,
    ``customer_source_report`` and ``replacement_cost_pivot`` read the loaded tables. Downstream jobs
    can use the output folder as their source and skip deduplication, which for most of them is
    the largest shuffle. Returns the row counts for each extract, also written as ``load_summary``.
    """
    raw = SourceCatalog(spark, source)
    emails = (
        resolve_email_directory(raw, directory)
        if directory is not None or EMAIL_DIRECTORY.name in raw
        else None
    )
    folder = prepare_job_folder(
        spark, output, "database_build", source, directory and emails
    )
    tables = {table.name: create_empty_df(spark, table) for table in EXTRACT_TABLES}
    ids: dict[Table, IdSet] = {}
    for stage in LOAD_STAGES:
        trimmed_tables = {
            COMMUNITY.name: tables[COMMUNITY.name].withColumn(
                "zipcode", F.rtrim("zipcode")
            )
        }
        load = partial(
            _load_table,
            raw=raw,
            loaded=SourceCatalog(spark, {**tables, **trimmed_tables}),
            ids=ids,
            folder=folder,
        )
        tables.update(
            zip((table.name for table in stage), run_concurrently(spark, load, stage))
        )
        parents = [
            table for table in stage if table.numbered and get_child_tables(table)
        ]
        ids.update(
            {
                parent: IdSet.of(tables[parent.name], parent.id_column)
                for parent in parents
            }
        )

    if emails is not None:
        tables[EMAIL_DIRECTORY.name] = folder.write(EMAIL_DIRECTORY.name, emails)
    publish_views(spark, tables, as_of=as_of)
    return folder.write(LOAD_SUMMARY, _load_summary(raw, folder))


def _load_table(
    table: Table,
    raw: SourceCatalog,
    loaded: SourceCatalog,
    ids: Mapping[Table, IdSet],
    folder: Folder,
) -> DataFrame:
    df = raw.as_extracted(table)
    if table is SECURITY_SYSTEM:
        # A house may list a system twice; that is one row of the junction table, not a key conflict.
        df = df.select(*(normalise_key(table, key_col) for key_col in table.key))
    # Validation is deterministic, so lost cache partitions can safely be recomputed.
    validated_df = validate_extract(df, table, loaded, ids).persist()
    is_valid = F.col(FAULT).isNull()
    # Sorting files by key lets point lookups skip most row groups.
    valid_df = (
        validated_df.filter(is_valid)
        .select(*table.columns)
        .sortWithinPartitions(*table.key)
    )
    audit_tables = {
        f"{table.name}_rejected": validated_df.filter(~is_valid).drop("copies"),
        f"{table.name}_repeated": validated_df.filter(F.col("copies") > 1).select(
            *table.key, "copies"
        ),
    }
    try:
        # Populate the cache with one write first. Concurrent writes would each run the validation, on different executors.
        stored_df = folder.write(table.name, valid_df)
        folder.write_all(audit_tables)
        return stored_df
    finally:
        validated_df.unpersist()


def _load_summary(raw: SourceCatalog, folder: Folder) -> DataFrame:
    """Count read, duplicate, rejected and loaded rows independently, so they reconcile only if no row was lost."""
    spark = folder.spark
    with session_settings(spark, _COUNT_FROM_FOOTERS):
        row_counts = union_by_name(
            df.agg(F.lit(table.name).alias("table_name"), F.count("*").alias(metric))
            for table in EXTRACT_TABLES
            for metric, df in (
                ("rows_read", raw[table.name]),
                ("rows_loaded", folder.read(table.name, table.ddl)),
            )
        )
        row_counts = create_literal_df(
            spark,
            row_counts.collect(),
            "table_name string, rows_read bigint, rows_loaded bigint",
        )
    # Read all audit tables in one scan. The path gives the table name; only duplicate rows have ``copies``.
    paths = (
        f"{folder.path}/{table.name}_{suffix}.parquet"
        for table in EXTRACT_TABLES
        for suffix in ("repeated", "rejected")
    )
    audit_df = spark.read.schema("copies bigint").parquet(*paths)
    audit_df = audit_df.select(
        F.regexp_extract(
            F.substring_index(F.input_file_name(), "/", -2), r"^(\w+)_", 1
        ).alias("table_name"),
        (F.col("copies") - 1).alias("rows_repeated"),
        F.col("copies").isNull().cast("bigint").alias("rows_rejected"),
    )
    totals = (
        F.sum(metric).alias(metric)
        for metric in ("rows_read", "rows_repeated", "rows_rejected", "rows_loaded")
    )
    return (
        union_by_name([row_counts, audit_df])
        .groupBy("table_name")
        .agg(*totals)
        .fillna(0)
    )


def load_delimited(folder: Folder, files: str, table: Table) -> DataFrame:
    """Load CSV ``files`` with the table's plain columns into ``folder``, and return the rows.

    Records that don't match the schema go to ``<table>_unfit`` with their source file name.
    """
    records = read_delimited(folder.spark, files, table.plain_columns)
    # Spark detects corrupt records only in the columns it parses, so parse all columns before filtering.
    records = materialise(
        records.withColumn(
            "file",
            F.when(F.col(CORRUPT_RECORD_COLUMN).isNotNull(), F.input_file_name()),
        )
    )
    is_valid = F.col(CORRUPT_RECORD_COLUMN).isNull()
    outputs = {
        table.name: records.filter(is_valid).select(*table.plain_columns),
        f"{table.name}_unfit": records.filter(~is_valid).select(
            "file", CORRUPT_RECORD_COLUMN
        ),
    }
    return folder.write_all(outputs)[table.name]


def house_file_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Load houses from the CSV ``files`` into the table ``house_info``, preserving all values.

    Without ``files``, the source's houses are first exported to ``house_files`` in the output
    folder, which demonstrates that a CSV round trip is lossless.
    """
    folder = prepare_job_folder(spark, output, "house_file_load", source, files)
    if files is None:
        houses = SourceCatalog(spark, source)[HOUSE.name].select(*HOUSE.plain_columns)
        files = folder.create("house_files", partial(write_delimited, houses))
    return load_delimited(folder, files, HOUSE)
