"""Reading the raw sources with their declared schemas."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import EXTRA_DDL, SOURCE_NAMES, source_schema


class SourceSchemaError(ValueError):
    """A source file lacks a declared column or holds it with another type."""


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


# Paths whose file schema already passed validation in this process.
_validated: set[tuple[str, str]] = set()


def check_source_schema(spark: SparkSession, source_dir: str, name: str) -> None:
    """Raise :class:`SourceSchemaError` unless the source file holds every declared column and type.

    Only the Parquet footers are read; no data is scanned.  Extra columns are
    allowed.
    """
    path = source_path(source_dir, name)
    _check_files(spark, name, path)
    _validated.add((path, name))


def check_every_file(spark: SparkSession, source_dir: str, name: str) -> None:
    """Raise :class:`SourceSchemaError` unless each file of the source holds every declared column and type.

    A file that lacks a column reads as if all its values were NULL.  One
    distributed pass finds the files with such a column, and only their own
    schemas are looked up.  Types that differ between files show when all
    footers are merged, which Spark also does in parallel.
    """
    path = source_path(source_dir, name)
    _check_files(spark, name, path, merge=True)
    rows = spark.read.schema(source_schema(name)).parquet(path)
    if len(rows.inputFiles()) > 1:
        held = rows.groupBy(F.col("_metadata.file_path").alias("_file")).agg(*(F.max(F.col(c).isNotNull()).alias(c) for c in rows.columns))
        doubtful = held.where(~reduce(and_, map(F.col, rows.columns))).select("_file").collect()
        with ThreadPoolExecutor(max_workers=8) as pool:
            list(pool.map(lambda row: _check_files(spark, name, row[0]), doubtful))


def _check_files(spark: SparkSession, name: str, path: str, merge: bool = False) -> None:
    declared = source_schema(name)
    try:
        found = {f.name: f.dataType for f in spark.read.option("mergeSchema", merge).parquet(path).schema.fields}
    except Exception as error:  # raised as a plain Java error, so only its text tells
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise SourceSchemaError(f"{name}: files hold a column with different types") from error
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SourceSchemaError(f"{name}: " + "; ".join(problems))


def read_source(spark: SparkSession, source_dir: str, name: str, validate: bool = True) -> DataFrame:
    """Read one raw source with its declared schema.

    With ``validate`` the file's schema is checked first (see
    :func:`check_source_schema`); a path that passed once is not re-checked by
    the same process.
    """
    path = source_path(source_dir, name)
    if validate and (path, name) not in _validated:
        check_source_schema(spark, source_dir, name)
    return spark.read.schema(source_schema(name)).parquet(path)


class Sources:
    """Lazy accessors for the eleven sources of one source folder.

    Each property builds a fresh scan; nothing is read until an action runs,
    and Catalyst prunes the columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, source_dir: str, validate: bool = True):
        self.spark = spark
        self.source_dir = source_dir
        self.validate = validate

    def table(self, name: str) -> DataFrame:
        if name not in SOURCE_NAMES and name not in EXTRA_DDL:
            raise KeyError(name)
        return read_source(self.spark, self.source_dir, name, self.validate)

    @cached_property
    def customers_master(self) -> DataFrame:
        return self.table("customers_master")

    @cached_property
    def drivers_master(self) -> DataFrame:
        return self.table("drivers_master")

    @cached_property
    def restaurants_master(self) -> DataFrame:
        return self.table("restaurants_master")

    @cached_property
    def campaign_master(self) -> DataFrame:
        return self.table("campaign_master")

    @cached_property
    def order_transactions(self) -> DataFrame:
        return self.table("order_transactions")

    @cached_property
    def order_status_logs(self) -> DataFrame:
        return self.table("order_status_logs")

    @cached_property
    def support_tickets(self) -> DataFrame:
        return self.table("support_tickets")

    @cached_property
    def support_ticket_status_logs(self) -> DataFrame:
        return self.table("support_ticket_status_logs")

    @cached_property
    def campaign_interactions(self) -> DataFrame:
        return self.table("campaign_interactions")

    @cached_property
    def driver_incentive_logs(self) -> DataFrame:
        return self.table("driver_incentive_logs")

    @cached_property
    def customer_app_sessions(self) -> DataFrame:
        return self.table("customer_app_sessions")

    @cached_property
    def driver_ratings(self) -> DataFrame:
        return self.table("driver_ratings")
