"""Typed loading of the star schema and table writes.

``load_star`` reads the five tables with their declared schemas. A missing
column fails at once; a value that its declared type cannot hold exactly fails
when the job runs instead of turning into NULL or being rounded. Rows are never filtered, deduplicated or repaired
here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.session import path_exists
from shoplens.sources.schemas import TABLES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds an incompatible type."""


class Star:
    """The five input tables, typed as declared in ``schemas``.

    Tables given as DataFrames are used as they are; the others are read on
    first use through ``loader``, so a query that needs one table reads only
    that table's metadata.
    """

    def __init__(self, order_lines: DataFrame | None = None, shoppers: DataFrame | None = None,
                 catalog: DataFrame | None = None, day_calendar: DataFrame | None = None,
                 monthly_budget: DataFrame | None = None, loader=None):
        self._tables = {"order_lines": order_lines, "shoppers": shoppers, "catalog": catalog,
                        "day_calendar": day_calendar, "monthly_budget": monthly_budget}
        self._loader = loader

    def table(self, name: str) -> DataFrame:
        if self._tables[name] is None:
            if self._loader is None:
                raise ValueError(f"table {name} was not given")
            self._tables[name] = self._loader(name)
        return self._tables[name]

    @property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    @property
    def shoppers(self) -> DataFrame:
        return self.table("shoppers")

    @property
    def catalog(self) -> DataFrame:
        return self.table("catalog")

    @property
    def day_calendar(self) -> DataFrame:
        return self.table("day_calendar")

    @property
    def monthly_budget(self) -> DataFrame:
        return self.table("monthly_budget")

    def items(self):
        return [(name, self.table(name)) for name in TABLES]

    def __repr__(self) -> str:
        loaded = [n for n, df in self._tables.items() if df is not None]
        return f"Star(loaded={loaded})"


def _strict_cast(column: Column, source: T.DataType, target: T.DataType, name: str) -> Column:
    """Cast that fails on values the target type cannot hold exactly, whatever the session's settings."""
    if source == target or isinstance(target, T.StringType):
        return column.cast(target)
    if isinstance(source, T.TimestampNTZType):
        # Wall-clock timestamps without zone are taken as UTC.
        column, source = F.concat(column.cast("string"), F.lit("Z")).cast("timestamp"), T.TimestampType()
        if source == target:
            return column
    typed = column.try_cast(target)
    if not isinstance(source, T.StringType):
        survives = typed.cast(source) == column
    elif isinstance(target, T.DecimalType):
        survives = typed == column.try_cast("decimal(38,18)")
    else:
        survives = typed.isNotNull()
    return F.when(column.isNull() | F.coalesce(survives, F.lit(False)), typed).otherwise(
        F.raise_error(F.concat(F.lit(f"column {name}: not a {target.simpleString()}: "), column.cast("string"))))


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select the declared columns in order, cast strictly to their types."""
    present = {f.name.lower(): f for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise SchemaMismatch(f"{table}: missing column(s) {', '.join(missing)}")
    columns = []
    for field in schema.fields:
        stored = present[field.name.lower()]
        if isinstance(stored.dataType, (T.StructType, T.ArrayType, T.MapType, T.BinaryType)):
            raise SchemaMismatch(f"{table}.{field.name}: stored as {stored.dataType.simpleString()}, "
                                 f"declared {field.dataType.simpleString()}")
        cast = _strict_cast(F.col(f"`{stored.name}`"), stored.dataType, field.dataType, stored.name)
        columns.append(cast.alias(field.name))
    return df.select(*columns)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table stored as Parquet under ``base_dir``."""
    schema = TABLES[name]
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    return conform(spark.read.parquet(path), schema, name)


def load_star(spark: SparkSession, base_dir: str) -> Star:
    """The five tables of the star stored under ``base_dir``, each read on first use."""
    return Star(loader=lambda name: read_table(spark, base_dir, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as a new Parquet table and return the stored rows.

    Refuses to overwrite: an existing path raises, so a stored table is never
    replaced by accident. The returned DataFrame reads the written files, which
    also cuts the lineage of what was written.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"refusing to overwrite existing table at {path}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)
