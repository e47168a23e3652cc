"""The twelve transit tables: declared schemas, typed loading and the sink.

Every table is read with its declared column names and types; nothing is
inferred or cast loosely. A file whose columns or types differ from the
declaration fails the load with an error that names the table. Optional
columns missing from a file take their declared default (the status of a new
subscription is ``Incomplete``); explicit NULLs in the data stay NULL.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRING = T.StringType()
LONG = T.LongType()
INT = T.IntegerType()
MONEY = T.DecimalType(10, 2)
DATE = T.DateType()
WALL_CLOCK = T.TimestampNTZType()


@dataclass(frozen=True)
class Col:
    """One declared column: name, Spark type, declared text length and FK.

    ``not_null`` is the declared constraint (checked by the integrity job);
    ``required`` marks a column a file must carry although it has no
    constraint, such as the arrival order of the feed.
    """

    name: str
    dtype: T.DataType
    length: int | None = None
    not_null: bool = False
    references: tuple[str, str] | None = None
    default: object | None = None
    required: bool = False


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Col, ...]
    primary_key: str | None = None
    unique: tuple[str, ...] = field(default_factory=tuple)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    def column(self, name: str) -> Col:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name}.{name}")


TABLES: dict[str, Table] = {
    t.name: t
    for t in (
        Table(
            "fare_zone",
            (Col("id", LONG, not_null=True), Col("name", STRING, 32), Col("price", MONEY)),
            primary_key="id",
        ),
        Table(
            "transport_type",
            (
                Col("code", STRING, 3, not_null=True),
                Col("name", STRING, 32),
                Col("capacity", INT, not_null=True),
                Col("avg_interval", INT, not_null=True),
            ),
            primary_key="code",
            unique=("name",),
        ),
        Table(
            "station",
            (
                Col("id", LONG, not_null=True),
                Col("name", STRING, 64),
                Col("town", STRING, 32),
                Col("zone", LONG, references=("fare_zone", "id")),
                Col("type", STRING, 3, references=("transport_type", "code")),
            ),
            primary_key="id",
        ),
        Table(
            "transit_line",
            (
                Col("code", STRING, 3, not_null=True),
                Col("transport_id", STRING, 3, references=("transport_type", "code")),
            ),
            primary_key="code",
        ),
        Table(
            "line_stop",
            (
                Col("line", STRING, 3, references=("transit_line", "code")),
                Col("station", LONG, references=("station", "id")),
                Col("pos", INT),
            ),
        ),
        Table(
            "offer",
            (
                Col("code", STRING, 5, not_null=True),
                Col("name", STRING, 32),
                Col("price", MONEY),
                Col("nb_month", INT),
                Col("zone_from", LONG, references=("fare_zone", "id")),
                Col("zone_to", LONG, references=("fare_zone", "id")),
            ),
            primary_key="code",
        ),
        Table(
            "service",
            (Col("name", STRING, 32, not_null=True), Col("discount", INT)),
            primary_key="name",
        ),
        Table(
            "rider",
            (
                Col("id", LONG, not_null=True),
                Col("firstname", STRING, 32),
                Col("lastname", STRING, 32),
                Col("email", STRING, 128),
                Col("phone", STRING, 10),
                Col("address", STRING),
                Col("town", STRING, 32),
                Col("zipcode", STRING, 5),
            ),
            primary_key="id",
            unique=("email",),
        ),
        Table(
            "employee",
            (
                Col("login", STRING, 20),
                Col("email", STRING, 128, references=("rider", "email")),
            ),
            unique=("login", "email"),
        ),
        Table(
            "contract",
            (
                Col("login", STRING, 20, references=("employee", "login")),
                Col("email", STRING, 128, references=("employee", "email")),
                Col("date_beginning", DATE),
                Col("end_contract", DATE),
                Col("service", STRING, 32, references=("service", "name")),
            ),
        ),
        Table(
            "subscription",
            (
                Col("num", LONG, not_null=True),
                Col("email", STRING, 128, references=("rider", "email")),
                Col("code", STRING, 5, references=("offer", "code")),
                Col("date_sub", DATE),
                Col("status", STRING, 20, default="Incomplete"),
            ),
            primary_key="num",
        ),
        Table(
            "journey",
            (
                Col("seq", LONG, required=True),
                Col("email", STRING, 128, references=("rider", "email")),
                Col("time_start", WALL_CLOCK),
                Col("time_end", WALL_CLOCK),
                Col("station_start", LONG, references=("station", "id")),
                Col("station_end", LONG, references=("station", "id")),
            ),
        ),
    )
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLES)


class SchemaMismatch(ValueError):
    """A table file does not match its declared schema."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _default_column(col: Col) -> Column:
    return F.lit(col.default).cast(col.dtype) if col.default is not None else F.lit(None).cast(col.dtype)


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table file with its declared schema, checking the file first.

    Only the Parquet footer is read to compare schemas. Required columns that
    are missing, extra columns and columns of another type are errors; an
    optional column that is missing takes its default.
    """
    table = TABLES[name]
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    declared = {c.name: c for c in table.columns}
    # The journey table may be stored in one folder for each year and month of the trip start.
    extra = sorted(set(found) - set(declared) - ({"year", "month"} if name == "journey" else set()))
    wrong = sorted(n for n, t in found.items() if n in declared and t != declared[n].dtype)
    missing = [c for c in table.columns if c.name not in found]
    required_missing = [c.name for c in missing if c.not_null or c.required]
    if extra or wrong or required_missing:
        detail = []
        if extra:
            detail.append(f"unexpected columns {extra}")
        if wrong:
            detail.append(
                "wrong types " + ", ".join(f"{n}: {found[n].simpleString()} != {declared[n].dtype.simpleString()}" for n in wrong)
            )
        if required_missing:
            detail.append(f"missing required columns {required_missing}")
        raise SchemaMismatch(f"table {name}: " + "; ".join(detail))
    present = T.StructType([T.StructField(c.name, c.dtype, True) for c in table.columns if c.name in found])
    df = spark.read.schema(present).parquet(path)
    for c in missing:
        df = df.withColumn(c.name, _default_column(c))
    return df.select([c.name for c in table.columns])


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], TABLES[name].schema)


def load_tables(spark: SparkSession, tables_dir: str, names: tuple[str, ...] | list[str] | None = None,
                register: bool = False) -> dict[str, DataFrame]:
    """Typed scan of the transit tables found under ``tables_dir``.

    Returns a dict of lazy DataFrames. With ``register`` each table is also a
    temporary view under its own name, so SQL can be run against it.
    """
    out: dict[str, DataFrame] = {}
    for name in names or TABLE_NAMES:
        df = read_table(spark, table_path(tables_dir, name), name)
        if register:
            df.createOrReplaceTempView(name)
        out[name] = df
    return out


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name and the number of rows read.

    The counts are one union of global aggregates, so all tables are counted
    in a single job; Parquet answers plain counts from file metadata.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
