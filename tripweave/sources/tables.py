"""Reading, storing and updating tables.

A stored table is a folder of Parquet files (or any file format Spark
writes).  ``update_table`` gives the set-where-condition update of a table
format with a transaction log, on plain files: the updated rows are written
once, to a folder beside the table, and the two folders then change names.  A
failed write leaves the table as it was.  It assumes a single writer.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tripweave.functions.roles import ROLE_CANDIDATES
from tripweave.sources.schemas import SCHEMAS


def table_location(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def fitted_schema(declared: StructType, columns: Sequence[str]) -> StructType:
    """The declared schema under the column names that a file has.

    A role column that the file spells differently keeps the declared type under
    the file's name.  Role columns that the file lacks are left out, so that
    binding them fails with the names tried; other absent columns stay and read
    as NULL.
    """
    own = {c.lower(): c for c in reversed(columns)}
    fields: dict[str, StructField] = {}
    for field in declared:
        names = next((c for c in ROLE_CANDIDATES.values() if field.name in c), None)
        for name in [field.name] if names is None else names:
            if name.lower() in own:
                fields.setdefault(name.lower(), StructField(own[name.lower()], field.dataType, True))
            elif names is None:
                fields.setdefault(name.lower(), field)
    return StructType(list(fields.values()))


def table_schema(spark: SparkSession, path: str, name: str) -> StructType:
    """Schema to read table ``name`` with: its declared types under the file's own column names."""
    declared = SCHEMAS[name]
    return fitted_schema(declared, spark.read.parquet(path).columns) if name == "taxi_trips" else declared


def read_table(spark: SparkSession, tables_dir: str, name: str,
               declared: bool = True) -> DataFrame:
    """Read one of the known tables, with its declared schema by default."""
    reader, path = spark.read, table_location(tables_dir, name)
    if declared and name in SCHEMAS:
        reader = reader.schema(table_schema(spark, path, name))
    return reader.parquet(path)


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever store the path names."""
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; an error if the store refuses."""
    fs, hadoop_source = _file_system(spark, source)
    if not fs.rename(hadoop_source, _file_system(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def store_once(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Have ``write`` store something at ``path`` unless it is there already; never half-written."""
    if not path_exists(spark, path):
        fresh = f"{path}-{uuid.uuid4().hex[:12]}"
        write(fresh)
        move(spark, fresh, path)


def stream_path(spark: SparkSession, path: str) -> str:
    """The path to hand a file stream source: folders as they are, a single file through a glob.

    File stream sources watch folders; a glob whose last character is a
    one-letter class (``x.parque[t]``) matches exactly the one file.
    """
    fs, hadoop_path = _file_system(spark, path)
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile() and not path.endswith("]"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: Sequence[str] | None = None) -> None:
    """Store all rows of ``df`` at ``path``, replacing what was there by default."""
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_stored(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored table's current rows."""
    return spark.read.format(fmt).load(path)


def update_where(df: DataFrame, condition: str | Column,
                 assignments: Mapping[str, str | Column]) -> DataFrame:
    """Set columns where ``condition`` holds, as one projection.

    Condition and values may be SQL strings.  Every expression sees the row as
    it was before the update; a NULL condition leaves the row unchanged.  Row
    count, column order and types are kept.
    """
    cond = F.expr(condition) if isinstance(condition, str) else condition
    unknown = [c for c in assignments if c not in df.columns]
    if unknown:
        raise ValueError(f"update assigns unknown columns {unknown}; table has {df.columns}")
    types = dict(df.dtypes)
    new_values = {}
    for column, value in assignments.items():
        expr = F.expr(value) if isinstance(value, str) else value
        new_values[column] = (F.when(cond, expr.cast(types[column]))
                              .otherwise(F.col(column)).alias(column))
    return df.select(*[new_values.get(c, F.col(c)) for c in df.columns])


def replace_table(spark: SparkSession, path: str, rows: DataFrame, fmt: str = "parquet") -> str:
    """Store ``rows``, which may be read from ``path``, as the table there; return where the rows before are."""
    path, mark = path.rstrip("/"), uuid.uuid4().hex[:12]
    fresh, before = f"{path}-updated-{mark}", f"{path}-before-{mark}"
    write_table(rows, fresh, fmt=fmt)
    move(spark, path, before)
    try:
        move(spark, fresh, path)
    except Exception:
        move(spark, before, path)
        raise
    spark.catalog.refreshByPath(path)
    return before


def update_table(spark: SparkSession, path: str, condition: str | Column,
                 assignments: Mapping[str, str | Column], fmt: str = "parquet") -> str:
    """Apply ``update_where`` to the table stored at ``path``; return where the rows before it are.

    The earlier version stays readable in a folder beside the table until its owner removes it.
    """
    return replace_table(spark, path, update_where(read_stored(spark, path, fmt), condition, assignments), fmt)


def merged_rows(stored: DataFrame, batch: DataFrame, key: str, newest_by: str, deleted: Column) -> DataFrame:
    """``stored`` after a batch of changes: a row for each key replaces all stored rows of the key, or is added.

    Where ``deleted`` holds for a batch row, its key is removed instead.  Of several batch rows with
    one key the newest by ``newest_by`` counts.  NULL is a key like any other.  Merging the same batch
    again changes nothing.
    """
    columns = stored.columns
    newest = batch.groupBy(F.col(key).alias("__key")).agg(F.max(F.struct(F.col(newest_by).alias("__order"), *columns)).alias("__row"))
    changes = newest.select("__key", "__row.*")
    kept = stored.join(changes.select("__key"), F.col(key).eqNullSafe(F.col("__key")), "left_anti")
    return kept.unionByName(changes.where(~F.coalesce(deleted, F.lit(False))).select(*columns))


def merge_table(spark: SparkSession, path: str, batch: DataFrame, key: str, newest_by: str, deleted: Column,
                fmt: str = "parquet") -> str:
    """Apply ``merged_rows`` to the table stored at ``path``; return where the rows before it are."""
    return replace_table(spark, path, merged_rows(read_stored(spark, path, fmt), batch, key, newest_by, deleted), fmt)
