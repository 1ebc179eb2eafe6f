"""Read externally written Parquet files whose column types may differ between files.

For example, pandas writes dates as nanosecond timestamps, which Spark does not support, and upcasts an integer column
to double only in files where it has missing values.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    isnan,
    lit,
    timestamp_add,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    LongType,
    NumericType,
    StructField,
    StructType,
)

from tillcast.operators.frames import repartition_by_keys, union_by_name
from tillcast.sources import files
from tillcast.sources.layout import relative_file_path
from tillcast.sources.scratch import materialize

_FOOTER_SCHEMA = (
    "file string, bytes bigint, row_count bigint, columns array<string>, layout string"
)
_FOOTER_ARROW_TYPES = {
    "file": pa.string(),
    "bytes": pa.int64(),
    "row_count": pa.int64(),
    "columns": pa.list_(pa.string()),
    "layout": pa.string(),
}
_NANOSECOND_METADATA = {"unit": "ns"}
_HIDDEN_PATH_PATTERN = r"(^|/)[._]"


def resolve_arrow_path(
    spark: SparkSession, path: str
) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop path to an Arrow file system and path, which unlike Hadoop's can be used in Python workers."""
    uri = re.sub(r"^s3[an]:", "s3:", files.qualify_path(spark, path))
    return pyarrow.fs.FileSystem.from_uri(quote(uri, safe=":/@"))


def read_with_schema(
    spark: SparkSession, path: str, schema: StructType, subdirs: Sequence[str] = ()
) -> DataFrame:
    """Read a file, a directory or selected ``subdirs`` and cast to ``schema``. Missing columns are read as null."""
    paths = [f"{path}/{subdir}" for subdir in subdirs] or [path]
    try:
        merged_schema = spark.read.parquet(*paths, mergeSchema=True).schema
    except (Py4JJavaError, PySparkException):
        if not files.exists(spark, path):
            raise
        return Delivery.inspect(spark, path, subdirs).read(schema).drop("file")
    return _read_with_file_schema(spark.read, paths, merged_schema, schema)


@dataclass(frozen=True)
class Delivery:
    """Metadata for the files under ``paths``, identified by their path relative to ``root``.

    ``footers`` has one row per ``file`` with its size in ``bytes``. Readable files also have ``row_count``, ``columns``
    and ``layout`` (the file schema as JSON).
    """

    root: str
    paths: list[str]
    footers: DataFrame

    @classmethod
    def inspect(
        cls, spark: SparkSession, path: str, subdirs: Sequence[str] = ()
    ) -> Delivery:
        """List the source files and read their Parquet footers.

        The driver only descends into year and month partitions. Executors list the rest and read the footers.
        """
        path = files.qualify_path(spark, path)
        root, _, file_name = (
            path.rpartition("/") if files.is_file(spark, path) else (path, "", "")
        )
        fs, arrow_root = resolve_arrow_path(spark, root)
        entries = (
            [file_name]
            if file_name
            else list(subdirs or _list_entries(fs, arrow_root, arrow_root))
        )
        entries_df = spark.createDataFrame(
            pa.table({"entry": pa.array(entries, pa.string())})
        )
        footers_df = repartition_by_keys(entries_df, ["entry"]).mapInArrow(
            partial(_read_footers, fs, arrow_root), _FOOTER_SCHEMA
        )
        return cls(
            root,
            [f"{path}/{subdir}" for subdir in subdirs] or [path],
            materialize(footers_df, "footers"),
        )

    def read(self, schema: StructType, skip_unreadable: bool = False) -> DataFrame:
        """Read all rows, cast them to ``schema`` and add the source ``file`` column.

        Runs one scan per distinct file schema. Only files with less common schemas are listed explicitly. The scan for
        the most common schema covers the rest, so an unreadable file fails the read unless ``skip_unreadable`` is set.
        """
        spark = self.footers.sparkSession
        schema_counts = (
            self.footers.groupBy("layout")
            .count()
            .dropna()
            .orderBy(desc("count"), "layout")
            .collect()
        )
        primary_schema, *other_schemas = [
            schema_json for schema_json, _ in schema_counts
        ] or [schema.json()]
        other_files_df = (
            self.footers.where(col("layout").isin(other_schemas))
            .groupBy("layout")
            .agg(collect_list("file"))
        )
        file_col = relative_file_path(
            spark, self.root, col("_metadata.file_path")
        ).alias("file")

        def scan_files(paths: Sequence[str], schema_json: str) -> DataFrame:
            reader = spark.read.options(
                recursiveFileLookup=True, ignoreCorruptFiles=skip_unreadable
            )
            return _read_with_file_schema(
                reader,
                paths,
                StructType.fromJson(json.loads(schema_json)),
                schema,
                file_col,
            )

        primary_df = scan_files(self.paths, primary_schema)
        other_dfs = []
        for schema_json, file_names in other_files_df.collect():
            primary_df = primary_df.where(~col("file").isin(file_names))
            other_dfs.append(
                scan_files([f"{self.root}/{name}" for name in file_names], schema_json)
            )
        return union_by_name([primary_df, *other_dfs])


def _read_with_file_schema(
    reader: DataFrameReader,
    paths: Sequence[str],
    file_schema: StructType,
    target_schema: StructType,
    *extra_columns: Column,
) -> DataFrame:
    """Read using the types in ``file_schema`` and cast to ``target_schema``.

    A column with an incompatible type is read with its target type, so that scanning the file fails.
    """
    source_fields = [
        (
            file_schema[field.name]
            if field.name in file_schema.names
            and _get_type_family(file_schema[field.name])
            in (_get_type_family(field), "void")
            else field
        )
        for field in target_schema
    ]
    read_schema = StructType(
        [field for field in source_fields if _get_type_family(field) != "void"]
    )
    columns = (
        _cast_to_declared_type(source_field, field.dataType).alias(field.name)
        for source_field, field in zip(source_fields, target_schema, strict=True)
    )
    return reader.schema(read_schema).parquet(*paths).select(*columns, *extra_columns)


def _get_type_family(field: StructField) -> str:
    if field.metadata == _NANOSECOND_METADATA or field.dataType.typeName().startswith(
        ("date", "timestamp")
    ):
        return "time"
    return (
        "number"
        if isinstance(field.dataType, NumericType)
        else field.dataType.simpleString()
    )


def _cast_to_declared_type(field: StructField, declared_type: DataType) -> Column:
    column = lit(None) if _get_type_family(field) == "void" else col(field.name)
    if field.metadata == _NANOSECOND_METADATA:
        microseconds = expr(f"(`{field.name}` - pmod(`{field.name}`, 1000)) div 1000")
        column = timestamp_add(
            "MICROSECOND", microseconds, lit("1970-01-01").cast("timestamp_ntz")
        )
    elif isinstance(field.dataType, FractionalType) and isinstance(
        declared_type, IntegralType
    ):
        column = when(~isnan(column), column)
    return column.cast(declared_type)


def _list_entries(
    system: pyarrow.fs.FileSystem, root: str, directory: str
) -> Iterator[str]:
    for entry in system.get_file_info(
        pyarrow.fs.FileSelector(directory, allow_not_found=True)
    ):
        if not entry.is_file and entry.base_name.startswith(("year=", "month=")):
            yield from _list_entries(system, root, entry.path)
        else:
            yield entry.path[len(root) + 1 :]


def _read_footers(
    system: pyarrow.fs.FileSystem, root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for entry in system.get_file_info(
            [f"{root}/{name}" for name in batch["entry"].to_pylist()]
        ):
            file_infos = (
                [entry]
                if entry.is_file
                else system.get_file_info(
                    pyarrow.fs.FileSelector(entry.path, True, True)
                )
            )
            files_by_path = {
                info.path[len(root) + 1 :]: info for info in file_infos if info.is_file
            }
            rows = [
                {
                    "file": relative_path,
                    "bytes": info.size,
                    **_read_footer(system, info.path),
                }
                for relative_path, info in files_by_path.items()
                if not re.search(_HIDDEN_PATH_PATTERN, relative_path)
            ]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(_FOOTER_ARROW_TYPES))


def _read_footer(system: pyarrow.fs.FileSystem, path: str) -> dict:
    with system.open_input_file(path) as stream:
        try:
            footer = pyarrow.parquet.read_metadata(stream)
        except (pa.ArrowInvalid, OSError):
            return {}
    physical_types = {column.path: column.physical_type for column in footer.schema}
    file_schema = StructType(
        [
            _to_spark_field(field, physical_types.get(field.name))
            for field in footer.schema.to_arrow_schema()
        ]
    )
    return {
        "row_count": footer.num_rows,
        "columns": file_schema.names,
        "layout": file_schema.json(),
    }


def _to_spark_field(field: pa.Field, physical_type: str | None) -> StructField:
    if (
        pa.types.is_timestamp(field.type)
        and field.type.unit == "ns"
        and physical_type == "INT64"
    ):
        return StructField(field.name, LongType(), metadata=_NANOSECOND_METADATA)
    return StructField(
        field.name,
        from_arrow_type(field.type, prefer_timestamp_ntz=physical_type != "INT96"),
    )
