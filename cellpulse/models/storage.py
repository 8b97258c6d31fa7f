"""Model persistence. Each table is stored in a model folder as `<name>.parquet` or `<name>.json`."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cellpulse.sources import files, schemas
from cellpulse.sources.lookup import LookupTable
from cellpulse.sources.tables import Source, table_source

FORMATS = ("parquet", "json")

_VALID_VALUE_PREDICATES = {
    "string": "{} IS NOT NULL",
    "double": "abs({}) < double('inf')",
}


class ModelError(ValueError):
    """Raised for a missing or invalid model at load time, before any posts are read."""


def load_model_tables(
    spark: SparkSession, folders: Mapping[str, str]
) -> list[LookupTable]:
    """Eagerly load and validate each named table from its folder, in parallel.

    Raises `ModelError` for a missing or malformed file, or a null, NaN or infinite value.
    """
    with ThreadPoolExecutor(len(folders)) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(_load_table), spark, folder, name
            )
            for name, folder in folders.items()
        ]
    return [future.result() for future in futures]


def save_model_table(
    df: DataFrame, folder: str, name: str, format: str = "parquet"
) -> None:
    """Write a model table. Fails if it exists, since running jobs may be reading the old model."""
    df.write.format(format).save(table_source(folder, name, format).path)


def require_unique(df: DataFrame, name: str, *keys: str) -> None:
    """Raise `ModelError` if the table `name` has duplicate values for `keys`."""
    duplicate_key = (
        df.groupBy(*keys).count().filter(col("count") > 1).select(*keys).head()
    )
    if duplicate_key:
        raise ModelError(f"{name} has more than one row for {duplicate_key.asDict()}")


def _load_table(spark: SparkSession, folder: str, name: str) -> LookupTable:
    source = _find_table_source(spark, folder, name)
    schema = schemas.SCHEMAS_BY_TABLE[name]
    try:
        df = spark.read.load(source.path, source.format, schema, mode="FAILFAST")
        is_valid = " AND ".join(
            _VALID_VALUE_PREDICATES[dtype].format(column) for column, dtype in df.dtypes
        )
        table = LookupTable(
            df.filter(f"if({is_valid}, true, raise_error('a value is missing'))")
        )
        table.measure()
    except (PySparkException, Py4JJavaError) as error:
        raise ModelError(
            f"{source.path} is not a readable table of ({schema}) with finite values in every row"
        ) from error
    return table


def _find_table_source(spark: SparkSession, folder: str, name: str) -> Source:
    for source in (table_source(folder, name, format) for format in FORMATS):
        if files.exists(spark, source.path):
            return source
    raise ModelError(f"{folder} has neither {name}.parquet nor {name}.json")
