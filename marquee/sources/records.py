"""JSON records for the front end: written losslessly, read back with a schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.storage import cut

CORRUPT = "_corrupt_record"


def export_records(df: DataFrame, path: str) -> None:
    """Write one JSON object per row; null fields written as JSON null, not omitted.

    Strings keep Unicode and blanks; BIGINT ids are JSON integers (exact above 2^53).
    """
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def import_records(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """(records, rejects) read with ``schema``, never inferring types.

    A record that does not fit the schema (wrong type, broken JSON) lands in
    ``rejects`` as its raw text instead of becoming a row of nulls.
    """
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType(), True)])
    raw = (
        spark.read.schema(with_corrupt)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .json(path)
    )
    # Spark refuses queries that read only the corrupt-record column of a raw
    # JSON scan (a count after the split would); parse once into a written table
    raw = cut(raw, "imported_records")
    records = raw.where(F.col(CORRUPT).isNull()).select(*schema.fieldNames())
    rejects = raw.where(F.col(CORRUPT).isNotNull()).select(CORRUPT)
    return records, rejects


def json_lines(df: DataFrame, column: str = "value") -> DataFrame:
    """One JSON text per row of ``df`` (all columns), nulls kept."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias(column))
