"""CSV files as the raw feed delivers them.

Writing: a header row; fields holding a comma, quote or line break are
quoted with ``"`` and inner quotes doubled; surrounding blanks are kept;
NULL is an empty unquoted field and an empty text is ``""``; timestamps
keep microseconds; doubles are written in their shortest round-trip form,
so they read back exactly.

Reading: every column is first read as text by header name, the missing
tokens (``NA``, ``N/A``, ``null``, ``NaN`` and empty) become NULL, and only
then is each column cast to its declared type, so one stray token cannot
turn a numeric column into text. Without a declared schema, ``infer_types``
finds each column's type from all its values, missing tokens left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ledgerlens.sources.tables import raw_schema

MISSING_TOKENS = ("NA", "N/A", "null", "NaN")
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# A null marker no field can hold, so only an empty unquoted field reads as
# NULL and a quoted empty field stays an empty text.
NO_TOKEN = "\u0000"
#: Rows of a written file at most. A file with quoted line breaks is read by one task.
ROWS_PER_FILE = 250_000


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as header CSV part files of bounded length under ``path``."""
    (
        df.write.mode(mode)
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


def _cast(c: Column, field: StructField) -> Column:
    if isinstance(field.dataType, TimestampNTZType):
        return F.to_timestamp_ntz(c, F.lit(TIMESTAMP_FORMAT))
    if isinstance(field.dataType, TimestampType):
        return F.to_timestamp(c, TIMESTAMP_FORMAT)
    return c.cast(field.dataType)


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType,
    *,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    multi_line: bool = False,
) -> DataFrame:
    """Read header CSV files by column name and cast to ``schema``.

    ``multi_line`` is needed when quoted fields may hold line breaks; it
    stops Spark from splitting a file, so keep files many and small then.
    """
    text_schema = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    raw = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("nullValue", NO_TOKEN)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", False)
        .schema(text_schema)
        .csv(path)
    )
    tokens = list(missing_tokens)

    def clean(name: str) -> Column:
        c = F.col(name)
        return F.when(~c.isin(*tokens), c) if tokens else c

    return raw.select(*[_cast(clean(f.name), f).alias(f.name) for f in schema.fields])


WHOLE_NUMBER = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?(([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|Infinity|inf)$"


def infer_types(text: DataFrame) -> StructType:
    """The narrowest type that holds every non-NULL value of each text column.

    ``bigint`` for whole numbers, else ``double`` for numbers, else ``boolean``
    for true and false in any case, else ``string``; ``double`` for a column
    without values. All rows are read, in one aggregate.
    """
    kinds = {
        "bigint": lambda c: F.when(c.isNotNull(), c.rlike(WHOLE_NUMBER) & c.try_cast("bigint").isNotNull()),
        "double": lambda c: c.rlike(NUMBER),
        "boolean": lambda c: F.lower(c).isin("true", "false"),
    }
    fits = text.agg(
        *[
            F.coalesce(F.bool_and(fit(F.col(f"`{c}`"))), F.lit(kind == "double")).alias(f"{kind}_{i}")
            for i, c in enumerate(text.columns)
            for kind, fit in kinds.items()
        ]
    ).first()
    types = {"bigint": LongType(), "double": DoubleType(), "boolean": BooleanType()}
    return StructType(
        [
            StructField(c, next((types[kind] for kind in kinds if fits[f"{kind}_{i}"]), StringType()))
            for i, c in enumerate(text.columns)
        ]
    )


def load_csv(
    spark: SparkSession, path: str, schema: StructType | None = None, *, multi_line: bool = False
) -> DataFrame:
    """One raw dataset from CSV, typed by ``schema`` or by its own values.

    Without a schema, empty fields count as missing, quoted or not.
    """
    if schema is not None:
        return read_csv(spark, path, schema, multi_line=multi_line)
    header = spark.read.options(header=True, quote='"', escape='"', multiLine=multi_line).csv(path).columns
    names = StructType([StructField(c, StringType()) for c in header])
    text = read_csv(spark, path, names, missing_tokens=(*MISSING_TOKENS, ""), multi_line=multi_line)
    return text.select(*[_cast(F.col(f"`{f.name}`"), f).alias(f.name) for f in infer_types(text)])


# File names of the five raw CSV feeds under one landing prefix, per table.
CSV_FEED_FILES = {
    "customer_profiles": "customer_profiles.csv",
    "bureau_records": "credit_bureau_data.csv",
    "credit_applications": "credit_applications.csv",
    "model_predictions": "model_predictions.csv",
    "card_transactions": "transaction_data.csv",
}


def load_csv_datasets(
    spark: SparkSession, prefix: str, *, multi_line: bool = False
) -> dict[str, DataFrame]:
    """The five raw CSV feeds under ``prefix`` (any Hadoop URI), typed.

    Each feed is read by header name with its declared schema; a missing
    or unreadable feed fails here, before any other work is planned.
    """
    base = prefix.rstrip("/")
    return {
        table: load_csv(spark, f"{base}/{name}", raw_schema(table), multi_line=multi_line)
        for table, name in CSV_FEED_FILES.items()
    }
