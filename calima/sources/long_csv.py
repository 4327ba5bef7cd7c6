"""Long readings as CSV: ``city,ts,variable,value`` in UTF-8, no header, an empty field for null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calima.functions.decimals import DECIMAL_PATTERN, finite_or_null
from calima.sources.tables import LONG_SCHEMA
from calima.sources.warehouse import Warehouse

LONG_COLUMNS = ("city", "ts", "variable", "value")

# Quotes are doubled rather than escaped with a backslash, and whitespace is never trimmed.
_CSV_OPTIONS = {
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark's CSV parser accepts unclosed quotes and non-standard numbers, so lines are validated before parsing.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|)'
_FOUR_FIELDS_PATTERN = rf"\A(?:{_FIELD_PATTERN},){{3}}{_FIELD_PATTERN}\z"
_VALID_VALUE_PATTERN = rf'\A(?:{_FIELD_PATTERN},){{3}}("?)(?:{DECIMAL_PATTERN})?\1\z'


def write_long_csv(
    warehouse: Warehouse, name: str, raw: DataFrame, compression: str = "gzip"
) -> str:
    """Overwrite a CSV directory in the warehouse and return its path.

    Files are compressed by default because every line repeats its city, date and variable.
    Pass ``compression="none"`` for plain text.
    """
    path = warehouse.location(name).path
    writer = raw.select(*LONG_COLUMNS).write.mode("overwrite").options(**_CSV_OPTIONS)
    writer.csv(path, compression=compression, emptyValue="", lineSep="\n")
    return path


def read_long_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_long_csv`, including names with line breaks. Fails on malformed records."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, LONG_SCHEMA, multiLine=True, lineSep="\n", mode="FAILFAST"
    )


def parse_csv_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``line_text`` and return valid lines with their four typed fields, and rejected lines with a ``reason``."""
    text = F.col("line_text")
    last_field = F.btrim(F.substring_index(text, ",", -1), F.lit('"'))
    is_empty_or_finite = (last_field == "") | finite_or_null(
        last_field.try_cast("double")
    ).isNotNull()
    is_valid = text.isNotNull() & text.rlike(_VALID_VALUE_PATTERN) & is_empty_or_finite
    records = lines.filter(is_valid).withColumn(
        "record", F.from_csv(text, LONG_SCHEMA, _CSV_OPTIONS)
    )
    reason = F.when(text.rlike(_FOUR_FIELDS_PATTERN), "bad_value").otherwise(
        "not_four_fields"
    )
    return records.select(*lines.columns, "record.*"), lines.filter(
        ~is_valid
    ).withColumn("reason", reason)
