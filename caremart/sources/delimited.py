"""CSV reader for intake forms."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from caremart.schemas import TableSpec

RAW_TEXT = "raw_text"


def read_delimited(
    spark: SparkSession, folder: str, spec: TableSpec, line_sep: str = "\n"
) -> DataFrame:
    """Read UTF-8 CSV files with a header and RFC 4180 quoting, preserving values verbatim.

    An unquoted empty field is null and `""` is an empty string. Malformed records are captured
    in the extra `raw_text` column, which is null for all others. Multiline fields make the
    files non-splittable, so parallelism depends on the number of files.
    """
    return spark.read.csv(
        folder,
        schema=spec.schema.add(RAW_TEXT, StringType()),
        header=True,
        enforceSchema=False,
        multiLine=True,
        escape='"',
        # Defaults to NUL, which the parser would then strip from fields containing a quote.
        charToEscapeQuoteEscaping='"',
        # An explicit separator stops the parser from normalizing carriage returns inside fields.
        lineSep=line_sep,
        # By default "" is also read as null, so use a sentinel that no field can match.
        nullValue=uuid4().hex,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=RAW_TEXT,
    )
