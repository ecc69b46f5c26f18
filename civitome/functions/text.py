"""Text expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def snake_case(header: Column) -> Column:
    """Convert a file header to a snake_case column name: ``WAL-MART`` becomes ``wal_mart``."""
    return F.btrim(F.regexp_replace(F.lower(header), "[^a-z0-9]+", "_"), F.lit("_"))


def normalise_text(text: Column | str) -> Column:
    """Lowercase text and trim surrounding spaces."""
    return F.lower(F.trim(text))


def compose_accents(text: Column) -> Column:
    """Normalise text to Unicode NFC in the JVM, using the ICU library bundled with Spark.

    Text with no characters above U+02FF is already in NFC and skips the call.
    """
    composed = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    return F.when(text.rlike(r"[^\x{0}-\x{2FF}]"), composed).otherwise(text)


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-mm-dd`` date, returning null for other formats or invalid dates."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )
