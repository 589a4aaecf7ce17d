"""Load Han character readings from the text files of Unicode's Unihan database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkready.functions.folding import FoldTable, fold_to_ascii

# Lowest possible rule number, so rules agreed by the parties take precedence in a union.
_RULE_NO = -(2**63)


def read_han_readings(spark: SparkSession, path: str) -> DataFrame:
    """Load each character's first Mandarin reading from `Unihan_Readings.txt` as a spelling rule.

    Tone marks are stripped, and a trailing space makes each reading a separate word. Readings are
    revised occasionally, so both parties must use the same version of the file.
    """
    entries = spark.read.csv(
        str(path), "code STRING, field STRING, value STRING", sep="\t"
    )
    utf32 = F.unhex(F.lpad(F.substr("code", F.lit(3)), 8, "0"))
    reading = fold_to_ascii(F.substring_index("value", " ", 1), FoldTable.latin())
    return entries.filter(
        r"field = 'kMandarin' AND code RLIKE r'\AU\+[0-9A-F]{4,5}\z'"
    ).select(
        F.lit(_RULE_NO).alias("rule_no"),
        F.decode(utf32, "UTF-32").alias("letters"),
        F.lit(False).alias("word_end"),
        F.concat(reading, F.lit(" ")).alias("ascii_text"),
    )
