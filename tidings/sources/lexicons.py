"""Reading lexicon files.

Abbreviation lists are headerless two-column CSV files. Each file is read
whole (lexicons are small and fixed) and cut into numbered lines, giving the
``(lexicon, line_no, line)`` layout that ``tidings.operators.lexicons`` parses;
line numbers are what decides which line wins for a repeated key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_csv_lines(spark: SparkSession, files: Mapping[str, str]) -> DataFrame:
    """``{lexicon name: CSV path}`` to one row per line, numbered from 1.

    Line breaks are ``\\n``; a carriage return before it stays in the line (the
    parser drops it). A final line break does not start an empty line.
    """
    frames = []
    for name, path in files.items():
        whole = spark.read.text(path, wholetext=True)
        pieces = F.split(F.col("value"), "\n", -1)
        lines = whole.select(
            F.size(pieces).alias("n"),
            F.col("value").endswith("\n").alias("ends_with_break"),
            F.posexplode(pieces).alias("pos", "line"),
        )
        kept = lines.where(~(F.col("ends_with_break") & (F.col("pos") == F.col("n") - 1)))
        frames.append(
            kept.select(F.lit(name).alias("lexicon"), (F.col("pos") + 1).cast("int").alias("line_no"), "line")
        )
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result
