"""Helpers shared by the corpus operators: stored intermediate tables and row keys."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.session import work_dir

#: A document's words: runs of anything but blanks and the ASCII line and tab characters.
#: ``bytes.split()`` without arguments splits on exactly these separators.
SEPARATORS = " \t\n\x0b\x0c\r"


def stored(df: DataFrame, compression: str = "snappy", rows_per_file: int = 0) -> DataFrame:
    """Writes the frame to a fresh folder in the shared work folder and reads it back.

    Cuts the lineage at a table every executor can read, so a lost executor costs
    a re-read, not a recomputation. Readers load thousands of rows of a file at once;
    ``rows_per_file`` bounds that for very large rows (0: no bound).
    """
    path = f"{work_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column | str) -> Column:
    """Lower-cases A-Z only; other letters keep their case."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
