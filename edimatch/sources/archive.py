r"""Text archive: delimited files that give back exactly the rows that were written.

The files are CSV with a header line and every value quoted. Line breaks, backslashes
and NULL, on which CSV readers disagree, are spelt out: ``\n`` and ``\r`` are line
breaks, ``\x5C`` is a backslash and ``\N`` is NULL. Each row is therefore one line.
The files are packed with gzip, as such text takes several times the room that its
content needs. A packed file is read by one task, so its number of rows is limited
and more rows make more files.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edimatch.sources import sinks

NULL_TEXT = r"\N"
# Character and its spelling. The backslash comes first, as the other spellings contain one.
SPELLED = (("\\", r"\x5C"), ("\n", r"\n"), ("\r", r"\r"))
CSV = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n"}
ROWS_PER_FILE = 1_000_000
TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _to_text(column: str, dtype: str) -> Column:
    value = F.date_format(column, TIMESTAMP_TEXT) if dtype == "timestamp" else F.col(column).cast("string")
    spelled = reduce(lambda text, pair: F.replace(text, F.lit(pair[0]), F.lit(pair[1])), SPELLED, value)
    return F.coalesce(spelled, F.lit(NULL_TEXT)).alias(column)


def _from_text(column: str, dtype: str) -> Column:
    written = F.coalesce(F.col(column), F.lit(""))  # the reader takes an empty value for NULL
    value = reduce(lambda text, pair: F.replace(text, F.lit(pair[1]), F.lit(pair[0])), reversed(SPELLED), written)
    return F.when(written != NULL_TEXT, value).cast(dtype).alias(column)


def archive(df: DataFrame, folder: str, by: str, then: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a new version of the archive in ``folder``, one sub-folder per value of ``by``.

    Returns the rows as read back from the files. ``by`` must not be text. Each task writes a
    range of ``by`` and ``then``, so there are few files and a large value of ``by`` is shared out.
    """
    types = {name: dtype for name, dtype in df.dtypes if name != by}
    path = sinks.next_version(df.sparkSession, folder)
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(tasks, by, *then).select(*[_to_text(c, t) for c, t in types.items()], by)
     .write.partitionBy(by).options(**CSV, quoteAll=True, emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                                    compression="gzip", maxRecordsPerFile=ROWS_PER_FILE).csv(path))
    layout = ", ".join([f"`{c}` string" for c in types] + [f"`{by}` {dict(df.dtypes)[by]}"])
    files = df.sparkSession.read.schema(layout).options(**CSV).csv(path)
    return files.select(*[_from_text(c, t) for c, t in types.items()], by)
