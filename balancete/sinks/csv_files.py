"""Semicolon-delimited CSV exports."""

from pyspark.sql import DataFrame

# UTF-8, semicolon-delimited, with a header row. Quotes inside quoted fields are escaped by doubling.
DIALECT = {"sep": ";", "header": True, "quote": '"', "escape": '"', "encoding": "UTF-8"}
LINE_END = "\n"

# Compressed and multiline CSV files are not splittable, so each is read back by a single task.
ROWS_PER_FILE = 1_000_000


def write_csv(
    df: DataFrame, path: str, compressed: bool = False, compact: bool = False
) -> None:
    """Write CSV part files to a new directory without trimming whitespace. File names follow the row order of `df`.

    Compression favours speed, unless `compact` is set to produce smaller files.
    """
    df.write.options(
        **DIALECT,
        compression="gzip" if compressed else "none",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        lineSep=LINE_END,
        maxRecordsPerFile=ROWS_PER_FILE,
    ).option(
        "zlib.compress.level", "DEFAULT_COMPRESSION" if compact else "BEST_SPEED"
    ).csv(
        path
    )
