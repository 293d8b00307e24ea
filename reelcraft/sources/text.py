"""Raw text files as line tables ``(file, line_no, line)``.

A file's bytes are decoded by its byte-order mark: ``FF FE`` means UTF-16
little-endian, ``FE FF`` big-endian, anything else UTF-8 (a leading
``EF BB BF`` is dropped). Lines end at LF, CRLF or a lone CR; a final line
terminator does not add an empty line, an empty file gives no lines.

Each file is one row until it is exploded into lines, so this suits many
modest files (rotated logs) spread over all tasks, not one enormous file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcraft.session import resolve_path

# Line terminators, longest first so CRLF is one break rather than two.
LINE_BREAK_PATTERN = "\r\n|\r|\n"


# One half of a surrogate pair without the other, in hex with a space after each code unit,
# and U+FFFD written the same way.
LONE_SURROGATES = {
    "UTF-16LE": ("[0-9A-F]{2}D[89AB] (?![0-9A-F]{2}D[C-F])|(?<!D[89AB] )[0-9A-F]{2}D[C-F] ", "FDFF "),
    "UTF-16BE": ("D[89AB][0-9A-F]{2} (?!D[C-F])|(?<!D[89AB][0-9A-F]{2} )D[C-F][0-9A-F]{2} ", "FFFD "),
}


def _decode_utf16(content: Column, charset: str) -> Column:
    """Decode whole UTF-16 code units; lone surrogates, which Spark rejects, become U+FFFD."""
    lone, replacement = LONE_SURROGATES[charset]
    units = F.regexp_replace(F.hex(content), "(.{4})", "$1 ")
    mended = F.regexp_replace(units, lone, replacement)
    return F.decode(F.unhex(F.replace(mended, F.lit(" "), F.lit(""))), charset)


def decode_text(content: Column) -> Column:
    """Decode file bytes to text, honouring and removing a byte-order mark.

    Invalid UTF-8 sequences and lone UTF-16 surrogates become U+FFFD rather than
    failing the job, and a UTF-16 file cut off in the middle of a code unit loses
    that odd byte.
    """
    head = F.hex(F.substring(content, 1, 3))
    units = F.floor((F.length(content) - 2) / 2) * 2
    after2 = F.substring(content, F.lit(3), units.cast("int"))
    after3 = F.substring(content, 4, 2147483647)
    return (F.when(head.startswith("FFFE"), _decode_utf16(after2, "UTF-16LE"))
            .when(head.startswith("FEFF"), _decode_utf16(after2, "UTF-16BE"))
            .when(head == "EFBBBF", F.make_valid_utf8(after3.cast("string")))
            .otherwise(F.make_valid_utf8(content.cast("string"))))


def split_lines(text: Column) -> Column:
    """Array of the lines of ``text`` without terminators (see module notes)."""
    parts = F.split(text, LINE_BREAK_PATTERN, -1)
    return F.when(F.element_at(parts, -1) == "",
                  F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def decode_log_files(files: DataFrame, path_col: str = "path",
                     content_col: str = "content") -> DataFrame:
    """Explode a table of files (path, bytes) into ``(file, line_no, line)``."""
    return (files
            .select(F.col(path_col).alias("file"),
                    F.posexplode(split_lines(decode_text(F.col(content_col)))).alias("pos", "line"))
            .select("file", (F.col("pos") + 1).cast("int").alias("line_no"), "line"))


def joined_text(files: DataFrame, path_col: str = "path",
                content_col: str = "content") -> DataFrame:
    """``(file, text)``: decoded text with every terminator normalised to LF."""
    return files.select(
        F.col(path_col).alias("file"),
        F.regexp_replace(decode_text(F.col(content_col)), LINE_BREAK_PATTERN, "\n").alias("text"))


def scan_text(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Read text files under ``path`` (in parallel across files) as line rows."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.option("recursiveFileLookup", "true").load(resolve_path(path))
    return decode_log_files(files, "path", "content")
