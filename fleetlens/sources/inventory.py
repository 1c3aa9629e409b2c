"""Inventory CSV files, given one row per physical line, to host records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import WHITE_SPACE

# One CSV field per match, with the separator after it: a double-quoted field
# (with "" escapes) or plain text.  The end of the line gives one more, empty field.
# The possessive quantifiers keep long fields from overflowing the matcher's stack.
CSV_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*)(?:,|$)'


def csv_fields(text: Column) -> Column:
    """Split a line on commas, honouring double quotes; quotes are removed."""
    raw = F.regexp_extract_all(text, F.lit(CSV_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


def inventory_records(inventory_lines: DataFrame, columns: list[str]) -> DataFrame:
    """One row per inventory record: ``file, line_no`` and the named columns.

    Comments run from the first '#' to the end of the line; blank lines are
    skipped; the first remaining line of each file is its header and names the
    columns, so files may order them differently.  Values are kept exactly as
    written (no trimming, case kept); a column missing from a file's header is
    null in that file's records.
    """
    lines = (
        inventory_lines.select(
            "file", "line_no", F.substring_index("text", "#", 1).alias("text")
        ).where(F.trim("text") != "")
    )
    header = csv_fields(F.min_by("text", "line_no"))
    headers = lines.groupBy("file").agg(
        F.min("line_no").alias("header_line"),
        *[F.array_position(header, c).alias(f"_pos_{c}") for c in columns],
    )
    records = lines.join(headers, "file").where(F.col("line_no") > F.col("header_line"))
    fields = csv_fields(F.col("text"))

    def value(c: str) -> Column:
        pos = F.col(f"_pos_{c}").cast("int")
        return F.when(pos > 0, F.try_element_at(fields, pos))

    return records.select("file", "line_no", *[value(c).alias(c) for c in columns])


def load_inventory(inventory_lines: DataFrame, column: str = "hostname") -> DataFrame:
    """One row per inventory record: ``file, line_no, hostname``.

    The host name is the header-named ``column``; records without a name are
    dropped (see ``inventory_records`` for the line format).
    """
    return (
        inventory_records(inventory_lines, [column])
        .select("file", "line_no", F.col(column).alias("hostname"))
        .where(F.col("hostname").isNotNull() & (F.col("hostname") != ""))
    )


def host_roles(inventory_lines: DataFrame) -> DataFrame:
    """``hostname, role``: one row per listed host.

    A host listed more than once takes the smallest non-empty role among its
    records (null if none names one), so repeated lines never duplicate it.
    """
    records = inventory_records(inventory_lines, ["hostname", "role"]).where(
        F.col("hostname").isNotNull() & (F.col("hostname") != ""))
    role = F.when(F.col("role") != "", F.col("role"))
    return records.groupBy("hostname").agg(F.min(role).alias("role"))


def host_owners(inventory_lines: DataFrame) -> DataFrame:
    """``host, owner``: the distinct owners named in the records of each listed host.

    White space around an owner doesn't count, and empty owners are left out.
    """
    owner = F.regexp_replace("owner", r"^\s+|\s+$", "")
    return inventory_records(inventory_lines, ["hostname", "owner"]).select(
        F.col("hostname").alias("host"), owner.alias("owner")).where(
        (F.col("host") != "") & (F.col("owner") != "")).distinct()


def host_racks(inventory_lines: DataFrame) -> DataFrame:
    """``host, rack``: the distinct racks named in the records of each listed host.

    White space around a rack doesn't count; a record without one gives null.
    """
    rack = F.btrim("rack", F.lit(WHITE_SPACE))
    return inventory_records(inventory_lines, ["hostname", "rack"]).where("hostname != ''").select(
        F.col("hostname").alias("host"), F.when(rack != "", rack).alias("rack")).distinct()
