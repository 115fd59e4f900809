"""ZIP-list criteria: membership (IN) and non-membership (NOT IN) as joins.

Entries are compared exactly: no trimming or padding, so '501' never matches
'00501'. Membership is a left-semi join, so repeated list entries never
multiply rows. Non-membership has SQL ``NOT IN`` semantics: rows with a NULL
ZIP drop out, and a list holding NULL keeps nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendlist.operators.sizing import DEFAULT_BROADCAST_ROWS, bounded_count, maybe_broadcast

# Longest entry kept from an uploaded list (the upload column is VARCHAR(10)).
MAX_ZIP_LENGTH = 10


class EmptyZipList(ValueError):
    """The cleaned ZIP list has no entries; a request using it must fail, not match nobody."""


def usable_zip(code: Column) -> Column:
    """True for codes that a cleaned list keeps: not NULL, not blank, at most 10 characters."""
    return code.isNotNull() & (F.trim(code) != F.lit("")) & (F.char_length(code) <= MAX_ZIP_LENGTH)


def clean_zip_list(raw: DataFrame, column: str = "zip_code", keys: tuple[str, ...] = ()) -> DataFrame:
    """Distinct usable entries: not NULL, not blank, at most 10 characters, kept exactly as stored.

    ``keys`` name the columns that tell several lists in one table apart.
    """
    z = F.col(column)
    return (
        raw.select(*keys, z.alias("zip_code"))
        .filter(usable_zip(z))
        .distinct()
    )


@dataclass
class ZipList:
    """A cleaned ZIP list, loaded once per request and shared by every channel."""

    df: DataFrame
    rows: int
    broadcast_limit: int = DEFAULT_BROADCAST_ROWS
    has_null: bool = False

    @classmethod
    def load(cls, raw: DataFrame, broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> "ZipList":
        """Clean, cache and size the list; an empty list raises :class:`EmptyZipList`."""
        cleaned = clean_zip_list(raw).persist(StorageLevel.MEMORY_AND_DISK)
        rows = bounded_count(cleaned, broadcast_limit)
        if rows == 0:
            cleaned.unpersist()
            raise EmptyZipList("the cleaned ZIP list is empty")
        return cls(cleaned, rows, broadcast_limit)

    def lookup(self) -> DataFrame:
        side = self.df.select(F.col("zip_code").alias("_list_zip"))
        return maybe_broadcast(side, self.rows, self.broadcast_limit)

    def release(self) -> None:
        self.df.unpersist()


def zip_include(df: DataFrame, zip_col: str, zips: ZipList) -> DataFrame:
    """Rows whose ZIP equals a list entry; NULL ZIPs drop out."""
    side = zips.lookup()
    return df.join(side, df[zip_col] == side["_list_zip"], "left_semi")


def zip_exclude(df: DataFrame, zip_col: str, zips: ZipList) -> DataFrame:
    """Rows whose ZIP is not NULL and equals no list entry (SQL NOT IN)."""
    if zips.has_null:
        return df.filter(F.lit(False))
    side = zips.lookup()
    kept = df.filter(df[zip_col].isNotNull())
    return kept.join(side, kept[zip_col] == side["_list_zip"], "left_anti")
