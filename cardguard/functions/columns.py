"""Referring to columns by their exact name.

Generated feature names may hold dots or spaces (``id_32_24.0``); a plain
``F.col`` would read a dot as a struct field, so names are quoted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(name: str) -> Column:
    """The column with exactly this name."""
    return F.col("`" + name.replace("`", "``") + "`")
