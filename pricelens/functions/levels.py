"""Region levels: 0 national, 1 province, 2 regency or city."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

NATIONAL_NAME = "Semua Provinsi"


def is_national(level: Column | str = "level", name: Column | str = "name") -> Column:
    """One rule for national rows: level 0, or a name containing ``Semua Provinsi``.

    A null level is regional unless the name says otherwise.
    """
    lv = F.col(level) if isinstance(level, str) else level
    nm = F.col(name) if isinstance(name, str) else name
    return F.coalesce(lv == 0, F.lit(False)) | F.coalesce(nm.contains(NATIONAL_NAME), F.lit(False))


def wide_row_level(level: Column | str = "level") -> Column:
    """A wide row's level: the smallest non-null level among its cells, which may disagree."""
    lv = F.col(level) if isinstance(level, str) else level
    return F.min(lv).over(Window.partitionBy("dataset_id", "row_order"))
