"""A folder of raw tables and the derived frames that many jobs share."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeframe.operators.cube import eliminate, table_profile
from cubeframe.session import saved
from cubeframe.sources import metadata as md
from cubeframe.sources.cells import CELL_KEY, current_cells, read_cells
from cubeframe.sources.tables import read_table


class CubeTables:
    """Lazily built frames over one folder of raw tables.

    Only two things here run Spark jobs: ``profile`` is written when first
    used, so that Spark knows its true size in every later join, and
    ``largest_table`` collects a single table ID.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def cells(self) -> DataFrame:
        return read_cells(self.spark, self.tables_dir)

    @cached_property
    def current(self) -> DataFrame:
        return current_cells(self.cells)

    @cached_property
    def profile(self) -> DataFrame:
        return saved(table_profile(self.cells), "profile")

    @cached_property
    def replies(self) -> DataFrame:
        return md.latest_valid_replies(self.table("cube_meta"))

    @cached_property
    def dimensions(self) -> DataFrame:
        return md.describe_dimensions(self.replies)

    @cached_property
    def members(self) -> DataFrame:
        return md.metadata_members(self.replies)

    def time_members(self, lang: str = "en") -> DataFrame:
        """Members of each table's time variable (the variable coded ``time``)."""
        return (self.members.filter((F.col("lang") == lang) & (F.col("dim") == "time"))
                .select("table_id", "code", "ordinal"))

    def largest_table(self, using: tuple[str, ...]) -> str:
        """The table using every listed dimension with the most current cells.

        Ties go to the smallest table ID.  Returns one ID to the driver.
        """
        prof = self.profile
        cond = F.lit(True)
        for d in using:
            cond = cond & F.col(f"uses_{d}")
        eligible = prof.filter(cond).select("table_id")
        # Current cells are exactly the distinct coordinates, so a hash
        # distinct counts them without computing each cell's latest version.
        counts = (self.cells.join(eligible, "table_id", "left_semi").select(*CELL_KEY).distinct()
                  .groupBy("table_id").count())
        row = counts.orderBy(F.col("count").desc(), "table_id").select("table_id").first()
        if row is None:
            raise ValueError(f"no table uses {', '.join(using)}")
        return row[0]

    def table_cells(self, table_id: str) -> tuple[DataFrame, DataFrame]:
        """Current cells and profile of one table; the ID filter reaches the scan."""
        cells = self.cells.filter(F.col("table_id") == table_id)
        return current_cells(cells), table_profile(cells)

    def long_frame(self, table_id: str, keep: tuple[str, ...]) -> DataFrame:
        """One table with every dimension but ``keep`` (and time) eliminated."""
        cells = self.cells.filter(F.col("table_id") == table_id)
        return eliminate(cells, self.profile, keep=list(keep)).drop("table_id")
