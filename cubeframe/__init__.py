"""cubeframe: statistical cubes on Spark.

A cube is a fact table of cells (one string column per dimension plus a
numeric measure) together with metadata that names and orders the members
of each dimension.  Every operator in this package takes and returns Spark
DataFrames built from built-in expressions, so Catalyst plans the work and
Spark distributes it.
"""

from cubeframe.sources.cells import DIMS, CELL_KEY, current_cells

__all__ = ["DIMS", "CELL_KEY", "current_cells"]
