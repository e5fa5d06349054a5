"""Operators over the cells of saved replies and PX releases.

A document's cell has ``dims`` and ``codes``, parallel lists, so that one table
can hold cells of cubes with any dimensions.  Where the dimensions decide the
columns, their names are collected; cells never are.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cubeframe.functions import formatting as fmt
from cubeframe.operators.audit import infer_types
from cubeframe.session import dealt
from cubeframe.sources.cells import DIMS
from cubeframe.sources.positions import cell_count, member_of

TOTAL = "T"


def code_of(dim: str, shown: str = "codes") -> Column:
    """A cell's code (or label) in one dimension, null if it lacks it."""
    return F.get(F.col(shown), (F.array_position("dims", dim) - 1).cast("int"))


def dimension_columns(documents: DataFrame, *columns: str, by_code: Collection[str] = ()) -> tuple[DataFrame, list[str]]:
    """Cells of decoded documents, ``columns, pos, value`` and a column for every
    dimension that any of them has.

    Columns show labels, or codes for the dimensions in ``by_code``.  Returns
    the columns' names as well, sorted.  As many dimensions as columns of a
    pivot are allowed.  Each document looks up its dimensions once, not once for
    every cell.
    """
    most = int(documents.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    found = (documents.filter(F.size("entries") > 0).select(F.explode("dims.dim").alias("dim")).distinct()
             .orderBy("dim").limit(most + 1))
    names = [row["dim"] for row in found.collect()]
    if len(names) > most:
        raise ValueError(f"more dimensions than spark.sql.pivotMaxValues allows ({most})")
    own = [F.get("dims", (F.array_position("dims.dim", name) - 1).cast("int")).alias(f"_dim{i}") for i, name in enumerate(names)]
    cells = (documents.select(*columns, "entries", *own)
             .select(*columns, *[f"_dim{i}" for i in range(len(names))], F.explode("entries").alias("_entry"))
             .withColumns({"pos": F.col("_entry.pos"), "value": F.col("_entry.value")}))
    wide = [F.expr(member_of(f"_dim{i}", "code" if name in by_code else "label")).alias(name) for i, name in enumerate(names)]
    return cells.select(*columns, "pos", *wide, "value"), names


def typed(table: DataFrame, columns: Sequence[str], text: Collection[str] = ()) -> DataFrame:
    """Cast text columns to the type that all their values have.

    ``''`` and ``'NA'`` become null.  Columns in ``text`` stay text.
    """
    kinds = {row["column"]: row["type"] for row in infer_types(
        table.withColumn("table_id", F.lit("")), columns).collect()}  # one row per column

    def cast(name: str) -> Column:
        value = F.col(f"`{name}`")
        value = F.when(~value.isin("", "NA"), value)
        return value if name in text else value.try_cast(kinds.get(name, "string"))

    return table.withColumns({name: cast(name) for name in columns})


def newest_cells(cells: DataFrame, rows: int | None = None) -> DataFrame:
    """One row per cell of every cube, from the newest document that holds it.

    ``cells`` has ``source, doc_id, moment, table_id, dims, codes, value``;
    documents may list dimensions in any order.  Ties take the greatest value,
    nulls last.  ``n_docs`` counts the documents with the cell, ``n_values``
    their distinct values, null as one.  All three aggregates group by the cell
    first, so rows are shuffled once.  ``rows`` is the number of cells, if known.
    """
    pairs = F.array_sort(F.arrays_zip("dims", "codes"))
    cell = ["table_id", "dims", "codes"]
    keyed = dealt(cells.withColumn("pairs", pairs)
                  .withColumns({"dims": F.col("pairs.dims"), "codes": F.col("pairs.codes")}), *cell, rows=rows)
    newest = F.max(F.struct("moment", "value")).alias("newest")
    held = keyed.groupBy(*cell, "source", "doc_id").agg(newest)
    values = held.groupBy(*cell, F.col("newest.value").alias("value")).agg(F.max("newest").alias("newest"), F.count("*").alias("n"))
    return (values.groupBy(*cell).agg(F.max("newest").alias("newest"), F.sum("n").alias("n_docs"), F.count("*").alias("n_values"))
            .select(*cell, "newest.value", F.col("newest.moment").alias("published"), "n_docs", "n_values"))


def as_published(cells: DataFrame, facts: DataFrame) -> DataFrame:
    """Add ``expected`` to published cells: the fact table's value at ``moment``.

    That is the value last loaded by then, the greatest of several loaded at
    once, or 0 where nothing had been loaded.  Facts and published cells of one
    coordinate are sorted by time together, and each cell looks back to the
    last fact before it, so no version meets any document that it isn't for.
    """
    key = ["table_id", *DIMS, "time"]
    version = F.struct("value").alias("version")
    loaded = facts.join(cells.select("table_id").distinct(), "table_id", "left_semi").select(
        *key, F.col("loaded_at").alias("at"), version, F.lit(None).cast("string").alias("source"),
        F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("double").alias("published"))
    asked = cells.select(*key, F.col("moment").alias("at"), F.lit(None).cast("struct<value: double>").alias("version"),
                         "source", "doc_id", F.col("value").alias("published"))
    past = (Window.partitionBy(*key).orderBy("at", F.col("source").isNotNull(), F.col("version.value").asc_nulls_first())
            .rowsBetween(Window.unboundedPreceding, 0))
    seen = loaded.unionByName(asked).withColumn("last", F.last("version", ignorenulls=True).over(past))
    expected = F.when(F.col("last").isNull(), 0.0).otherwise(F.col("last.value"))
    return seen.filter("source IS NOT NULL").select("source", "doc_id", *key, "published", expected.alias("expected"))


def file_tables(files: DataFrame, digits: int = 7) -> DataFrame:
    """Every decoded PX file as a formatted table, ``file_id, table_id, row_no,
    col_no, row_label, col_labels, cell``.

    Rows are the members of the first stub dimension, columns the combinations
    of heading members, both in the file's order.  Further stub dimensions are
    eliminated: only the total counts if there is one, else all members are
    added.  A column shares one number of decimals.  A file's cells stay in one
    task, and the tasks are as many as all cells ask for.
    """
    files = dealt(files, "file_id", rows=cell_count(files))
    one = "named_struct('size', 1L, 'stride', 1L, 'labels', CAST(array(NULL) AS array<string>))"
    at = "int((e.pos div d.stride) % d.size)"
    place = F.expr(f"""transform(filter(entries, e -> forall(slice(dims, 2, greatest(n_stub - 1, 0)),
            d -> NOT array_contains(d.codes, '{TOTAL}') OR get(d.codes, {at}) = '{TOTAL}')),
        e -> named_struct('row_no', e.pos div first.stride % first.size + 1, 'col_no', e.pos % columns + 1, 'value', e.value,
            'row_label', get(first.labels, int(e.pos div first.stride % first.size)),
            'col_labels', transform(heading, d -> coalesce(get(d.labels, {at}), get(d.codes, {at})))))""")
    cells = (files.withColumn("heading", F.expr("slice(dims, n_stub + 1, size(dims))"))
             .withColumn("columns", F.expr("aggregate(heading, 1L, (product, d) -> product * d.size)"))
             .withColumn("first", F.expr(f"""IF(n_stub = 0, {one}, named_struct('size', dims[0].size, 'stride', dims[0].stride,
                 'labels', transform(dims[0].codes, (c, i) -> coalesce(get(dims[0].labels, i), c))))"""))
             .select("file_id", "table_id", F.explode(place).alias("cell")).select("file_id", "table_id", "cell.*"))
    table = cells.groupBy("file_id", "table_id", "row_no", "col_no").agg(
        F.sum("value").alias("value"), F.first("row_label").alias("row_label"), F.first("col_labels").alias("col_labels"))
    decimals = F.max(fmt.significant_decimals(F.col("value"), digits)).over(Window.partitionBy("file_id", "col_no"))
    value = F.col("value")
    text = fmt.replace_missing(value, fmt.replace_zero(value, fmt.format_fixed(value, F.col("decimals"))))
    return table.withColumn("decimals", F.coalesce(decimals, F.lit(0))).select(
        "file_id", "table_id", "row_no", "col_no", "row_label", "col_labels", text.alias("cell"))
