"""Cells of decoded documents, whatever dimensions they have.

JSON-stat replies and PX files both hold their cells as one flat list in which
the last dimension varies fastest.  A decoded document has

- ``dims``: per dimension its code, ``size``, ``stride`` (the product of the
  later sizes) and parallel lists of member codes and labels;
- ``entries``: the list's positions with their values.

The members of a cell follow from its position by division, inside the row of
its document, so neither joins nor copies of the member lists are needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMS_TYPE = "array<struct<dim: string, size: long, stride: long, codes: array<string>, labels: array<string>>>"


def with_strides(dims: str) -> F.Column:
    """``dims`` from an array of structs ``dim, size, codes, labels``."""
    return F.expr(f"""transform({dims}, (d, k) -> named_struct(
        'dim', d.dim, 'size', d.size,
        'stride', aggregate(slice({dims}, k + 2, size({dims})), 1L, (product, later) -> product * later.size),
        'codes', d.codes, 'labels', d.labels))""")


def cell_count(documents: DataFrame) -> int:
    """Cells of all documents, without making a row of any."""
    return documents.agg(F.sum(F.size("entries"))).first()[0] or 0


def member_of(dim: str, member: str) -> str:
    """SQL for a cell's code or label (``member``) in ``dim``, from its ``pos``.

    It has no lambda, so Spark compiles it; cells are many more than documents.
    """
    at = f"int((pos div {dim}.stride) % {dim}.size)"
    code = f"get({dim}.codes, {at})"
    return code if member == "code" else f"coalesce(get({dim}.labels, {at}), {code})"


def member_rows(documents: DataFrame, *columns: str) -> DataFrame:
    """One row per document, cell and dimension: ``columns, pos, dim, code, label, value``."""
    return (documents.select(*columns, "dims", F.explode("entries").alias("entry"))
            .select(*columns, "entry.pos", "entry.value", F.explode("dims").alias("d"))
            .select(*columns, "pos", "d.dim", F.expr(member_of("d", "code")).alias("code"),
                    F.expr(member_of("d", "label")).alias("label"), "value"))


def cell_rows(documents: DataFrame, *columns: str) -> DataFrame:
    """One row per document and cell: ``columns, pos, dims, codes, labels, value``.

    ``dims``, ``codes`` and ``labels`` are parallel lists; a member without a
    label shows its code.
    """
    cells = F.expr("""transform(entries, e -> named_struct(
        'pos', e.pos, 'value', e.value,
        'codes', transform(dims, d -> get(d.codes, int((e.pos div d.stride) % d.size))),
        'labels', transform(dims, d -> coalesce(get(d.labels, int((e.pos div d.stride) % d.size)),
                                                get(d.codes, int((e.pos div d.stride) % d.size))))))""")
    return (documents.select(*columns, F.col("dims.dim").alias("dims"), F.explode(cells).alias("cell"))
            .select(*columns, "cell.pos", "dims", "cell.codes", "cell.labels", "cell.value"))
