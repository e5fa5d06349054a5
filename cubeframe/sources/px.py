"""PX files split into keyword and value pairs.

A record ends at a ``;`` outside double quotes, or at a ``;`` that ends a
line even when a stray quote is still open, so one malformed value cannot
swallow the records after it.  The keyword is the text
before the first ``=`` outside quotes (with its parenthesised argument); the
value is the rest, whole.  Quoted pieces are unquoted and joined, line breaks
of continued values are removed and a list of quoted items keeps its commas.
The ``DATA`` record is dropped, records after it count, and a keyword repeated
in one file keeps its last value.  A data block that starts a record is removed
before tokenising, so only the other, short records go through the pattern.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeframe.sources.positions import with_strides

DATA_BLOCK = r"^\s*DATA\s*=[^;]*+;?"
LINE_END_RECORD = r";[ \t]*(?:\r?\n|$)"
RECORD = r'((?:[^";]++|"[^"]*+(?:"|$))++)(?:;|$)'
KEYWORD = r'(?s)^\s*((?:[^="]++|"[^"]*+")*+)=(.*)$'


def px_headers(files: DataFrame) -> DataFrame:
    """One row per file and keyword: ``file_id, table_id, keyword, value``."""
    lines = F.transform(F.split("payload", LINE_END_RECORD), lambda l: F.regexp_replace(l, DATA_BLOCK, ""))
    records = F.flatten(F.transform(lines, lambda l: F.regexp_extract_all(l, F.lit(RECORD), 1)))
    exploded = files.select("file_id", "table_id", F.posexplode(records).alias("pos", "record"))
    keyword = F.trim(F.regexp_extract("record", KEYWORD, 1))
    raw = F.regexp_extract("record", KEYWORD, 2)
    value = F.trim(F.replace(F.regexp_replace(raw, r"[\r\n]+", ""), F.lit('"'), F.lit("")))
    pairs = (exploded.select("file_id", "table_id", "pos", keyword.alias("keyword"), value.alias("value"))
             .filter((F.col("keyword") != "") & (F.col("keyword") != "DATA")))
    return pairs.groupBy("file_id", "table_id", "keyword").agg(
        F.max_by("value", "pos").alias("value"))


def decode_px(files: DataFrame, key: str = "file_id") -> DataFrame:
    """PX files with ``dims`` and ``entries`` (see ``positions``), ``n_stub`` and ``ok``.

    Dimensions are the quoted items of ``STUB`` and then of ``HEADING``, of
    which the first ``n_stub`` are stubs.  Members come from ``CODES``, or from
    ``VALUES`` where a dimension has no codes.  Numbers of the data block give
    values, quoted items null.  A file is ``ok`` if the block has one item for
    each combination of members.  Files are spread over the session's shuffle
    partitions first, since a few large input files would be read by few tasks.
    """
    lines = F.split("payload", LINE_END_RECORD)
    records = F.flatten(F.transform(lines, lambda line: F.regexp_extract_all(line, F.lit(RECORD), 1)))
    pairs = F.transform(records, lambda r: F.struct(
        F.trim(F.regexp_extract(r, KEYWORD, 1)).alias("keyword"), F.regexp_extract(r, KEYWORD, 2).alias("value")))

    def items(keyword: str) -> str:
        """Quoted items of a keyword's last record; null without one."""
        value = f"try_element_at(filter(pairs, p -> p.keyword = {keyword}), -1).value"
        return f"""regexp_extract_all(regexp_replace({value}, '[\\\\r\\\\n]+', ''), '"([^"]*)"', 1)"""

    def dimensions(keyword: str) -> str:
        return f"filter(coalesce({items(repr(keyword))}, array()), dim -> dim != '')"

    def members(keyword: str) -> str:
        return items(f"""concat('{keyword}("', dim, '")')""")

    n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    named = (files.repartition(n, key).withColumn("pairs", pairs)
             .withColumn("stub", F.expr(dimensions("STUB"))).withColumn("heading", F.expr(dimensions("HEADING"))))
    lists = named.withColumn("lists", F.expr(f"""transform(concat(stub, heading), dim -> named_struct(
        'dim', dim, 'codes', {members("CODES")}, 'labels', {members("VALUES")}))"""))
    sized = lists.withColumn("lists", F.expr("""transform(lists, d -> named_struct(
        'dim', d.dim, 'size', bigint(size(coalesce(d.codes, d.labels, array()))),
        'codes', coalesce(d.codes, d.labels), 'labels', d.labels))"""))
    block = F.expr("""regexp_extract_all(try_element_at(filter(pairs, p -> p.keyword = 'DATA'), -1).value,
                                         '"[^"]*"|[^\\\\s"]+', 0)""")
    entries = F.expr("transform(block, (item, i) -> named_struct('pos', bigint(i), 'value', try_cast(item AS double)))")
    cells = F.expr("aggregate(lists, 1L, (product, d) -> product * d.size)")
    return (sized.withColumn("block", block).withColumn("ok", F.coalesce(F.size("block") == cells, F.lit(False)))
            .select(*files.columns, "ok", with_strides("lists").alias("dims"), entries.alias("entries"),
                    F.size("stub").alias("n_stub")))
