"""Clean-up of Markdown converted from word-processor publications.

Each document is one row; its lines are an array, and every step is an
array expression (``transform``, ``filter``, ``array_position``, ``slice``)
evaluated inside the task that holds the row.  No step shuffles, so the
corpus scales with the number of partitions.

Steps, in order: front matter is split off; media links are rewritten;
empty headings are dropped; the logo heading, subject and date are read from
the top of the body; the body is cut at the end marker; extracted fields are
added to the front matter without overwriting keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubeframe.functions.text import slug

END_MARKER = "# PUBLSLUT"
HEADER_LINES = 25  # header, subject and date lines leave the body only this near the top
TOP_LINES = 40  # subject and date are looked for in this many body lines

# Danish month names, in calendar order.
DANISH_MONTHS = ("januar", "februar", "marts", "april", "maj", "juni", "juli", "august",
                 "september", "oktober", "november", "december")

LOGO = r"^#{4,6}\s+.*?!\[[^\]]*\]\(([^)]*)\)(\{[^}]*\})?(.*)$"
DATE = (r"(?i)^([0-9]{1,2})\s*(?:\.|\\\.|/\.)\s*(" + "|".join(DANISH_MONTHS)
        + r")\s+([0-9]{4})$")
EMPTY_HEADING = r"^\s*#+\s*$"
LINK = r"!\[[^\]]*\]\(([^)]*)\)"


def split_front_matter(text: Column) -> tuple[Column, Column, Column]:
    """``(has_front_matter, front matter lines, body lines)`` of a document.

    Front matter is a first line ``---`` closed by a later ``---`` line.
    """
    lines = F.split(text, r"\r?\n", -1)
    n = F.size(lines)
    rest = F.slice(lines, 2, F.greatest(n - 1, F.lit(0)))
    close = F.array_position(F.transform(rest, lambda l: F.trim(l) == "---"), True)
    has_fm = (n > 1) & (F.trim(lines[0]) == "---") & (close > 0)
    fm = F.when(has_fm, F.slice(rest, 1, F.greatest(close - 1, F.lit(0)))).otherwise(
        F.array().cast("array<string>"))
    body_start = close + 2
    body = F.when(has_fm, F.slice(lines, F.least(body_start, n + 1), F.greatest(n - body_start + 1, F.lit(0))))
    return has_fm, fm, F.coalesce(body, lines)


LINK_WHOLE = r"!\[[^\]]*\]\([^)]*\)"


def _rewrite_target(link: Column) -> Column:
    """Rewrite one whole ``![...](target)`` link."""
    drive = F.regexp_replace(link, r"^(!\[[^\]]*\]\()[A-Za-z]:[\\/](?:[^)]*[\\/])?(media[\\/][^)]*\))$",
                             "$1$2")
    head = F.regexp_extract(drive, r"^(!\[[^\]]*\]\()", 1)
    target = F.substring(drive, F.length(head) + 1, 1 << 30)
    target = F.regexp_replace(F.replace(target, F.lit("\\"), F.lit("/")), r"\.emf\)$", ".png)")
    return F.concat(head, target)


def rewrite_links(text: Column) -> Column:
    """Rewrite image link targets: drive-letter paths to ``media/...``,
    backslashes to slashes and ``.emf`` to ``.png``.  Other text is unchanged.

    The text is split around the links and put back together, so the cost is
    linear in the length of the document.
    """
    parts = F.split(text, LINK_WHOLE, -1)
    links = F.transform(F.regexp_extract_all(text, F.lit(LINK_WHOLE), 0), _rewrite_target)
    padded = F.concat(links, F.array(F.lit("")))
    return F.array_join(F.zip_with(parts, padded, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def count_rewritten_links(text: Column) -> Column:
    """Link targets that the rewrite changes."""
    targets = F.regexp_extract_all(text, F.lit(LINK), 1)
    changed = F.filter(targets, lambda t: t.rlike(r"^[A-Za-z]:[\\/]") | (F.instr(t, "\\") > 0)
                       | t.endswith(".emf"))
    return F.size(changed).cast("int")


def header_fields(body: Column) -> Column:
    """Logo, title, subject and date from the top of the body lines.

    Returns a struct with the fields and 1-based line numbers (0 when
    missing).
    """
    logo_at = F.array_position(F.transform(body, lambda l: l.rlike(LOGO)), True)
    logo_line = F.when(logo_at > 0, F.element_at(body, F.greatest(logo_at, F.lit(1)).cast("int")))
    top = F.slice(body, 1, TOP_LINES)
    is_date = lambda l: F.trim(l).rlike(DATE)
    subject_at = F.array_position(F.transform(top, lambda l: (F.trim(l) != "")
                                              & ~F.trim(l).startswith("#")
                                              & ~F.trim(l).startswith("![") & ~is_date(l)), True)
    date_at = F.array_position(F.transform(top, is_date), True)
    date_text = F.trim(F.element_at(body, F.greatest(date_at, F.lit(1)).cast("int")))
    date = F.concat(F.regexp_extract(date_text, DATE, 1).cast("int").cast("string"), F.lit(". "),
                    F.lower(F.regexp_extract(date_text, DATE, 2)), F.lit(" "),
                    F.regexp_extract(date_text, DATE, 3))
    return F.struct(
        F.regexp_extract(logo_line, LOGO, 1).alias("logo"),
        F.trim(F.regexp_extract(logo_line, LOGO, 3)).alias("title"),
        logo_at.cast("int").alias("logo_line"),
        F.when(subject_at > 0, F.trim(F.element_at(body, F.greatest(subject_at, F.lit(1)).cast("int"))))
        .alias("subject"),
        F.when(subject_at > 0, subject_at).cast("int").alias("subject_line"),
        F.when(date_at > 0, date).alias("date"),
        F.when(date_at > 0, date_at).cast("int").alias("date_line"))


def strip_body(body: Column, fields: Column) -> tuple[Column, Column]:
    """``(body text, cut)``: empty headings and early header lines removed, cut
    at the end marker."""
    def gone(i: Column) -> Column:
        found = [fields[f"{name}_line"] for name in ("logo", "subject", "date")]
        return F.exists(F.array(*found), lambda at: at.between(1, HEADER_LINES) & (at == i + 1))

    kept = F.filter(body, lambda l, i: ~l.rlike(EMPTY_HEADING) & ~F.coalesce(gone(i), F.lit(False)))
    marker = F.array_position(F.transform(kept, lambda l: F.lower(F.trim(l)) == END_MARKER.lower()), True)
    cut_lines = F.when(marker > 0, F.slice(kept, 1, F.greatest(marker - 1, F.lit(0)))).otherwise(kept)
    return F.array_join(cut_lines, "\n"), marker > 0


def _yaml_value(value: Column) -> Column:
    return F.replace(F.replace(value, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))


KEY = r"^([A-Za-z0-9_-]+)\s*:"


def front_matter(fm_lines: Column, fields: Column, doc_slug: Column) -> tuple[Column, Column]:
    """``(front matter text, keys)`` with title, slug, logo, subject and
    date appended when not empty and not already present.
    """
    existing = F.transform(F.filter(fm_lines, lambda l: l.rlike(KEY)),
                           lambda l: F.regexp_extract(l, KEY, 1))
    candidates = F.array(*[
        F.struct(F.lit(k).alias("k"), v.alias("v")) for k, v in (
            ("title", fields["title"]), ("slug", doc_slug), ("logo", fields["logo"]),
            ("subject", fields["subject"]), ("date", fields["date"]))])
    new = F.filter(candidates, lambda c: c["v"].isNotNull() & (c["v"] != "")
                   & ~F.array_contains(existing, c["k"]))
    new_lines = F.transform(new, lambda c: F.concat(c["k"], F.lit(': "'), _yaml_value(c["v"]), F.lit('"')))
    text = F.array_join(F.concat(fm_lines, new_lines), "\n")
    keys = F.concat(existing, F.transform(new, lambda c: c["k"]))
    return text, keys


def spread(docs: DataFrame) -> DataFrame:
    """Documents hash-spread over the session's shuffle partitions by ID.

    A corpus often sits in a few large files, which Spark reads as a few
    tasks, while the clean-up is CPU-bound per document; the explicit
    partition count keeps adaptive execution from merging them back.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return docs.repartition(n, "doc_id")


def prepared(docs: DataFrame) -> DataFrame:
    """Documents with their slug, split front matter, body lines and header fields."""
    has_fm, fm, body = split_front_matter(F.col("text"))
    return (spread(docs).select("doc_id", "name", "text", slug(F.col("name")).alias("slug"),
                        has_fm.alias("has_fm"), fm.alias("fm_lines"), body.alias("body_lines"))
            .withColumn("fields", header_fields(F.col("body_lines"))))


def doc_slugs(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", slug(F.col("name")).alias("slug"))


def doc_media_links(docs: DataFrame) -> DataFrame:
    return spread(docs).select("doc_id", rewrite_links(F.col("text")).alias("text"),
                       count_rewritten_links(F.col("text")).alias("n_links"))


def doc_header_fields(docs: DataFrame) -> DataFrame:
    p = prepared(docs)
    return p.select("doc_id", "fields.logo", "fields.title", "fields.subject", "fields.subject_line",
                    "fields.date", "fields.date_line").select(
        "doc_id", F.nullif(F.col("logo"), F.lit("")).alias("logo"),
        F.nullif(F.col("title"), F.lit("")).alias("title"), "subject", "subject_line", "date",
        "date_line")


def doc_strip(docs: DataFrame) -> DataFrame:
    p = prepared(docs)
    body, cut = strip_body(F.col("body_lines"), F.col("fields"))
    return p.select("doc_id", body.alias("body"), cut.alias("cut"))


def doc_front_matter(docs: DataFrame) -> DataFrame:
    p = prepared(docs)
    fields = _nonempty_fields(F.col("fields"))
    text, keys = front_matter(F.col("fm_lines"), fields, F.col("slug"))
    return p.select("doc_id", text.alias("front_matter"), keys.alias("keys"))


def _nonempty_fields(fields: Column) -> Column:
    return F.struct(
        F.nullif(fields["logo"], F.lit("")).alias("logo"),
        F.nullif(fields["title"], F.lit("")).alias("title"),
        fields["subject"].alias("subject"), fields["date"].alias("date"),
        fields["logo_line"].alias("logo_line"), fields["subject_line"].alias("subject_line"),
        fields["date_line"].alias("date_line"))


def convert(docs: DataFrame) -> DataFrame:
    """Whole clean-up: ``doc_id, slug, text`` with front matter, stripped body and
    rewritten links, plus ``has_title`` and ``has_date`` for reporting.

    A slug in a document's front matter shows that it was converted before; its
    text stays as it is, so the job can run on its own output.
    """
    p = prepared(docs)
    fm_text, keys = front_matter(F.col("fm_lines"), _nonempty_fields(F.col("fields")), F.col("slug"))
    body, _ = strip_body(F.col("body_lines"), F.col("fields"))
    converted = F.exists("fm_lines", lambda line: line.rlike(r"^slug\s*:"))
    text = F.when(converted, F.col("text")).otherwise(
        F.concat_ws("\n", F.lit("---"), fm_text, F.lit("---"), rewrite_links(body)))
    p = p.withColumn("_keys", keys)
    return p.select("doc_id", "slug", text.alias("text"),
                    F.array_contains("_keys", "title").alias("has_title"),
                    F.array_contains("_keys", "date").alias("has_date"))
