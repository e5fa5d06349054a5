"""Publication clean-up jobs against a plain-Python statement of the rules."""

from __future__ import annotations

import pytest

import reference_documents as ref
from cubeframe.operators import documents as docs

# Made-up publications for the test: a logo heading, a Danish date written
# with an escaped dot, an empty heading, front matter and an end marker.
MADE_UP = [
    (1, "Årsrapport Ærø 2024", "#### ![](C:\\Users\\x\\media\\image1.emf){width=\"2in\"}Befolkning\n\n"
     "Emne for rapporten\n1\\. januar 2024\n\n##\nTekst ![](D:/a/b/media/fig2.emf) slut\n"
     "# publslut\nnoter"),
    (2, "", "---\ntitle: \"Eget\"\n---\n# PUBLSLUT\nnoter"),
    (3, "Ünïcode — navn!", "Første linje\n![](media\\image3.png)\n7/. marts 1999"),
    (4, "x", ""),
]


@pytest.fixture(scope="module")
def made_up(spark):
    return spark.createDataFrame(MADE_UP, "doc_id long, name string, text string")


def _header(name, text):
    f = ref.header_fields(ref.split_front_matter(text)[2])
    return (f["logo"], f["title"], f["subject"], f["subject_line"], f["date"], f["date_line"])


def _strip(name, text):
    body = ref.split_front_matter(text)[2]
    return ref.strip(body, ref.header_fields(body))


def _front(name, text):
    _, fm, body = ref.split_front_matter(text)
    text, keys, _ = ref.front_matter(fm, ref.header_fields(body), ref.slug(name))
    return (text, keys)


CHECKS = {
    "slug": (docs.doc_slugs, lambda n, t: (ref.slug(n),)),
    "links": (docs.doc_media_links, lambda n, t: ref.media_links(t)),
    "header": (docs.doc_header_fields, _header),
    "strip": (docs.doc_strip, _strip),
    "front": (docs.doc_front_matter, _front),
    "convert": (lambda d: docs.convert(d).select("doc_id", "slug", "text"),
                lambda n, t: (ref.slug(n), ref.convert(n, t))),
}


def _compare(frame, job, expected):
    source = {r.doc_id: (r.name, r.text) for r in frame.collect()}
    got = {r.doc_id: tuple(r)[1:] for r in job(frame).collect()}
    assert got.keys() == source.keys()
    wrong = [i for i in source if got[i] != tuple(expected(*source[i]))]
    assert wrong == []


@pytest.mark.parametrize("check", sorted(CHECKS))
def test_made_up_documents(made_up, check):
    job, expected = CHECKS[check]
    _compare(made_up, job, expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("check", sorted(CHECKS))
def test_publication_tables(spark, data_root, folder, check):
    frame = spark.read.parquet(f"{data_root}/{folder}/publications.parquet")
    job, expected = CHECKS[check]
    _compare(frame, job, expected)


def test_known_values(made_up):
    rows = {r.doc_id: r for r in docs.doc_header_fields(made_up).collect()}
    assert rows[1].title == "Befolkning" and rows[1].date == "1. januar 2024"
    assert rows[3].date == "7. marts 1999" and rows[3].subject == "Første linje"
    slugs = {r.doc_id: r.slug for r in docs.doc_slugs(made_up).collect()}
    assert slugs == {1: "aarsrapport_aeroe_2024", 2: "doc", 3: "unicode_navn", 4: "x"}
    stripped = {r.doc_id: (r.body, r.cut) for r in docs.doc_strip(made_up).collect()}
    assert stripped[2] == ("", True)


def test_convert_is_idempotent(spark, made_up):
    once = docs.convert(made_up).select("doc_id", "text")
    again = docs.convert(once.join(made_up.select("doc_id", "name"), "doc_id")
                         .select("doc_id", "name", "text"))
    first = {r.doc_id: r.text for r in once.collect()}
    second = {r.doc_id: r.text for r in again.collect()}
    assert first == second
