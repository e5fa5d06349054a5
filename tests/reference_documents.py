"""Plain-Python statements of the publication clean-up rules, one document at
a time, used to check the Spark jobs row by row."""

from __future__ import annotations

import re
import unicodedata

MONTHS = ("januar", "februar", "marts", "april", "maj", "juni", "juli", "august",
          "september", "oktober", "november", "december")
DATE = re.compile(r"^([0-9]{1,2})\s*(?:\.|\\\.|/\.)\s*(" + "|".join(MONTHS) + r")\s+([0-9]{4})$",
                  re.IGNORECASE)
LOGO = re.compile(r"^#{4,6}\s+.*?!\[[^\]]*\]\(([^)]*)\)(\{[^}]*\})?(.*)$")
LINK = re.compile(r"(!\[[^\]]*\]\()([^)]*)(\))")
KEY = re.compile(r"^([A-Za-z0-9_-]+)\s*:")


def slug(name: str) -> str:
    s = name.lower().replace("æ", "ae").replace("ø", "oe").replace("å", "aa")
    s = "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c))
    s = re.sub(r"[^a-z0-9]+", "_", s).strip("_")
    return s or "doc"


def rewrite_target(target: str) -> str:
    t = target
    if re.match(r"^[A-Za-z]:[\\/]", t):
        found = [m.start() for m in re.finditer(r"(?:^|[\\/])media[\\/]", t)]
        if found:
            start = found[-1]
            t = t[start + 1:] if t[start] in "\\/" else t[start:]
    t = t.replace("\\", "/")
    if t.endswith(".emf"):
        t = t[:-4] + ".png"
    return t


def media_links(text: str) -> tuple[str, int]:
    count = 0

    def fix(m):
        nonlocal count
        new = rewrite_target(m.group(2))
        count += new != m.group(2)
        return m.group(1) + new + m.group(3)

    return LINK.sub(fix, text), count


def split_front_matter(text: str) -> tuple[bool, list[str], list[str]]:
    lines = re.split(r"\r?\n", text)
    if len(lines) > 1 and lines[0].strip() == "---":
        for i in range(1, len(lines)):
            if lines[i].strip() == "---":
                return True, lines[1:i], lines[i + 1:]
    return False, [], lines


def header_fields(body: list[str]) -> dict:
    out = dict(logo=None, title=None, logo_line=None, subject=None, subject_line=None,
               date=None, date_line=None)
    for i, line in enumerate(body):
        m = LOGO.match(line)
        if m:
            out["logo"] = m.group(1) or None
            out["title"] = m.group(3).strip() or None
            out["logo_line"] = i + 1
            break
    for i, line in enumerate(body[:40]):
        t = line.strip()
        m = DATE.match(t)
        if m and out["date"] is None:
            out["date"] = f"{int(m.group(1))}. {m.group(2).lower()} {m.group(3)}"
            out["date_line"] = i + 1
        if not m and t and not t.startswith("#") and not t.startswith("![") \
                and out["subject"] is None:
            out["subject"] = t
            out["subject_line"] = i + 1
    return out


def strip(body: list[str], fields: dict, removable=("logo", "subject", "date")) -> tuple[str, bool]:
    gone = {fields[f"{k}_line"] for k in removable
            if fields[f"{k}_line"] is not None and fields[f"{k}_line"] <= 25}
    kept = [line for i, line in enumerate(body)
            if not re.match(r"^\s*#+\s*$", line) and i + 1 not in gone]
    for i, line in enumerate(kept):
        if line.strip().lower() == "# publslut":
            return "\n".join(kept[:i]), True
    return "\n".join(kept), False


def front_matter(fm: list[str], fields: dict, doc_slug: str) -> tuple[str, list[str], set[str]]:
    keys = [KEY.match(line).group(1) for line in fm if KEY.match(line)]
    lines = list(fm)
    added = set()
    for k, v in (("title", fields["title"]), ("slug", doc_slug), ("logo", fields["logo"]),
                 ("subject", fields["subject"]), ("date", fields["date"])):
        if v and k not in keys:
            lines.append(f'{k}: "' + v.replace("\\", "\\\\").replace('"', '\\"') + '"')
            keys.append(k)
            added.add(k)
    return "\n".join(lines), keys, added


def convert(name: str, text: str) -> str:
    _, fm, body = split_front_matter(text)
    fields = header_fields(body)
    fm_text, keys, added = front_matter(fm, fields, slug(name))
    if "slug" in keys and "slug" not in added:
        return text
    stripped, _ = strip(body, fields, ["logo", "subject", "date"])
    return "\n".join(["---", fm_text, "---", media_links(stripped)[0]])
