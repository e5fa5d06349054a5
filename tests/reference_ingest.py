"""Plain-Python decoders of JSON-stat replies and PX files, one document at a
time, used to check the Spark ingest jobs."""

from __future__ import annotations

import itertools
import json
import math
import re


def first_dataset(payload: str):
    try:
        doc = json.loads(payload)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    if "id" in doc or "dimension" in doc:
        return doc
    for value in doc.values():
        return value if isinstance(value, dict) else None
    return None


def dimensions(ds) -> list[dict]:
    out = []
    for k, (dim, size) in enumerate(zip(ds["id"], ds["size"])):
        info = ds["dimension"][dim]
        cat = info.get("category") or {}
        labels = cat.get("label") or {}
        index = cat.get("index")
        if isinstance(index, dict):
            codes = [c for c, _ in sorted(index.items(), key=lambda kv: kv[1])]
        elif isinstance(index, list):
            codes = list(index)
        else:
            codes = list(labels)
        out.append(dict(position=k + 1, dim=dim, dim_label=info.get("label"), size=size,
                        stride=math.prod(ds["size"][k + 1:]), codes=codes, labels=labels))
    return out


def members(reply_id: int, payload: str) -> list[tuple]:
    ds = first_dataset(payload)
    if ds is None or "id" not in ds or "size" not in ds:
        return []
    return [(reply_id, d["dim"], d["dim_label"], d["position"], code, d["labels"].get(code, code),
             i + 1, d["size"]) for d in dimensions(ds) for i, code in enumerate(d["codes"])]


def cells(reply_id: int, table_id: str, payload: str) -> list[tuple]:
    ds = first_dataset(payload)
    if ds is None or "id" not in ds or "size" not in ds:
        return []
    values = ds.get("value")
    if isinstance(values, list):
        points = list(enumerate(values))
    elif isinstance(values, dict):
        points = [(int(p), v) for p, v in values.items()]
    else:
        points = []
    dims = dimensions(ds)
    out = []
    for pos, v in points:
        for d in dims:
            i = (pos // d["stride"]) % d["size"]
            code = d["codes"][i] if i < len(d["codes"]) else None
            label = d["labels"].get(code, code) if code is not None else None
            out.append((reply_id, table_id, pos, d["dim"], code, label,
                        None if v is None else float(v)))
    return out


def px_records(payload: str) -> list[str]:
    """Records end at ';' outside quotes, or at a ';' that ends a line."""
    records, current, quoted = [], [], False
    for i, ch in enumerate(payload):
        if ch == '"':
            quoted = not quoted
        ends_line = ch == ";" and re.match(r"[ \t]*(\r?\n|$)", payload[i + 1:]) is not None
        if ch == ";" and (not quoted or ends_line):
            records.append("".join(current))
            current, quoted = [], False
        else:
            current.append(ch)
    return records


def px_value(raw: str) -> str:
    out, quoted = [], False
    for ch in raw:
        if ch == '"':
            quoted = not quoted
        elif ch not in "\r\n":
            out.append(ch)
    return "".join(out).strip()


def px_headers(file_id: int, table_id: str, payload: str) -> list[tuple]:
    found: dict[str, str] = {}
    for record in px_records(payload):
        quoted = False
        for i, ch in enumerate(record):
            if ch == '"':
                quoted = not quoted
            elif ch == "=" and not quoted:
                keyword = record[:i].strip()
                if keyword and keyword != "DATA":
                    found.pop(keyword, None)
                    found[keyword] = px_value(record[i + 1:])
                break
    return [(file_id, table_id, k, v) for k, v in found.items()]


def px_document(payload: str):
    """``(stub, heading, members, items)`` of a PX file: members are (code,
    label) lists by dimension, items the data block's texts."""
    raw = {}
    for record in px_records(payload):
        found = re.match(r'(?s)\s*((?:[^="]|"[^"]*")*)=(.*)$', record)
        if found:
            raw[found[1].strip()] = found[2]

    def items(keyword):
        return re.findall('"([^"]*)"', re.sub("[\r\n]", "", raw[keyword])) if keyword in raw else None

    stub, heading = ([d for d in items(k) or [] if d] for k in ("STUB", "HEADING"))
    members = {}
    for dim in stub + heading:
        labels = items(f'VALUES("{dim}")')
        codes = items(f'CODES("{dim}")') or labels or []
        members[dim] = [(c, labels[i] if labels and i < len(labels) else c) for i, c in enumerate(codes)]
    return stub, heading, members, re.findall(r'"[^"]*"|[^\s"]+', raw.get("DATA", ""))


def px_cells(payload: str) -> list[tuple]:
    """``(pos, dims, codes, labels, value)`` of every cell; none if the block does not fit."""
    stub, heading, members, items = px_document(payload)
    combinations = list(itertools.product(*[members[d] for d in stub + heading]))
    if len(combinations) != len(items):
        return []
    return [(i, tuple(stub + heading), tuple(c for c, _ in cell), tuple(l for _, l in cell),
             None if item.startswith('"') else float(item))
            for i, (cell, item) in enumerate(zip(combinations, items, strict=True))]
