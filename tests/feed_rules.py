"""Brute-force reading of feed files, character by character, for comparison."""

import re
from datetime import datetime, timezone

COLUMNS = ("url", "name", "sku", "selling_price", "original_price", "currency", "availability",
           "color", "category", "source", "source_website", "breadcrumbs", "description", "brand",
           "images", "country", "language", "average_rating", "reviews_count", "crawled_at")
DECIMAL = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
TIME = re.compile(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?")


def records(text):
    """Yield (fields, terminated) per record of one file."""
    fields, field, i, n = [], [], 0, len(text)
    at_start, quoted = True, False
    while i < n:
        c = text[i]
        if quoted:
            if c == '"':
                if i + 1 < n and text[i + 1] == '"':
                    field.append('"')
                    i += 2
                    continue
                quoted = False
            else:
                field.append(c)
            i += 1
            continue
        if at_start and c == '"':
            quoted, at_start = True, False
        elif c == ",":
            fields.append("".join(field))
            field, at_start = [], True
        elif c == "\n":
            fields.append("".join(field))
            yield fields, True
            fields, field, at_start = [], [], True
        else:
            field.append(c)
            at_start = False
        i += 1
    if quoted:
        fields.append("".join(field))
        yield fields, False
    elif field or fields:
        fields.append("".join(field))
        yield fields, True


def _time(text):
    m = TIME.fullmatch(text)
    if not m:
        return None
    try:
        frac = (m.group(7) or ".0")[1:].ljust(6, "0")
        return datetime(*[int(m.group(k)) for k in range(1, 6)], int(m.group(6)), int(frac),
                        tzinfo=timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def accepted_rows(files):
    """Accepted records as tuples (file_name, 20 typed values)."""
    out = []
    for name, content in files:
        for fields, terminated in records(content):
            if not terminated or len(fields) != 20 or tuple(fields) == COLUMNS:
                continue
            row = [f if f != "" else None for f in fields]
            ok = True
            for k in (3, 17):
                if row[k] is not None:
                    if DECIMAL.fullmatch(row[k]):
                        row[k] = float(row[k])
                    else:
                        ok = False
            if row[18] is not None:
                s = row[18].strip()
                if re.fullmatch(r"[+-]?\d+", s) and -2**31 <= int(s) < 2**31:
                    row[18] = int(s)
                else:
                    ok = False
            if row[19] is not None:
                row[19] = _time(row[19])
                ok = ok and row[19] is not None
            if ok:
                out.append((name, *row))
    return out
