"""A plain-Python reading of delivered CSV lines, used to check the Spark jobs.

It follows the same written rules (records rebuilt across quoted line breaks,
fields by position, typed checks) one file at a time, with no Spark involved.
"""

from __future__ import annotations

import datetime as dt
import decimal
import re
from collections import defaultdict

from starmart.schemas import RAW_COLUMNS

TOKEN = re.compile(r',("(?:[^"]|"")*"(?=,|$)|[^,]*)')
QUOTED = re.compile(r'"(?:[^"]|"")*"', re.S)


def _fail(v, t, limit):
    if t == "string":
        return "too_long" if limit and v is not None and len(v) > limit else None
    if v is None or v == "":
        return None
    if t == "int":
        ok = re.fullmatch(r"[+-]?[0-9]+", v) and -(2**31) <= int(v) < 2**31
        return None if ok else "not_integer"
    if t == "date":
        return None if _date(v) else "not_date"
    p, s = map(int, t[8:-1].split(","))
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v):
        return "not_decimal"
    return None if abs(_dec(v, s)) < 10 ** (p - s) else "decimal_overflow"


def _date(v):
    try:
        m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", v)
        if m:
            return dt.date(int(m[3]), int(m[1]), int(m[2]))
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
            return dt.date.fromisoformat(v)
    except ValueError:
        return None
    return None


def _dec(v, s):
    return decimal.Decimal(v).quantize(decimal.Decimal(1).scaleb(-s), rounding=decimal.ROUND_HALF_UP)


def _typed(v, t):
    if t == "string":
        return v
    if v is None or v == "":
        return None
    if t == "int":
        return int(v)
    if t == "date":
        return _date(v)
    return _dec(v, int(t[8:-1].split(",")[1]))


def read_files(rows):
    """rows: (file_name, line_no, line, received_at). Returns per-file record lists."""
    files = defaultdict(list)
    for fn, no, line, rec in rows:
        files[fn].append((no, line, rec))
    out = {}
    for fn, lines in files.items():
        lines.sort()
        recs, parity = [], 0
        for no, line, _ in lines:
            if parity == 0:
                recs.append([no, [line]])
            else:
                recs[-1][1].append(line)
            parity = (parity + line.count('"')) % 2
        out[fn] = (min(r for _, _, r in lines), [(no, "\n".join(ls)) for no, ls in recs[1:]])
    return out


def check_record(text):
    """(values or None, failures list, n_fields)."""
    toks = TOKEN.findall("," + text)
    if len(toks) != len(RAW_COLUMNS):
        return None, [], len(toks)
    vals = [
        None if t == "" else (t[1:-1].replace('""', '"') if QUOTED.fullmatch(t) else t) for t in toks
    ]
    fails = [(c, r) for v, (c, t, lim) in zip(vals, RAW_COLUMNS) if (r := _fail(v, t, lim))]
    return vals, fails, len(toks)


def expected(rows):
    quarantine, violations, report, staged = [], defaultdict(int), [], []
    for fn, (received, recs) in read_files(rows).items():
        bad, good_rows = 0, []
        for no, text in recs:
            vals, fails, n = check_record(text)
            if vals is None:
                quarantine.append((fn, no, None, "field_count"))
                bad += 1
                continue
            for c, r in fails:
                violations[(c, r)] += 1
            if fails:
                quarantine.append((fn, no, fails[0][0], fails[0][1]))
                bad += 1
            else:
                good_rows.append(tuple(_typed(v, t) for v, (_, t, _) in zip(vals, RAW_COLUMNS)))
        report.append((fn, received, len(recs), bad, bad == 0))
        if bad == 0:
            staged.extend(good_rows)
    return {
        "quarantine": quarantine,
        "violations": [(c, r, n) for (c, r), n in violations.items()],
        "report": report,
        "staged": staged,
    }
