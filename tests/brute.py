"""Plain-Python versions of the CSV line jobs, used as test references."""

from __future__ import annotations

import csv
import datetime as dt
import re

import duckdb

from cabflow.schemas import FHV_LEGACY_NAMES

NAME = re.compile(r"^([A-Za-z]+)_tripdata_([0-9]{4})-([0-9]{2})")


def read_lines(base_dir: str) -> dict[str, list[tuple[int, str]]]:
    rows = duckdb.sql(f"SELECT file_name, line_no, line FROM "
                      f"read_parquet('{base_dir}/monthly_csv_lines.parquet') ORDER BY 1, 2").fetchall()
    files: dict[str, list[tuple[int, str]]] = {}
    for f, n, line in rows:
        files.setdefault(f, []).append((n, line))
    return files


def period(file_name: str):
    m = NAME.match(file_name)
    return m.group(1), int(m.group(2)), int(m.group(3))


def fields(line: str) -> list[str]:
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return [""]
    return next(csv.reader([text]))


def header_of(lines):
    for n, line in lines:
        if n == 1:
            return fields(line)
    return []


def as_int(cell, zero_fraction=False, bits=32):
    if cell is None:
        return None
    pat = r"[+-]?[0-9]+(\.0+)?" if zero_fraction else r"[+-]?[0-9]+"
    if not re.fullmatch(pat, cell):
        return None
    v = int(re.sub(r"\.0+$", "", cell))
    lim = 1 << (bits - 1)
    return v if -lim <= v < lim else None


def as_double(cell):
    if cell is None or not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", cell):
        return None
    return float(cell)


def as_time(cell):
    if cell is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", cell):
        return None
    try:
        return dt.datetime.strptime(cell, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def typed(cell, t, zero_fraction=False):
    if cell is None or cell == "":
        return None
    if t == "int":
        return as_int(cell, zero_fraction)
    if t == "bigint":
        return as_int(cell, zero_fraction, 64)
    if t == "double":
        return as_double(cell)
    if t == "timestamp":
        return as_time(cell)
    return cell


def infer(files, file_name, sample=None):
    lines = files[file_name]
    header = header_of(lines)
    data = [fields(l) for n, l in lines if n > 1]
    data = [f for f in data if len(f) == len(header)]
    if sample is not None:
        data = data[:sample]
    out = []
    for i, name in enumerate(header):
        cells = [f[i] for f in data if f[i] != ""]
        choice = "STRING"
        if cells:
            for t, label in [("int", "INT"), ("bigint", "BIGINT"), ("double", "DOUBLE"), ("timestamp", "TIMESTAMP")]:
                if all(typed(c, t) is not None for c in cells):
                    choice = label
                    break
        out.append((name, i + 1, choice))
    return out


def stray(files):
    out = []
    for name, lines in files.items():
        service, year, month = period(name)
        header = [FHV_LEGACY_NAMES.get(h, h) for h in header_of(lines)]
        col = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime"}.get(service, "pickup_datetime")
        start = dt.datetime(year, month, 1)
        end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
        loaded = strays = 0
        for n, line in lines:
            if n == 1:
                continue
            f = fields(line)
            if len(f) != len(header):
                continue
            loaded += 1
            t = as_time(f[header.index(col)]) if col in header else None
            if t is None or t < start or t >= end:
                strays += 1
        out.append([service, year, month, loaded, strays])
    merged = {}
    for s, y, m, a, b in out:
        k = (s, y, m)
        merged[k] = [x + z for x, z in zip(merged.get(k, [0, 0]), [a, b])]
    return [(*k, *v) for k, v in merged.items()]
