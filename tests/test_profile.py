"""Column profiles of raw monthly files."""

from __future__ import annotations

import pytest

from cabflow.plans import profile
from cabflow.sources.tables import read_table
from tests import brute


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_profile_matches_csv_reader(spark, request, which):
    base = request.getfixturevalue(which)
    files, values = {}, {}
    for name, lines in brute.read_lines(base).items():
        header = brute.header_of(lines)
        for column in header:
            files.setdefault((name.split("_")[0], column), set()).add(name)
        for n, line in lines:
            if n > 1 and line.rstrip("\r"):
                cells = brute.fields(line)
                for i, column in enumerate(header):
                    values.setdefault((name.split("_")[0], column), []).append(cells[i] if i < len(cells) else "")
    expected = {}
    for key, names in files.items():
        filled = [v for v in values.get(key, []) if v]
        expected[key] = (len(names), len(filled), len(values.get(key, [])) - len(filled), len(set(filled)), max(map(len, filled), default=None))
    found = profile.raw_column_profile(spark, base).collect()
    assert {(r["service"], r["column_name"]): tuple(r)[2:] for r in found} == expected


# Made-up lines: a short one, a long one, an empty one, a quoted comma beside a private-use character.
LINES = ["name,Size,size\r", "a,1,2\r", "b", "c,3,4,5", "", '"d,\uf8ff1",,"say ""hi"""', "a,1,2"]


def made_up(spark):
    rows = [("boat_2021-01.csv", i + 1, line) for i, line in enumerate(LINES)] + [("boat_2021-02.csv", 1, "name")]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_rows_under_their_own_header(spark):
    found = profile.file_rows(made_up(spark), "boat_2021-01.csv")
    assert found.columns == ["name", "Size", "size"]
    assert sorted(map(tuple, found.collect())) == [("a", "1", "2"), ("a", "1", "2"), ("b", "", ""), ("c", "3", "4"), ("d,\uf8ff1", "", 'say "hi"')]


def test_profile_of_odd_lines(spark):
    found = {r["column_name"]: tuple(r)[2:] for r in profile.column_profile(made_up(spark)).collect()}
    assert found == {"name": (2, 5, 0, 4, 4), "Size": (1, 3, 2, 2, 1), "size": (1, 4, 1, 3, 8)}
