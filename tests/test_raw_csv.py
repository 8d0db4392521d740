"""The raw CSV reader against Python's csv module, with input splits cut at every place."""

import csv
import io
import random

import pytest

from ordermart.plans import extract
from ordermart.schemas import ORDER_LINE_COLUMNS

COLUMNS = ["row_id", "product_name", "sales"]


@pytest.fixture
def split_bytes(spark):
    """Sets how many bytes an input split has."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    yield lambda size: spark.conf.set(name, size)
    spark.conf.set(name, before)


def expected(texts):
    rows = []
    for name, text in texts.items():
        records = [record for record in csv.reader(io.StringIO(text, newline="")) if record]
        for number, record in enumerate(records[1:], 2):
            cells = dict(zip(records[0], record, strict=False))
            rows.append((name, number, *[cells.get(column) or None for column in COLUMNS]))
    return sorted(rows)


def made_up_file(seed):
    """Values with quoted commas, quotes and line breaks; stray quotes, blank and short lines; none of it is real."""
    pick = random.Random(seed)
    values = ["", "7", "plain text", '"a,b"', '"two\nlines"', '"\n"', '"\n\n,""\n"', '"say ""yes"""', '""', 'nine" wide', '"a"b', '"\r\n"', '"é\n,東京"']
    header = pick.sample(["row_id", "product_name", "sales", "notes"], 4)
    end = pick.choice(["\n", "\r\n"])
    lines = [",".join(pick.choice(values) for _ in range(pick.randint(1, 4))) for _ in range(25)]
    return end.join([",".join(header), *lines, "", pick.choice(["1,2", '1,"2\n3"'])]) + pick.choice(["", end])


def test_cleaning_a_folder_sends_the_headers_to_the_lines(spark, tmp_path, monkeypatch):
    folder = tmp_path / "raw"
    folder.mkdir()
    (folder / "a.csv").write_text(",".join(ORDER_LINE_COLUMNS) + "\n1,A\n2,B\n")

    def plan(spark, lines, files, path):
        return extract.lines_of_accepted_files(lines, files)._jdf.queryExecution().executedPlan().toString()

    monkeypatch.setattr(extract, "write_clean_orders", plan)
    found = extract.clean_csv_folder(spark, str(folder), str(tmp_path / "clean"))
    assert "BroadcastHashJoin [source_file" in found and "SortMergeJoin [source_file" not in found
