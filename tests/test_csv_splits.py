"""Large CSV files with line ends in quotes, read in splits."""

import csv
import os
import random

import pytest
from pyspark.sql import functions as F

from rillflow.plans.streams import csv_folder_landing
from rillflow.sources.csv_splits import csv_split_scan, text_pieces
from rillflow.sources.files import file_lines

SCHEMA = "id bigint, note string, more string"


@pytest.fixture()
def folder(tmp_dir):
    """Two files of made-up rows whose fields hold line ends, commas and quotes."""
    rng, rows = random.Random(3), []
    os.makedirs(f"{tmp_dir}/in/below")
    for name, count, end in ("a.csv", 3000, "\n"), ("below/b.csv", 40, "\r\n"):
        own = [(i, *("".join(rng.choice(['a', 'é', '"', ",", "\n", " ", "x,y"]) for _ in range(rng.randrange(9))) for _ in range(2)))
               for i in range(len(rows), len(rows) + count)]
        with open(f"{tmp_dir}/in/{name}", "w", encoding="utf-8", newline="") as file:
            csv.writer(file, lineterminator=end).writerows([("id", "note", "more"), *own])
        rows += own
    return f"{tmp_dir}/in", {(i, note or None, more or None) for i, note, more in rows}


@pytest.fixture()
def small_splits(spark):
    names = "spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"
    before = [spark.conf.get(name) for name in names]
    for name in names:
        spark.conf.set(name, "4096")
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


@pytest.mark.parametrize("piece_chars", [1, 300, 1 << 20])
def test_splits_give_the_same_rows(spark, folder, small_splits, piece_chars):
    path, expected = folder
    found = csv_split_scan(spark, path, SCHEMA, piece_chars=piece_chars).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    readers = text_pieces(file_lines(spark.read, f"{path}/a.csv")).select(F.spark_partition_id()).distinct().count()
    assert readers >= 5


def test_watched_folder_in_splits(spark, folder, small_splits, tmp_dir):
    path, expected = folder
    landed = csv_folder_landing(spark, path, SCHEMA, f"{tmp_dir}/work", in_splits=True)
    assert sorted(map(tuple, landed.collect()), key=str) == sorted(expected, key=str)
    with open(f"{path}/c.csv", "w", encoding="utf-8") as file:
        file.write('id,note,more\n\n-1,"never closed\n')
    again = {tuple(row) for row in csv_folder_landing(spark, path, SCHEMA, f"{tmp_dir}/work", in_splits=True).collect()}
    assert {row[0] for row in again - expected} == {-1}


def test_files_without_rows(spark, tmp_dir):
    for name, text in ("empty", ""), ("header", "id,note,more\n"):
        os.makedirs(f"{tmp_dir}/{name}")
        with open(f"{tmp_dir}/{name}/x.csv", "w", encoding="utf-8") as file:
            file.write(text)
        assert csv_split_scan(spark, f"{tmp_dir}/{name}", SCHEMA).count() == 0
