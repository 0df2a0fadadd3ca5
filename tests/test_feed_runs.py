"""Feed records that files cut in two, against a character-by-character reading."""

import random

import pyarrow.parquet as pq
import pytest

from rillflow.plans.products import product_feed_reassembly
from tests.feed_rules import COLUMNS, accepted_rows, records
from tests.helpers import assert_same_rows


def _runs(files):
    runs = {}
    for name, content in sorted(files):
        runs.setdefault(name.rpartition("/")[0], []).append(content)
    return [(run, "".join(contents)) for run, contents in runs.items()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_all_records_of_the_feed_are_found(spark, data_root, scale):
    files = [tuple(row.values()) for row in pq.read_table(f"{data_root}/{scale}/product_files.parquet").to_pylist()]
    found = product_feed_reassembly(spark, f"{data_root}/{scale}").collect()
    assert_same_rows([tuple(row)[1:] for row in found], [row[1:] for row in accepted_rows(_runs(files))])
