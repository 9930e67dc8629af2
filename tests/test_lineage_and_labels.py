"""Traced raw rows, standard labels and the CSV import, each against reference SQL or its laws."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from orderlens.plans import labels, lineage
from orderlens.plans.audit import LABEL_COLUMNS
from orderlens.plans.cleaning import clean_lines
from tests.oracle import compare, duck


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_every_raw_row_is_traced(spark, request, which):
    folder = request.getfixturevalue(which)
    found = lineage.trace_raw_lines(spark, folder).cache()
    ok, msg = compare(found, duck(folder), lineage.TRACE_RAW_LINES_SQL)
    assert ok, msg
    assert found.where("(status = 'clean') <> (clean_id is not null)").isEmpty()
    per_line = found.where("status = 'clean'").groupBy("clean_id").agg(F.sum("quantity").alias("added"), F.count("*").alias("n"), F.max("merged_lines").alias("merged"))
    both = clean_lines(spark, folder).select("clean_id", "quantity").join(per_line, "clean_id", "full")
    assert both.where("quantity is null or added is null or quantity <> added or n <> merged").isEmpty()
