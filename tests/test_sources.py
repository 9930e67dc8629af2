"""CSV round trips, filters, and small hand-worked cases of the cleaning rules."""

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from orderlens.functions import padded_postal, parse_mdy, text_amount4, text_amount_is_bad
from orderlens.plans.cleaning import build_clean
from orderlens.schema import RAW_COLUMNS, RAW_SCHEMA


def test_text_parsers(spark):
    # made-up values for the test: amounts, dates and postal codes in awkward shapes
    df = spark.createDataFrame(
        [("1/3/2014", " $1,234.50 ", "2108"), ("01/03/2014", "(5)", "12345-6789"), ("2/30/2014", "", ""),
         ("1/3/14", None, None)],
        "d string, a string, p string",
    )
    rows = df.select(parse_mdy("d").alias("d"), text_amount4("a").alias("a"), text_amount_is_bad("a").alias("bad"),
                     padded_postal(F.col("p")).alias("p")).collect()
    assert [r.d for r in rows] == [dt.date(2014, 1, 3), dt.date(2014, 1, 3), None, None]
    assert rows[0].a == Decimal("1234.5000") and rows[1].a is None and rows[1].bad
    assert [r.p for r in rows] == ["02108", "12345", "00000", None]


def _line(**kw):
    base = dict(zip(RAW_COLUMNS, [
        1, "O-1", "1/3/2014", "1/5/2014", "Same Day", "C-1", "Ann", "Consumer", "Land", "Town", "State",
        2108, "East", "P-1", "Cat", "Sub", "Item", 10.0, 1, 0.0, 1.0,
    ]))
    base.update(kw)
    return tuple(base[c] for c in RAW_COLUMNS)


def test_split_line_and_surviving_conflict(spark):
    # made-up lines: a split line (half cents, two discounts) and a name shared by two IDs
    rows = [
        _line(row_id=1, sales=10.005, quantity=2, discount=0.1),
        _line(row_id=2, sales=10.005, quantity=3, discount=0.2, order_date="1/4/2014", ship_date="1/4/2014"),
    ]
    rows += [_line(row_id=10 + k, order_id=f"A{k}", product_id="A", product_name="x") for k in range(5)]
    rows += [_line(row_id=20 + k, order_id=f"B{k}", product_id="B", product_name="x") for k in range(3)]
    rows += [_line(row_id=30, order_id="B9", product_id="B", product_name="y")]
    b = build_clean(spark.createDataFrame(rows, RAW_SCHEMA))
    clean = {r.order_id: r for r in b.clean.collect()}
    split = clean["O-1"]
    assert (split.sales, split.quantity, split.discount) == (Decimal("20.01"), 5, Decimal("0.1500"))
    assert (split.order_date, split.ship_date) == (dt.date(2014, 1, 3), dt.date(2014, 1, 4))
    assert {clean[f"B{k}"].product_id for k in range(3)} == {"A"}
    assert clean["B9"].product_id == "B" and clean["B9"].product_name == "x"
    assert b.rejected.count() == 0


def test_bad_date_rejects_the_group(spark):
    # made-up split line for the test, one half carrying an impossible date
    rows = [_line(row_id=1), _line(row_id=2, order_date="2/30/2014")]
    b = build_clean(spark.createDataFrame(rows, RAW_SCHEMA))
    assert b.clean.count() == 0
    (r,) = b.rejected.collect()
    assert "unparsable order_date" in r.reason and r.lines == 2


def test_strict_contract_raises(spark):
    import pytest

    from orderlens.plans.cleaning import ContractViolation, enforce_contract, merge_lines, normalize_lines, resolve_product_ids
    from orderlens.plans.cleaning import canonical_ids, canonical_names

    # made-up line for the test with an order id one character too long
    raw = spark.createDataFrame([_line(order_id="X" * 31)], RAW_SCHEMA)
    merged = merge_lines(resolve_product_ids(normalize_lines(raw), canonical_ids(raw)), canonical_names(raw))
    valid, rejected = enforce_contract(merged)
    assert valid.count() == 0 and "order_id longer than 30" in rejected.first().reason
    with pytest.raises(ContractViolation):
        enforce_contract(merged, strict=True)
