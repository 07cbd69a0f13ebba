"""CSV batch files: exact round trip of typed rows, and quarantine of bad lines."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from martkit.sources.csv_staging import read_csv_lines, write_csv_batches
from martkit.sources.tables import STAGING_SALES_SCHEMA, read_table
from tests.oracle import as_bag


def test_round_trip_equals_table(spark, odd, scratch_dir):
    lines = read_table(spark, odd, "staging_sales")
    folder = os.path.join(scratch_dir, "files")
    write_csv_batches(lines.repartition(3, "batch_id"), folder)
    got = read_csv_lines(spark, folder, STAGING_SALES_SCHEMA)
    assert got.quarantine.count() == 0
    assert as_bag(got.rows.collect()) == as_bag(lines.collect())


def test_bad_lines_are_quarantined(spark, scratch_dir):
    header = ",".join(STAGING_SALES_SCHEMA.names)
    # Made-up delivery lines for the test: one good, one short, one with a bad number, one with
    # an unclosed quote, one very long, one quoted comma.
    body = [
        '1,Ann,Lamp,2,3.50,2025-01-02,7,1,2025-01-03 02:00:00.000000',
        '2,Bob,Desk,1,2.00,2025-01-02,7,2',
        '3,Cy,Desk,x,2.00,2025-01-02,7,3,2025-01-03 02:00:00.000000',
        '5,"Eve,Desk,1,2.00,2025-01-02,7,5,2025-01-03 02:00:00.000000',
        f'6,"{"long " * 20000}",Desk,1,2.00,2025-01-02,7,6,2025-01-03 02:00:00.000000',
        '4,"Dee, ""D""",Desk,,2.00,,7,4,2025-01-03 02:00:00.000000',
    ]
    folder = os.path.join(scratch_dir, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "batch7.csv"), "w") as f:
        f.write("\n".join([header] + body) + "\n")
    got = read_csv_lines(spark, folder, STAGING_SALES_SCHEMA)
    rows = {r.sale_id: r for r in got.rows.collect()}
    assert set(rows) == {1, 4, 6} and len(rows[6].customer_name) == 100000
    assert rows[1].price == Decimal("3.50") and rows[1].loaded_at == dt.datetime(2025, 1, 3, 2, 0)
    assert rows[4].customer_name == 'Dee, "D"' and rows[4].quantity is None and rows[4].sale_date is None
    bad = {r.line: r.reason for r in got.quarantine.collect()}
    assert bad == {body[1]: "field_count", body[2]: "bad_value", body[3]: "unclosed_quote"}
    assert [(os.path.basename(r.file_name), r.quarantined_lines) for r in got.per_file.collect()] == [("batch7.csv", 3)]
