"""File exchange: CSV and XML round trips, parsers checked against plain-Python versions, merges."""

from __future__ import annotations

import os
import xml.etree.ElementTree as ET
from decimal import Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F
from tradeflow.sources.delimited import body_lines, parse_id_name_lines, read_csv, write_csv
from tradeflow.sources.tables import read_table
from tradeflow.sources.xml_feeds import parse_documents, shred_items, write_documents


def test_csv_round_trip_keeps_odd_names(spark, tmp_path):
    # Made-up customer names: commas, quotes, blanks, line breaks, Cyrillic, empty and NULL.
    rows = [(1, "Shop, Town"), (2, 'Say "hi"'), (3, "  padded  "), (4, "two\nlines"), (5, "Лавка"), (6, ""), (7, None)]
    df = spark.createDataFrame(rows, "customer_id bigint, customer_name string")
    write_csv(df, str(tmp_path / "out"))
    back = read_csv(spark, str(tmp_path / "out"), "customer_id bigint, customer_name string").collect()
    assert sorted(tuple(r) for r in back) == sorted(rows, key=lambda r: r[0])


def _split_fields(line: str):
    """Plain-Python reference: split at commas outside quotes, unquote quoted fields."""
    fields, cur, quoted = [], "", False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur += ch
        elif ch == "," and not quoted:
            fields.append(cur)
            cur = ""
        else:
            cur += ch
    fields.append(cur)
    out = []
    for f in fields:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out


def _python_csv_rows(body: str):
    lines = body.split("\n")
    if lines and lines[-1] == "":
        lines = lines[:-1]
    good, bad = [], []
    for n, raw in enumerate(lines, start=1):
        text = raw[:-1] if raw.endswith("\r") else raw
        f = _split_fields(text)
        ok = len(f) == 2 and f[0].lstrip("-").isdigit() and f[0].count("-") <= 1 and not f[0].startswith("+")
        if ok and -(2**63) <= int(f[0]) < 2**63:
            good.append((n, int(f[0]), f[1] or None))
        else:
            bad.append(n)
    return good, bad


def test_csv_lines_hand_made(spark):
    # Made-up extract with dirty lines: no separator, bad id, three fields, quoted comma, CRLF, empty name.
    body = '1,Plain\r\n2,"Comma, Inc"\nx1,Bad\nnoseparator\n3,a,b\n4,\n5,"Say ""hi"""\n'
    files = spark.createDataFrame([(1, body)], "file_id long, body string")
    rows = {r.line_number: (r.customer_id, r.customer_name, r.reason) for r in parse_id_name_lines(body_lines(files)).collect()}
    assert rows == {
        1: (1, "Plain", None), 2: (2, "Comma, Inc", None), 3: (None, "Bad", "bad_id"), 4: (None, None, "field_count"),
        5: (None, None, "field_count"), 6: (4, None, None), 7: (5, 'Say "hi"', None),
    }


_PATHS = {
    "supplier_id": ("SupplierID", int), "unit_package_id": ("Package/UnitPackageID", int),
    "outer_package_id": ("Package/OuterPackageID", int), "quantity_per_outer": ("Package/QuantityPerOuter", int),
    "typical_weight_per_unit": ("Package/TypicalWeightPerUnit", "d3"), "lead_time_days": ("LeadTimeDays", int),
    "is_chiller_stock": ("IsChillerStock", "bit"), "tax_rate": ("TaxRate", "d3"), "unit_price": ("UnitPrice", "d2"),
}


def _typed(text, kind):
    if text is None:
        return None
    t = text.strip()
    try:
        if kind is int:
            return int(t)
        if kind == "bit":
            return {"1": True, "0": False}.get(t)
        return Decimal(t).quantize(Decimal("0.001" if kind == "d3" else "0.01"))
    except (ValueError, InvalidOperation):
        return None


def _python_items(file_id, body):
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return None
    out = []
    if root.tag != "StockItems":
        return out
    for pos, item in enumerate(root.findall("Item"), start=1):
        row = {"file_id": file_id, "item_position": pos, "stock_item_name": item.get("Name")}
        for col, (path, kind) in _PATHS.items():
            node = item.find(path)
            row[col] = _typed(node.text if node is not None else None, kind)
        out.append(row)
    return out


def test_xml_write_escapes_and_bits(spark, tmp_path):
    # Made-up item with an ampersand, quotes, a leading blank and a missing element.
    df = spark.createDataFrame(
        [(" Tom & \"Jerry\" <mug>", 1, None, 2, 3, Decimal("1.500"), 4, False, Decimal("15.000"), Decimal("2.50"))],
        "stock_item_name string, supplier_id bigint, unit_package_id int, outer_package_id int, quantity_per_outer int, "
        "typical_weight_per_unit decimal(18,3), lead_time_days int, is_chiller_stock boolean, tax_rate decimal(18,3), "
        "unit_price decimal(18,2)",
    )
    write_documents(df, str(tmp_path / "x"))
    docs = spark.read.text(str(tmp_path / "x"), wholetext=True).withColumn("file_id", F.lit(1))
    back = shred_items(parse_documents(docs, "value")).collect()
    assert len(back) == 1
    r = back[0]
    assert r.stock_item_name == " Tom & \"Jerry\" <mug>" and r.unit_package_id is None and r.is_chiller_stock is False
    assert not r.complete


def test_feed_files_read_from_a_folder(spark, tmp_path):
    # Made-up feed files: one good document and one truncated one.
    folder = tmp_path / "feeds"
    folder.mkdir()
    (folder / "a.xml").write_text(
        '<StockItems><Item Name="Mug &amp; Cup"><SupplierID>3</SupplierID><Package><UnitPackageID>1</UnitPackageID>'
        "<OuterPackageID>2</OuterPackageID><QuantityPerOuter>6</QuantityPerOuter><TypicalWeightPerUnit>0.250"
        "</TypicalWeightPerUnit></Package><LeadTimeDays>7</LeadTimeDays><IsChillerStock>1</IsChillerStock>"
        "<TaxRate>15.000</TaxRate><UnitPrice>n/a</UnitPrice></Item></StockItems>",
        encoding="utf-8",
    )
    (folder / "b.xml").write_text('<StockItems><Item Name="Cut', encoding="utf-8")
    from tradeflow.sources.xml_feeds import read_feed_files, whole_files

    rows = read_feed_files(spark, str(folder)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.stock_item_name, r.supplier_id, r.is_chiller_stock, r.unit_price, r.complete) == ("Mug & Cup", 3, True, None, False)
    bad = parse_documents(whole_files(spark, str(folder))).where("NOT well_formed").collect()
    assert [b.file_path.endswith("b.xml") for b in bad] == [True]


def test_items_only_under_a_stock_items_root(spark):
    # Made-up documents: a declaration and comment before the root, and a document with another root.
    docs = spark.createDataFrame(
        [
            (1, '\ufeff<?xml version="1.0"?>\n<!-- feed -->\n<StockItems><Item Name="A"><SupplierID>1</SupplierID></Item></StockItems>'),
            (2, '<Catalogue><Item Name="B"><SupplierID>2</SupplierID></Item></Catalogue>'),
        ],
        "file_id long, body string",
    )
    parsed = parse_documents(docs)
    assert sorted((r.file_id, r.well_formed, r.feed_root) for r in parsed.collect()) == [(1, True, True), (2, True, False)]
    assert [(r.file_id, r.stock_item_name) for r in shred_items(parsed).collect()] == [(1, "A")]


def test_csv_line_parser_matches_python_splitter_on_random_lines(spark):
    # Made-up lines over a small alphabet, so quotes, commas, digits and blanks meet in every order.
    import random

    rnd = random.Random(7)
    alphabet = ['1', '2', 'a', ',', '"', ' ', '-', 'Z']
    lines = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 9))) for _ in range(3000)]
    lines += ['ab"c,d', '"a,b",c', '1,"x', '1,"', '"1",""', '"', '1,a"b"c', '"1"2,x', '1,"a""b"']
    body = "\n".join(lines) + "\n"
    expected = {n: (i, name) for n, i, name in _python_csv_rows(body)[0]}
    files = spark.createDataFrame([(1, body)], "file_id long, body string")
    got = {
        r.line_number: (r.customer_id, r.customer_name)
        for r in parse_id_name_lines(body_lines(files)).where("reason IS NULL").collect()
    }
    assert got == expected
