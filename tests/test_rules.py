"""Cleaning rules on hand-built odd values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions import dates, files, numbers, text


def one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_clean_nulls_only_the_listed_tokens(spark):
    got = one(spark, text.clean("v"), ["NULL", "null", "N/A", "\tx ", "", "  ", "None", "nan",
                                       "NaN", "<NA>", "　y\x1c", None])
    assert got == [None, "null", "N/A", "x", None, None, None, None, None, None, "y", None]


def test_title_cases_each_run_of_letters(spark):
    got = one(spark, text.clean_title("v"), ["o'neil jean-luc", "SÃO QUIREL", "  gold", "NULL", "",
                                             "mary-ann 2nd"])
    assert got == ["O'Neil Jean-Luc", "São Quirel", "Gold", None, None, "Mary-Ann 2Nd"]


def test_title_is_idempotent(spark):
    once = one(spark, text.clean_title("v"), ["ÉLODIE d'arc", "x-y z"])
    assert one(spark, text.clean_title("v"), once) == once


def test_number_and_integer(spark):
    vals = ["2.7", "-2.7", "12d", "inf", "1e1", " 3 ", "NaN", ".5", "1,499.00", "$5", "10%", "two", ""]
    assert one(spark, numbers.number("v"), vals) == [2.7, -2.7, None, None, 10.0, 3.0, None, 0.5,
                                                     None, None, None, None, None]
    assert one(spark, numbers.integer("v", 1), vals) == [2, -2, 1, 1, 10, 3, 1, 0, 1, 1, 1, 1, 1]


def test_day_first_and_month_first_dates(spark):
    vals = ["2024-01-05", "05-01-2024", "05/01/2024", "2024-02-30", "13-13-2024", "bad-date", "",
            "2024-1-5 3:04:05", "2024-01-05T23:59:59", "05.01.2024", "2024-01-05 24:00:00"]
    jan5 = dt.datetime(2024, 1, 5)
    may1 = dt.datetime(2024, 5, 1)
    assert one(spark, dates.parse_dmy("v"), vals) == [
        jan5, jan5, jan5, None, None, None, None, dt.datetime(2024, 1, 5, 3, 4, 5),
        dt.datetime(2024, 1, 5, 23, 59, 59), None, None]
    assert one(spark, dates.parse_mdy("v"), vals) == [
        jan5, may1, may1, None, None, None, None, dt.datetime(2024, 1, 5, 3, 4, 5),
        dt.datetime(2024, 1, 5, 23, 59, 59), None, None]
    assert one(spark, dates.parse_iso("v"), ["16-01-2024", "2024-01-16"]) == [None, dt.datetime(2024, 1, 16)]


def test_yes_no_flag(spark):
    assert one(spark, text.yes_no("v"), ["Yes", "yes", " YES ", "No", "no", "Y", "TRUE", ""]) == [
        True, True, True, False, False, None, None, None]


def test_round_half_even_after_scaling(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.675,)], "x double")
    assert [r[0] for r in df.select(numbers.round2(F.col("x"))).collect()] == [0.12, 1.01, 2.68]


def test_margin_guards(spark):
    df = spark.createDataFrame([(100.0, 75.0), (0.0, 5.0), (None, 5.0), (10.0, None), (850.0, 400.0)],
                               "sell double, cost double")
    got = [r[0] for r in df.select(numbers.margin_pct(F.col("sell"), F.col("cost"))).collect()]
    assert got == [25.0, None, None, None, 52.94]


@pytest.mark.parametrize("path,name,ext,table,route", [
    ("inbox/d/b/My File-1.CSV", "My File-1.CSV", "csv", "my_file_1", "structured"),
    ("inbox/d/b/orders.csv.bak", "orders.csv.bak", "bak", None, None),
    ("inbox/d/b/.hidden", ".hidden", "", None, None),
    ("inbox/d/b/.hidden.csv", ".hidden.csv", "csv", ".hidden", "structured"),
    ("inbox/d/b/manifest", "manifest", "", None, None),
    ("inbox/d/b/Customers.JSON", "Customers.JSON", "json", "customers", "semi_structured"),
    ("inbox/d/b/événements été.json", "événements été.json", "json", "événements_été", "semi_structured"),
])
def test_file_rules(spark, path, name, ext, table, route):
    df = spark.createDataFrame([(path,)], "path string")
    n = files.file_name("path")
    r = files.route(files.extension(n))
    row = df.select(n, files.extension(n), F.when(r.isNotNull(), files.table_name(n)), r).first()
    assert tuple(row) == (name, ext, table, route)


def test_folder_listing_and_reading_by_extension(spark, tmp_path):
    from ledgerlake.operators.bronze import discover_inputs
    from ledgerlake.sources import file_rows, readers
    batch = tmp_path / "inbox" / "2024-01-01" / "batch-00-00000"
    batch.mkdir(parents=True)
    # Made-up landed files for the test; the second orders its columns otherwise.
    (batch / "My File-1.CSV").write_text(
        'order_id,customer_id,product_id,quantity,unit_price,order_date,status,discount_pct\n'
        '1,,P1,"2",5,2024-01-01,"com,pleted",\n'
        '2,NULL, P2\t,"say ""hi""","1,499.00","line\nbreak",x,5\n')
    (batch / "more.csv").write_text("customer_id,order_id,gift\nC3,3,yes\n")
    (batch / "notes.md").write_text("x")
    listed = file_rows.list_files(spark, str(tmp_path))
    found = {r.file_name: (r.table_name, r.supported) for r in discover_inputs(listed).collect()}
    assert found == {"My File-1.CSV": ("my_file_1", True), "more.csv": ("more", True), "notes.md": (None, False)}
    fields = ["order_id", "customer_id", "product_id", "quantity", "unit_price", "order_date", "status", "discount_pct", "source_file"]
    want = [("1", "", "P1", "2", "5", "2024-01-01", "com,pleted", "", "My File-1.CSV"),
            ("2", "NULL", " P2\t", 'say "hi"', "1,499.00", "line\nbreak", "x", "5", "My File-1.CSV")]
    orders = readers.read_orders_csv(spark, str(tmp_path))
    assert orders.columns == fields
    assert sorted(map(tuple, orders.collect())) == [*want, ("3", "C3", "", "", "", "", "", "", "more.csv")]
    table = readers.read_by_extension(spark, str(batch), ".CSV")
    assert sorted(table.columns) == sorted([*fields, "gift"])
    got = {r.order_id: (r.customer_id, r.product_id, r.gift) for r in table.collect()}
    assert got == {"1": ("", "P1", None), "2": ("NULL", " P2\t", None), "3": ("C3", None, "yes")}
    with pytest.raises(ValueError):
        readers.read_by_extension(spark, str(batch), "md")


def test_number_matches_its_text_once(spark):
    plan = spark.createDataFrame([("1",)], "v string").select(numbers.number("v").alias("n"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 1


def test_strip_takes_white_space_from_either_end(spark):
    vals = ["a", "a ", "\u3000a", "a\x85", "\x1fa b\x7f", "é\xa0", "\x00a\t", " ", "", None]
    assert one(spark, text.strip("v"), vals) == ["a", "a", "a", "a", "a b\x7f", "é", "\x00a", "", "", None]
