"""Reading raw yearly CSV files and slicing selections."""

import os

from pyspark.sql import functions as F

from tradelens.operators import flows
from tradelens.sources import read_raw_flow_files


def test_raw_csv_files_keep_codes_as_text_and_take_year_from_name(spark, scratch):
    folder = f"{scratch}/raw"
    os.makedirs(folder)
    # made-up flow files for the test
    with open(f"{folder}/flows_h12_y2019_r2601.csv", "w", encoding="utf-8") as fh:
        fh.write("t,i,j,k,v,q\n2018,10,20,010121,1.5,NA\n2019,10,20,10121,2.0,\n")
    with open(f"{folder}/flows_h12_y2020_r2601.csv", "w", encoding="utf-8") as fh:
        fh.write("t,i,j,k,v,q\n2020,20,10,851712,0.001,3.25\n")
    raw = read_raw_flow_files(spark, f"{folder}/*.csv")
    rows = sorted(tuple(r) for r in raw.collect())
    assert rows == [(2019, 2018, 10, 20, "010121", 1.5, "NA"), (2019, 2019, 10, 20, "10121", 2.0, None),
                    (2020, 2020, 20, 10, "851712", 0.001, "3.25")]
    typed = sorted(tuple(r) for r in flows.normalize_flows(raw).collect())
    assert typed[0][3:] == ("010121", 1500.0, None)
    assert typed[2][3:] == ("851712", 1.0, 3.25)


def test_slice_by_single_year_and_lists(spark):
    fact = spark.createDataFrame(
        [(2018, "A", "B", "010101", 1.0), (2019, "A", "C", "010101", 2.0), (2019, "B", "A", "010101", 3.0)],
        "year int, exporter string, importer string, hs6 string, value double").withColumn(
        "qty", F.lit(None).cast("double"))
    got = flows.slice_flows(fact, years=2019, countries=["A"], partners=["C"]).collect()
    assert [(r["year"], r["exporter"], r["importer"]) for r in got] == [(2019, "A", "C")]
    got = flows.slice_flows(fact, years=(2018, 2019), countries=["A", "B"], side="importer").collect()
    assert sorted(r["value"] for r in got) == [1.0, 3.0]


def test_concordance_file_latin1_keeps_later_line(spark, scratch):
    from tradelens.operators.technology import read_concordance
    from tradelens.sources import read_concordance_file
    folder = f"{scratch}/conc"
    os.makedirs(folder)
    # a made-up concordance file for the test
    text = ('"HS 2012 Product Code","HS 2012 Product Description","SITC Revision 3 Product Code",'
            '"SITC Revision 3 Product Description"\n'
            '10121,"Café, ""raw""",00150 ,x\n020202,b,12345,y\n010121,c,99999,z\n')
    with open(f"{folder}/conc.csv", "w", encoding="latin-1") as fh:
        fh.write(text)
    got = {r["hs6"]: r["sitc3"] for r in read_concordance(read_concordance_file(spark, f"{folder}/conc.csv")).collect()}
    assert got == {"010121": "99999", "020202": "12345"}


def test_document_lines_are_numbered_from_one(spark, scratch):
    from tradelens.operators.technology import parse_hierarchy
    from tradelens.sources import read_document_lines
    folder = f"{scratch}/doc"
    os.makedirs(folder)
    # a made-up category document for the test
    with open(f"{folder}/cats.txt", "w", encoding="utf-8") as fh:
        fh.write("Title\nLDC01 Primary\n001 first\r\n\n002 second\nLDC02 Other\n003 third")
    lines = read_document_lines(spark, f"{folder}/cats.txt")
    rows = [(r["line_no"], r["line"]) for r in lines.orderBy("line_no").collect()]
    assert rows[:3] == [(1, "Title"), (2, "LDC01 Primary"), (3, "001 first")] and len(rows) == 7
    pairs = sorted((r["sitc_group"], r["tech_code"]) for r in parse_hierarchy(lines).collect())
    assert pairs == [("001", "LDC01"), ("002", "LDC01"), ("003", "LDC02")]


def test_json_payloads_read_as_landed_tables(spark, scratch):
    import json
    from tradelens.operators.dims import dim_hs2
    from tradelens.operators.reconciliation import crosscheck
    from tradelens.sources import read_declared_payload_files, read_reference_payload
    folder = f"{scratch}/json"
    os.makedirs(folder)
    # made-up payloads for the test
    with open(f"{folder}/ref.json", "w", encoding="utf-8") as fh:
        json.dump({"results": [{"id": "TOTAL", "text": "TOTAL - All", "parent": "#"},
                               {"id": "01", "text": "01 - Live animals - bovine ", "parent": "TOTAL"},
                               {"id": "0101", "text": "0101 - Horses", "parent": "01"}]}, fh)
    with open(f"{folder}/decl.json", "w", encoding="utf-8") as fh:
        json.dump({"data": [{"period": "2020", "reporterCode": 7, "partnerCode": 0, "flowCode": "X",
                             "primaryValue": 5.0},
                            {"period": "2020", "reporterCode": 7, "partnerCode": 99, "flowCode": "X",
                             "primaryValue": 1.0}]}, fh)
    chapters = dim_hs2(read_reference_payload(spark, f"{folder}/ref.json")).collect()
    assert [(r["hs2"], r["desc_en"]) for r in chapters] == [("01", "Live animals - bovine")]
    members = spark.createDataFrame([("AAA", "A", 0.0, 0.0, 2000, 7)],
                                    "iso3 string, member_name string, lat double, lon double, accession int, "
                                    "declared_code long")
    cross = crosscheck(read_declared_payload_files(spark, f"{folder}/decl.json"), members).collect()
    assert [(r["year"], r["reporter_iso3"], r["partner_iso3"], r["declared_value"]) for r in cross] == [
        (2020, "AAA", "WLD", 5.0)]
