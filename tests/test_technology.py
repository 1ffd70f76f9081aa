from pyspark.sql import functions as F

from tradelens.operators import technology


def lines(spark, texts, doc="d"):
    return spark.createDataFrame([(doc, i + 1, t) for i, t in enumerate(texts)], "doc string, line_no long, line string")


def test_parse_hierarchy_attaches_groups_to_latest_heading(spark):
    doc = lines(spark, ["001 x", "LDC01 a", "002 y", "0031 z", "LDC02 b", "004 w", "Page 3", "   005   v  "])
    got = {(r["sitc_group"], r["tech_code"]) for r in technology.parse_hierarchy(doc).collect()}
    assert got == {("002", "LDC01"), ("004", "LDC02"), ("005", "LDC02")}


def test_parse_hierarchy_ignores_copies_and_empty_labels(spark):
    rows = [("d", 1, "LDC01 a"), ("d", 2, "002 y"), ("d", 2, "002 y"), ("d", 3, "003"), ("d", 4, "LDC02")]
    doc = spark.createDataFrame(rows, "doc string, line_no long, line string")
    got = sorted((r["sitc_group"], r["tech_code"]) for r in technology.parse_hierarchy(doc).collect())
    assert got == [("002", "LDC01")]


def test_conflicting_group_is_one_finding(spark):
    doc = lines(spark, ["LDC01 a", "002 y", "LDC02 b", "002 y", "LDC01 again", "003 z", "LDC01 a", "003 z"])
    found = technology.check_hierarchy_conflicts(technology.parse_hierarchy(doc)).collect()
    assert [(r["sitc_group"], r["n_categories"]) for r in found] == [("002", 2)]


def test_category_set_differences(spark):
    tiers = technology.tier_table(spark)
    headings = [f"LDC{n:02d} label" for n in range(1, 11)] + ["LDC99 none", "LDC42 stray"]
    got = {(r["tech_code"], r["found_in"]) for r in technology.check_category_set(lines(spark, headings), tiers).collect()}
    assert got == {("LDC42", "document")}
    got = {(r["tech_code"], r["found_in"]) for r in technology.check_category_set(lines(spark, headings[:9]), tiers).collect()}
    assert got == {("LDC10", "expected"), ("LDC99", "expected")}


def test_dim_tech_takes_last_heading_label(spark):
    doc = lines(spark, ["LDC01  Primary goods ", "001 x", "LDC01 Primary goods (cont.)  "])
    got = technology.dim_tech(doc, technology.tier_table(spark)).collect()
    assert [(r["tech_code"], r["label_en"], r["tier"], r["tier_rank"]) for r in got] == [
        ("LDC01", "Primary goods (cont.)", "Primary", 1)]


def test_concordance_keeps_later_line_and_cleans_codes(spark):
    rows = [(1, " 10121 ", "a", " 0101 ", "s"), (2, "020202", "b", "12345", "s"), (3, "10121", "c", "99999 ", "s")]
    conc = spark.createDataFrame(rows, "line_no long, hs_code string, hs_description string, sitc_code string, "
                                       "sitc_description string")
    got = {r["hs6"]: r["sitc3"] for r in technology.read_concordance(conc).collect()}
    assert got == {"010121": "99999", "020202": "12345"}


def test_lookup_falls_back_and_enrichment_marks_unknown(spark):
    conc = spark.createDataFrame([("010101", "00110"), ("020202", "99900"), ("030303", "01")], "hs6 string, sitc3 string")
    pairs = spark.createDataFrame([("d", "001", "LDC01")], "doc string, sitc_group string, tech_code string")
    lookup = technology.tech_lookup(conc, pairs)
    got = {r["hs6"]: r["tech_code"] for r in lookup.collect()}
    assert got == {"010101": "LDC01", "020202": "LDC99", "030303": "LDC99"}
    tech = technology.dim_tech(lines(spark, ["LDC01 a", "LDC99 b"]), technology.tier_table(spark))
    fact = spark.createDataFrame([(2020, "A", "B", "010101", 1.0), (2020, "A", "B", "040404", 1.0)],
                                 "year int, exporter string, importer string, hs6 string, value double"
                                 ).withColumn("qty", F.lit(None).cast("double"))
    enriched = {r["hs6"]: (r["hs2"], r["tech_code"], r["tier"])
                for r in technology.enrich_fact(fact, lookup, tech).collect()}
    assert enriched == {"010101": ("01", "LDC01", "Primary"), "040404": ("04", None, "Unclassified")}


def _latest_heading_pairs(rows):
    """Brute force: walk each document in line order, carrying the latest heading."""
    import re
    # Java's (?U) flag is the default for Python string patterns
    heading = re.compile(technology.HEADING_PATTERN.removeprefix("(?U)"))
    group = re.compile(technology.GROUP_PATTERN.removeprefix("(?U)"))
    by_doc = {}
    for doc, line_no, text in rows:
        by_doc.setdefault(doc, {}).setdefault(line_no, text)
    pairs = set()
    for doc, doc_lines in by_doc.items():
        current = None
        for line_no in sorted(doc_lines):
            text = doc_lines[line_no]
            h, g = heading.match(text), group.match(text)
            if h:
                current = h.group(1)
            if g and current:
                pairs.add((doc, g.group(1), current))
    return pairs


def test_blocked_heading_scan_equals_a_sequential_walk(spark):
    import random
    rng = random.Random(7)
    texts = ["LDC0{} label", "0{}1 group", "1{}2 other", "Page {}", "{}", "  0{}5   spaced  "]
    rows, seen = [], set()
    for doc in ("a", "b", "c"):
        line_no = 0
        for _ in range(60):
            line_no += rng.choice([1, 1, 2, 5])  # gaps in the numbering
            text = rng.choice(texts).format(rng.randint(1, 9))
            rows.append((doc, line_no, text))
            if rng.random() < 0.1:  # an exact repeated line
                rows.append((doc, line_no, text))
    rows.append(("a", 0, "004 before any heading"))
    frame = spark.createDataFrame(rows, "doc string, line_no long, line string")
    want = _latest_heading_pairs(rows)
    assert want
    for block in (1, 2, 3, 7, technology.SCAN_BLOCK_LINES):
        got = {(r["doc"], r["sitc_group"], r["tech_code"])
               for r in technology.parse_hierarchy(frame, block_lines=block).collect()}
        assert got == want, block
