"""Column builders against Python's own string, regex and date semantics."""

import json
import re
from datetime import datetime

from pyspark.sql import functions as F

from quarry.functions import dates, metadata, patterns, regex, text, validate
from quarry.functions.payload import payload_record_id
from quarry.operators.runs import entity_type_resolve

# Made-up values for the tests: padding with Unicode blanks, apostrophes,
# digits inside words, non-Latin letters and empty text.
SAMPLES = ["  hello world ", " o'brien　", "a1b c2d", "ÉCOLE élève", "x-ray_vision", "",
           "\tTabbed\n", "ßtraße", "MIXED case-Words", "123 abc", "日本語 text", "mcdonald's", "  ",
           "ǆemal", "o’neil"]


def _eval(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", fn(F.col("v")).alias("r")).orderBy("i").collect()
    return [r.r for r in rows]


def test_strip_matches_python(spark):
    assert _eval(spark, SAMPLES, text.ustrip) == [s.strip() for s in SAMPLES]


def test_title_case_matches_python(spark):
    got = _eval(spark, SAMPLES, text.title_case)
    assert got == [s.title() for s in SAMPLES]


def test_remove_special_chars_matches_python(spark):
    assert _eval(spark, SAMPLES, text.remove_special_chars) == [re.sub(r"[^a-zA-Z0-9\s]", "", s) for s in SAMPLES]


def test_phone_digits(spark):
    values = ["+91-98765-43210", " (555) 010-9999 ", "N/A", "", "+", "٣٤٥٦٧٨٩", None]
    want = ["+919876543210", "5550109999", "", "", "", "٣٤٥٦٧٨٩", None]
    assert _eval(spark, values, text.phone_digits) == want


def test_dates_follow_format_order(spark):
    values = ["2025-1-5", "05-01-2025", "03/04/2026", "31/12/2025", "31/02/2025", "2025/12/31",
              "2025-12-31T23:59:59", "2026-04-18T06:14:53.956888Z", "2026-04-18T06:14:53.9Z",
              "Nov 2, 2023", "nov  2,  2023", "30 JAN 2026", "7 jun 2025", "2025-13-01", "not a date",
              " 2024-02-29 ", "2023-02-29", "2025-12-31T24:00:00", "12345", "2025-06-01t10:00:00"]
    got = _eval(spark, values, dates.normalize_date)
    want = ["2025-01-05", "2025-01-05", "2026-03-04", "2025-12-31", "31/02/2025", "2025-12-31",
            "2025-12-31", "2026-04-18", "2026-04-18",
            "2023-11-02", "2023-11-02", "2026-01-30", "2025-06-07", "2025-13-01", "not a date",
            "2024-02-29", "2023-02-29", "2025-12-31T24:00:00", "12345", "2025-06-01"]
    assert got == want


def test_spark_date_pattern():
    assert dates.spark_date_pattern("YYYY-MM-DD") == "yyyy-MM-dd"
    assert dates.spark_date_pattern(None) == "yyyy-MM-dd"
    assert dates.spark_date_pattern("%d/%m/%Y") == "dd'/'MM'/'yyyy"
    d = datetime(2025, 3, 4)
    assert d.strftime("%d-%m-%Y") == "04-03-2025"


def test_validators(spark):
    cases = [("a.b@x.io", "EMAIL"), ("not-an-email", "EMAIL"), ("27AABCI1234H1Z5", "GSTIN"),
             (" 27aabci1234h1z5 ", "GSTIN"), ("https://x.example/a", "URL"), ("http://x.example:8443", "URL"),
             ("www.x.example", "URL"), ("AB-12_x", "SKU"), ("SKU 1", "SKU"), ("+91 98765", "PHONE"),
             ("12345", "PHONE"), ("", "EMAIL"), (None, "EMAIL"), ("anything", "CITY"), ("x", "email")]
    df = spark.createDataFrame([(i, v, t) for i, (v, t) in enumerate(cases)], "i int, v string, t string")
    got = [r.ok for r in df.select("i", validate.value_is_valid(F.col("v"), F.col("t")).alias("ok"))
           .orderBy("i").collect()]
    assert got == [True, False, True, True, True, False, False, True, False, True, False, True, True, True, False]


def test_snake_case(spark):
    names = ["customer_name", "postalCode", "Product Name ", "a1_b2", "_x", "x__y", "trailing ", "abc\n"]
    got = _eval(spark, names, validate.is_snake_case)
    assert got == [bool(re.match(r"^[a-z0-9]+(_[a-z0-9]+)*$", n)) and not n.endswith("\n") for n in names]


def test_entity_type_normalize(spark):
    want = {"customers": "CUSTOMER", " Customer": "CUSTOMER", "supplier-s": "SUPPLIER_S", "PRODUCTS": "PRODUCT", "widgets": "WIDGETS",
            "sales order": "SALES_ORDER", "s": "S", "others": "OTHER", "ASSETSS": "ASSETSS", "": None, "  ": None, None: None}
    assert _eval(spark, list(want), metadata.normalize_entity_type) == list(want.values())


def test_entity_type_of_runs(spark):
    # Made-up runs: metadata, the source's configuration, and the type they get.
    supported = lambda *types: json.dumps({"supported_entities": types})
    rows = [("entity:customers", supported("customer ", "SUPPLIER"), "CUSTOMER", "HINT"), ("entity:widget", None, "WIDGET", "HINT"),
            ("entity:PRODUCT", supported("CUSTOMER", "SUPPLIER"), None, "UNRESOLVED"), ("entity:PRODUCT", supported(" supplier", "  "), "SUPPLIER", "SOLE_SUPPORTED"),
            ("by:someone", "{broken", None, "UNRESOLVED"), (None, supported("asset"), "ASSET", "SOLE_SUPPORTED"), ("entity: ", supported(), None, "UNRESOLVED")]
    runs = spark.createDataFrame([(f"r{i}", f"s{i}", r[0]) for i, r in enumerate(rows)], "run_id string, source_system_id string, triggered_by string")
    sources = spark.createDataFrame([(f"s{i}", r[1]) for i, r in enumerate(rows)], "source_system_id string, config_json string")
    got = {r.run_id: (r.entity_type, r.reason) for r in entity_type_resolve(runs, sources).collect()}
    assert got == {f"r{i}": r[2:] for i, r in enumerate(rows)}


def test_injection_patterns(spark):
    # Made-up hostile text for the scanner.
    values = ["Robert'); DROP TABLE x;--", "<script>alert(1)</script>", "plain name", "select me",
              "onload=go", "1=1", "price -- note", None, "update-notes.csv"]
    sql_re = re.compile(patterns.SQL_INJECTION_RE, re.IGNORECASE)
    script_re = re.compile(patterns.SCRIPT_INJECTION_RE, re.IGNORECASE)
    assert _eval(spark, values, patterns.sql_injection) == [bool(v and sql_re.search(v)) for v in values]
    assert _eval(spark, values, patterns.script_injection) == [bool(v and script_re.search(v)) for v in values]


def test_clean_ip(spark):
    import ipaddress

    values = ["10.0.0.1", " 192.168.1.255 ", "256.1.1.1", "01.2.3.4", "::1", "2001:db8::1",
              "2001:db8:0:0:0:0:2:1", "::ffff:10.0.0.1", "1::2::3", "junk", "", None, "fe80::1ff:fe23:4567:890a",
              "1:2:3:4:5:6:7:8:9", "12345::1"]

    def want(v):
        if v is None:
            return None
        s = v.strip()
        try:
            ipaddress.ip_address(s)
            return s
        except ValueError:
            return None

    assert _eval(spark, values, patterns.clean_ip) == [want(v) for v in values]


def test_python_patterns_replace_alike_on_the_jvm(spark):
    # Made-up rules: pattern, replacement and text.
    rules = [(r"(?P<first_name>\w+) (?P<rest>\w+)", r"\g<rest>, \g<first_name>", "Ana Lima"), ("a{,2}b", "-", "aaab ab b"), ("[[]x", "(x", "a[x]"),
             (r"(?P<c>.)(?P=c)", r"\1", "aabbcc"), (r"[]a]+", "", "x]a]y"), (r"[^]]", "", "ab]"), ("{x}", "$", "{x} {y}"), (r"(\d)", r"\g<1>0", "a1"), (r"[a&&b]+", "+", "a&b c"),
             (r"x$", "y", "x\n"), (r"\D+\Z", "", "12 pcs"), (r".", "*", "é\r\n"), (r"\bno\b", "yes", "no não"), (r"\[(\w)\]", r"<\1>", "[a][b]")]
    table = spark.createDataFrame(rules, "pattern string, replacement string, text string")
    rule = regex.translate_regex_rule("pattern", "replacement")
    got = table.select("text", rule.alias("r")).select(F.expr("regexp_replace(text, r.java_pattern, r.java_replacement)")).collect()
    assert [r[0] for r in got] == [re.sub(p, new, old) for p, new, old in rules]


def test_record_id_is_found_in_one_pass_over_the_payload(spark):
    # Made-up payloads, some of them broken on purpose.
    want = {None: None, "": None, "[1]": None, "{}": None, '{"id": null}': None, '{"id": "a"': None, '{"id": "  ", "recordId": 5}': "5", '{"recordId": "r", "externalId": " x "}': " x ",
            '{"id": {"a": 1}}': '{"a":1}', '{"id": true, "external_id": "e"}': "true"}
    rows = spark.createDataFrame([(p,) for p in want], "payload string").select("payload", payload_record_id(F.col("payload")).alias("id"))
    assert {r.payload: r.id for r in rows.collect()} == want
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
