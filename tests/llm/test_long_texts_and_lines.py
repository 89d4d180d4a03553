"""Personal data in texts with very many matches, and lines with single marks.  All contact data is invented."""

import re
import time

from pyspark.sql import functions as F

from tessera.llm import line_rules, personal_data


def luhn(digits):
    total = 0
    for i, digit in enumerate(map(int, reversed(digits))):
        total += digit if i % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


def strict_spans(text):
    """Spans of the strict formats, by the definition."""
    tests = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15)]
    return sorted((m.start(), kind, m.end()) for kind, (pattern, test) in enumerate(tests) for m in re.finditer(pattern, text) if test(m.group()))


def redact(text, spans):
    out, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            out += [text[at:start], f"[{personal_data.KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join(out) + text[at:] if spans else text


def test_strict_spans_and_redaction_equal_plain_python(spark):
    parts = ["a.b@c.example", "10.0.0.1", "999.1.1.1", "4111 1111 1111 1111", "+1 (830) 555-0100", "é 🎉", "12", "x@y.example,", "+44 20 7946 0958 24me@z.example", "1.2.3.4.5", "\n"]
    texts = ["", " ", *parts] + [" ".join(parts[(i * j + j // 3) % len(parts)] for j in range(n)) for i, n in enumerate([3, 40, 700, 1500, 9, 256, 257])]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").withColumn("spans", personal_data.strict_spans(F.col("text")))
    for row in rows.withColumn("hidden", personal_data.redact(F.col("text"), F.col("spans"))).collect():
        assert [tuple(s) for s in row.spans] == strict_spans(texts[row.id])
        assert row.hidden == redact(texts[row.id], strict_spans(texts[row.id]))


def test_a_megabyte_of_numbers_and_addresses_takes_seconds(spark):
    model = personal_data.fit_span_model(spark)
    texts = ["12 34, " * 150_000, "me@site.example " * 60_000]
    found = personal_data.find_personal_data(spark.createDataFrame([(x,) for x in texts], "text string"), model)
    start = time.time()
    out = found.select(F.size("spans").alias("n"), F.length(personal_data.redact(F.col("text"), F.col("spans"))).alias("left")).collect()
    assert sorted((r.n, r.left) for r in out) == [(0, len(texts[0])), (60_000, 8 * 60_000)]
    assert time.time() - start < 60


def test_single_marks_do_not_condemn_a_line(spark):
    good = ["Sales rose 5%.", "AT&T grew.", "Really?! Yes.", "今年的销售额增长了5%，比去年好得多。", "列奥纳多·达·芬奇出生于意大利的芬奇镇，是一位著名的画家。", ""]
    bad = ["Home | News | Sport | About", "BUY NOW!! TODAY!!", "*** $$$ ***", "« Prev · 1 · 2 · 3 · Next »"]
    out = spark.createDataFrame([(x,) for x in good + bad], "line string").where(line_rules.line_passes(F.col("line"))).collect()
    assert {r.line for r in out} == set(good)
