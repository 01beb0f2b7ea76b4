"""Every text operator on null, empty, repeated and very long texts, empty tables and extra columns. All texts are made up here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from slotwise.llm import benchmark_leaks, domain_mix, ngram_join, personal_data, quality_outliers, secret_scan, site_templates, toxicity, url_rules, web_archive

PROSE = " ".join(f"word{k % 97} of{k % 89}" for k in range(400))
ROWS = [
    (1, None, "en", "a"), (2, "", "en", "a"), (3, " \n\t ", None, None), (4, "short text", "en", "a"), (5, PROSE, "en", "a"), (5, PROSE, "en", "a"),
    (6, PROSE + " end", None, "a"), (7, "x" * 300_000, "en", None), (8, "tie " * 5_000, "en", "a"),
]
#: Columns with names that the operators use inside.
EXTRA = {"n": 1, "kept": "no", "distance": 2.0, "label": "x", "term": None, "spans": "y", "rate": 3, "component_id": 4}


def _docs(spark, rows=ROWS):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return docs.select("*", *[F.lit(value).cast("string").alias(name) for name, value in EXTRA.items()])


def _labels(spark, rows=((5, 1, 0), (6, 1, 0), (8, 0, 0), (4, None, None))):
    return spark.createDataFrame(list(rows), "doc_id long, quality int, toxic int")


def _benchmark(spark):
    return spark.createDataFrame([(1, "word0 of0 word1 of1 word2 of2 word3 of3"), (2, None), (3, "too short")], "item_id long, text string")


REPORTS = {
    "quality": lambda spark, docs: quality_outliers.judge(docs),
    "join": lambda spark, docs: ngram_join.similar_groups(docs),
    "secrets": lambda spark, docs: secret_scan.find_secrets(docs),
    "toxicity": lambda spark, docs: toxicity.score_texts(docs, _labels(spark)),
    "personal": lambda spark, docs: personal_data.find_personal_data(docs),
}


@pytest.mark.parametrize("report", REPORTS.values(), ids=REPORTS)
def test_one_result_per_row(spark, report):
    assert sorted(r.doc_id for r in report(spark, _docs(spark)).select("doc_id").collect()) == sorted(row[0] for row in ROWS)
    assert report(spark, _docs(spark, [])).count() == 0


def test_filters_keep_columns(spark):
    docs = _docs(spark)
    for kept in (quality_outliers.keep_regular_texts(docs), benchmark_leaks.without_leaks(docs, _benchmark(spark)), personal_data.mask_personal_data(docs)):
        assert kept.columns == docs.columns and kept.count() <= len(ROWS)


def test_leaks_and_rates(spark):
    leaks = benchmark_leaks.find_leaks(_docs(spark), _benchmark(spark)).collect()
    assert sorted((r.doc_id, r.item_id) for r in leaks) == [(5, 1), (6, 1)]
    assert benchmark_leaks.find_leaks(_docs(spark, []), _benchmark(spark)).count() == 0
    rates = {r.doc_id: r for r in domain_mix.mix_to_targets(_docs(spark), domain_mix.quality_domains(_labels(spark))).collect()}
    assert set(rates) == {row[0] for row in ROWS} and all(r.rate >= 0 for r in rates.values())
    assert rates[1].n_tokens == rates[3].n_tokens == 0 and rates[5].n_tokens == 800
    assert domain_mix.mix_to_targets(_docs(spark, []), domain_mix.quality_domains(_labels(spark, []))).count() == 0


def test_pages(spark):
    rows = [(1, None, None), (2, "", ""), (3, "http://a.example/x", "<p>a <b>b</b>&amp;<br>c<div class=ad>no</div><p>d"), (3, "x://", "<div"), (4, "no scheme", "a < b")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit(1)).withColumn("templates", F.lit("x"))
    assert sorted((r.page_id, r.text) for r in site_templates.extract_main_text(pages).collect()) == [(1, ""), (2, ""), (3, ""), (3, "a b& c\nd"), (4, "a < b")]
    assert {(r.page_id, r.host, r.verdict) for r in url_rules.judge_urls(pages, url_rules.SITE_RULES).collect()} == {
        (1, "", "allow"), (2, "", "allow"), (3, "a.example", "allow"), (3, "", "allow"), (4, "", "allow")}
    assert site_templates.extract_main_text(pages.limit(0)).count() == url_rules.judge_urls(pages.limit(0), url_rules.SITE_RULES).count() == 0


def test_archive_records(spark):
    header = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Payload-Digest: sha1:ABC\r\n"
    chunked = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nTransfer-Encoding: chunked\r\n\r\n5\r\n<p>ab\r\n4\r\nc</p\r\n1\r\n>\r\n0\r\n\r\n"
    rows = [(header, bytearray(chunked)), (header, None), (None, None), ("WARC/1.1\r\nWARC-Type: request\r\n", bytearray(b"x"))]
    found = web_archive.derive_records(spark.createDataFrame(rows, "headers string, block binary")).collect()
    assert [r.record_type for r in found] == ["metadata", "conversion"] * 2
    assert all(r.refers_to == "<urn:uuid:1>" and r.source_digest == "sha1:ABC" for r in found)
    assert bytes(found[1].block) == b"abc" and b"source-header-content-type: text/html" in bytes(found[0].block)
