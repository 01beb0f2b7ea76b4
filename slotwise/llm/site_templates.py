"""Main text of web pages without the furniture of their sites.

Element subtrees are hashed and counted per host over all pages; a subtree that
a good part of a host's pages repeat is part of the site's template and is
deleted with its text. Pages with the same main text count once, so copies of an
article do not turn its parts into a template. Elements that are furniture by
their own name (menus, forms, adverts, comments) are left out on any page.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.html_text import Page, read_page
from slotwise.llm.storage import documents, stored

#: Different pages of one host that must repeat a subtree before it counts as
#: template, and the share of the host's different pages that they must exceed.
TEMPLATE_PAGES, TEMPLATE_SHARE = 10, 0.1
#: Template tables are broadcast up to this many hosts' subtrees, and shuffled beyond.
BROADCAST_SUBTREES = 500_000


def _host() -> Column:
    return F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), r"(?s)^.*?://([^/?#]*)", 1).alias("host")



def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The subtrees of each page with a hash of its main text, and a null subtree for the page itself."""
    for batch in batches:
        hosts, hashes, contents = [], [], []
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html")):
            page = read_page(html.as_py() or "")
            found = [None, *{_signed(subtree) for subtree, first, last in page.subtrees if last > first}]
            hosts += [host] * len(found)
            hashes += found
            contents += [_signed(xxhash.xxh64_intdigest("\n".join(page.blocks).encode("utf-8", "replace")))] * len(found)
        columns = [pa.array(hosts, pa.string()), pa.array(hashes, pa.int64()), pa.array(contents, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["host", "subtree", "content"])


def _main_text(page: Page, templates: set[int]) -> str:
    """The blocks outside template subtrees. A subtree with most of the page's text is its content, also if copied."""
    removed: set[int] = set()
    total = sum(map(len, page.blocks))
    for subtree, first, last in page.subtrees:
        if last > first and _signed(subtree) in templates and 2 * sum(map(len, page.blocks[first:last])) < total:
            removed.update(range(first, last))
    return "\n".join(block for k, block in enumerate(page.blocks) if k not in removed)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            _main_text(read_page(html.as_py() or ""), set(templates.as_py() or ()))
            for html, templates in zip(batch.column("html"), batch.column("templates"))
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def site_templates(pages: DataFrame) -> DataFrame:
    """``host, templates, subtrees``: the hashes of the subtrees that enough different pages of the host repeat, and their number."""
    is_page = F.col("subtree").isNull()
    return (
        pages.select(_host(), "html").mapInArrow(_subtrees, "host string, subtree long, content long")
        .groupBy("host", "subtree").agg(F.countDistinct("content").alias("pages")).filter(is_page | (F.col("pages") >= TEMPLATE_PAGES))
        .groupBy("host").agg(F.max(F.when(is_page, F.col("pages"))).alias("all"), F.collect_list(F.when(~is_page, F.struct("subtree", "pages"))).alias("common"))
        .select("host", F.filter("common", lambda s: s["pages"] > TEMPLATE_SHARE * F.col("all"))["subtree"].alias("templates"))
        .withColumn("subtrees", F.size("templates")).filter("subtrees > 0")
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page.

    Blocks of text are joined by line breaks; white space within a block is one
    space. A null or empty page gives an empty text, a null url belongs to the
    host without a name, and repeated rows each give a row.
    """
    templates = stored(site_templates(pages), "site-templates")
    small = (templates.agg(F.sum("subtrees")).first()[0] or 0) <= BROADCAST_SUBTREES
    templates = templates.drop("subtrees")
    id_type = pages.schema["page_id"].dataType.simpleString()
    return (
        pages.select("page_id", "url", "html", _host()).join(F.broadcast(templates) if small else templates, "host", "left")
        .mapInArrow(_texts, f"page_id {id_type}, url string, text string, n_chars long")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    return extract_main_text(documents(spark, data_dir, "pages"))
