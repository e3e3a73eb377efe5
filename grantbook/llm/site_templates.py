"""Extract the main text of web pages by removing boilerplate that recurs across a site.

See Gibson, Punera and Tomkins, "The Volume and Evolution of Web Page Templates" (2005). Element subtrees are
hashed and counted per host and per section (a host's pages under the same first path segment). Only the hashes
are shuffled; the pages are parsed again to remove the template.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    col,
    collect_list,
    concat,
    count_distinct,
    explode,
    lit,
    regexp_extract,
    struct,
    when,
)

from grantbook.llm.columns import text_or_empty, url_host, url_path, with_lookup
from grantbook.llm.html_tree import ParsedPage
from grantbook.llm.main_text import ContentExtractor
from grantbook.llm.words import map_text_chunks
from grantbook.operators.joins import join_lookup
from grantbook.operators.projections import unique_column_name
from grantbook.workspace import write_scratch_table

_OUTLINE_TYPE = pa.struct({"story": pa.int64(), "subtrees": pa.list_(pa.int64())})


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum count (``pages``) and fraction (``share``) of a host's or section's pages that must contain a subtree."""

    pages: int
    share: float

    def is_met(self) -> Column:
        return (col("pages") >= self.pages) & (
            col("pages") >= self.share * col("site_pages")
        )


COMMON_THRESHOLD = RecurrenceThreshold(pages=3, share=0.5)
# Articles quote each other, so content inside an article needs a stricter threshold to count as template.
UBIQUITOUS_THRESHOLD = RecurrenceThreshold(pages=5, share=0.8)


def site_templates(
    pages: DataFrame,
    common: RecurrenceThreshold = COMMON_THRESHOLD,
    ubiquitous: RecurrenceThreshold = UBIQUITOUS_THRESHOLD,
) -> DataFrame:
    """Return the ``common`` subtree digests and their ``ubiquitous`` subset for each ``site`` with a template.

    A site is a host, such as ``example.org``, or one of its sections, such as ``example.org/fr``.
    Pages with the same article content count once, so a duplicated article is not mistaken for a template.
    A site's digest list is at most 1 / ``common.share`` times as long as that of its average page.
    """
    url = text_or_empty("url")
    outline = map_text_chunks(
        text_or_empty("html"), _extract_outlines, "story long, subtrees array<long>"
    )
    # Only pages below a segment count towards its section; otherwise versions of one top-level article would form one.
    site_keys = array_compact(
        array(url_host(url), when(url_path(url).rlike("^/[^/]+/."), _url_section(url)))
    )
    parsed_pages = pages.filter(url_host(url) != "").select(
        site_keys.alias("sites"), outline.alias("page")
    )
    page_outlines = write_scratch_table(
        parsed_pages.select("sites", "page.*"), "page-outlines"
    )
    site_outlines = page_outlines.select(
        explode("sites").alias("site"), "story", "subtrees"
    )
    site_counts = site_outlines.groupBy("site").agg(
        count_distinct("story").alias("site_pages")
    )
    occurrences = site_outlines.select(
        "site", "story", explode("subtrees").alias("subtree")
    )
    subtree_counts = occurrences.groupBy("site", "subtree").agg(
        count_distinct("story").alias("pages")
    )
    repeated_subtrees = write_scratch_table(
        subtree_counts.filter(col("pages") >= common.pages), "repeated-subtrees"
    )
    candidates = join_lookup(
        repeated_subtrees,
        site_counts.filter(col("site_pages") >= common.pages),
        ["site"],
        "inner",
    )
    return (
        candidates.filter(common.is_met())
        .groupBy("site")
        .agg(
            collect_list("subtree").alias("common"),
            collect_list(when(ubiquitous.is_met(), col("subtree"))).alias("ubiquitous"),
        )
    )


def _url_section(url: Column) -> Column:
    return concat(
        url_host(url), lit("/"), regexp_extract(url_path(url), "^/([^/]*)", 1)
    )


def _extract_outlines(htmls: pa.Array) -> pa.Array:
    def extract_outline(html: str) -> tuple[int, list[int]]:
        extractor = ContentExtractor(ParsedPage(html))
        return extractor.story(), sorted(extractor.subtrees())

    return pa.array(
        [extract_outline(_decode_html(html)) for html in htmls], _OUTLINE_TYPE
    )


def extract_main_text(
    pages: DataFrame,
    common: RecurrenceThreshold = COMMON_THRESHOLD,
    ubiquitous: RecurrenceThreshold = UBIQUITOUS_THRESHOLD,
) -> DataFrame:
    """Add or replace the ``text`` column with the main content of each full ``html`` document.

    Character references are decoded, and blocks are joined with a single space. Null, empty and template-only
    pages produce an empty string. A page whose ``url`` is null or has no host belongs to no site, so extraction
    relies on its markup alone. All rows are returned, including duplicates.
    """
    templates = write_scratch_table(
        site_templates(pages, common, ubiquitous), "site-templates"
    )
    template_cols = {
        unique_column_name(pages, "host_template"): url_host,
        unique_column_name(pages, "section_template"): _url_section,
    }
    for col_name, get_site_key in template_cols.items():
        lookup = templates.select(
            "site", struct("common", "ubiquitous").alias(col_name)
        )
        pages = with_lookup(pages, lookup, {"site": get_site_key(text_or_empty("url"))})
    return pages.withColumn(
        "text",
        arrow_udf(_extract_main_texts, "string")(text_or_empty("html"), *template_cols),
    ).drop(*template_cols)


def _extract_main_texts(
    htmls: pa.Array, of_hosts: pa.Array, of_sections: pa.Array
) -> pa.Array:
    def extract_page_text(html: pa.Scalar, *nullable_templates: pa.Scalar) -> str:
        extractor = ContentExtractor(ParsedPage(_decode_html(html)))
        if templates := [
            template.as_py() for template in nullable_templates if template.is_valid
        ]:
            common = {digest for template in templates for digest in template["common"]}
            ubiquitous = {
                digest for template in templates for digest in template["ubiquitous"]
            }
            extractor.delete_template(common, ubiquitous)
        return extractor.text()

    return pa.array(map(extract_page_text, htmls, of_hosts, of_sections), pa.string())


def _decode_html(html: pa.Scalar) -> str:
    """Decode as UTF-8, replacing invalid bytes because crawled pages are not always correctly encoded."""
    return str(html.as_buffer(), "utf-8", "replace")
