"""Extract the main text of web pages by removing each site's template.

Content repeated across a site's pages is treated as template (Bar-Yossef and Rajagopalan, WWW
2002). Each page is parsed once into blocks tagged with the hash of their DOM subtree. Spark counts
the subtrees per host, drops the recurring ones, and concatenates the remaining blocks.

Frequency alone cannot detect an ad that changes on every page, or the template of a single-page
host, so remaining blocks whose markup identifies them as boilerplate are also dropped.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnmill.llm.batches import map_rows
from tarnmill.llm.corpus import text_or_empty
from tarnmill.llm.page_blocks import extract_blocks
from tarnmill.operators.columns import with_column_evaluated_once
from tarnmill.operators.joins import lookup_join, salted_join
from tarnmill.workspace import materialize

HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]+)"
)
PARSED_SCHEMA = """
    page_id bigint, url string, texts array<string>,
    marks array<struct<subtree: bigint, is_prose: boolean, is_furniture: boolean>>"""


def extract_main_text(
    pages: DataFrame,
    *,
    min_pages: int = 3,
    min_prose_pages: int = 5,
    min_prose_ratio: float = 0.8,
    trust_markup: bool = True,
) -> DataFrame:
    """Return `page_id`, `url` and the main `text` extracted from each row's full `html`.

    Character references are decoded, whitespace is collapsed, and blocks are joined in page order
    with a single space.

    A subtree is template if it appears at the same position on at least `min_pages` pages of a
    host. Articles also repeat sentences, so a prose paragraph must appear on `min_prose_pages`
    pages and on `min_prose_ratio` of the host's pages. Duplicate pages count once, so they never
    cause each other's content to be removed. `n_template` counts the blocks removed as template,
    and `n_furniture` the additional boilerplate blocks removed based on their markup (none if
    `trust_markup` is false).

    Null and empty pages produce empty text. A page without a host has no template. Each input row
    produces one output row, even with a null or duplicate id. Other columns are ignored.
    """
    rows = pages.select(
        F.col("page_id").cast("bigint"), F.make_valid_utf8("url"), text_or_empty("html")
    )
    parsed = map_rows(rows, _parse_pages, PARSED_SCHEMA).withColumns(
        {
            "row": F.monotonically_increasing_id(),
            "host": F.nullif(
                F.regexp_extract(F.lower("url"), HOST_PATTERN, 1), F.lit("")
            ),
        }
    )
    parsed = materialize(parsed)
    pages_with_host = parsed.dropna(subset=["host"])

    content_subtrees = F.filter("marks", lambda block: ~block.is_furniture)["subtree"]
    unique_pages = pages_with_host.groupBy(
        "host", F.xxhash64(content_subtrees).alias("content")
    )
    unique_pages = unique_pages.agg(
        F.min(F.array_distinct("marks.subtree")).alias("subtrees")
    )
    unique_pages = materialize(unique_pages)
    pages_per_host = unique_pages.groupBy("host").agg(F.count("*").alias("site_pages"))
    counts = unique_pages.select("host", F.explode("subtrees").alias("subtree"))
    counts = (
        counts.groupBy("host", "subtree").count().filter(F.col("count") >= min_pages)
    )
    site_wide = F.col("count") >= F.greatest(
        F.lit(min_prose_pages), min_prose_ratio * F.col("site_pages")
    )
    recurring = salted_join(counts, pages_per_host, ["host"]).select(
        "host", "subtree", site_wide.alias("site_wide")
    )

    blocks = pages_with_host.select("row", "host", F.inline(F.array_distinct("marks")))
    template = (
        lookup_join(blocks, materialize(recurring), ["host", "subtree"])
        .filter(F.col("site_wide") | ~F.col("is_prose"))
        .groupBy("row")
        .agg(F.collect_list(F.xxhash64("subtree", "is_prose")).alias("template"))
    )
    annotated = lookup_join(parsed, materialize(template), ["row"], "left")

    def label_block(block: Column) -> Column:
        is_template = F.array_contains(
            "template", F.xxhash64(block.subtree, block.is_prose)
        )
        return F.when(is_template, "template").when(
            block.is_furniture & trust_markup, "furniture"
        )

    def count_removed(reason: str) -> Column:
        return F.size(F.filter("fates", lambda label: label == reason)).alias(
            f"n_{reason}"
        )

    main_texts = F.zip_with(
        "texts", "fates", lambda text, label: F.when(label.isNull(), text)
    )
    return with_column_evaluated_once(
        annotated, "fates", F.transform("marks", label_block)
    ).select(
        "page_id",
        "url",
        F.array_join(main_texts, " ").alias("text"),
        *map(count_removed, ("template", "furniture")),
    )


def _parse_pages(rows: Iterator[tuple]) -> Iterator[tuple]:
    for page_id, url, html in rows:
        blocks = extract_blocks(html)
        yield page_id, url, [block.text for block in blocks], [
            block[1:] for block in blocks
        ]
