"""Main-text extraction by site template removal (Bar-Yossef and Rajagopalan, 2002; Gibson et al., 2005).

Every block element's subtree is hashed, the hashes are counted per host, and subtrees that recur across the host's
pages are removed regardless of their markup. Frequency counts cannot detect page-specific boilerplate, such as
reader comments, or the template of a single-page host. Markup heuristics handle those cases afterwards.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.columns import (
    unique_column_name,
    map_rows,
    row_key,
    to_utf8_bytes,
    with_struct_fields,
)
from tickloom.llm.markup import BLOCK_TAGS, normalize_whitespace
from tickloom.llm.page_tree import (
    ARTICLE,
    FURNITURE,
    LIKELY_FURNITURE,
    MAIN,
    Element,
    PageTree,
)
from tickloom.llm.urls import url_host
from tickloom.scaling.lookup import Lookup
from tickloom.storage.scratch import materialize

_PROSE_TAGS = frozenset(
    "blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre".split()
)
_MENU_LINK_SHARE = 0.7
_BODY_SHARE = 1 / 3
_WRAPPER_SHARE = 0.9


def extract_main_text(
    df: DataFrame,
    min_pages: int = 3,
    site_wide_share: float = 0.8,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Replace ``html`` with the main ``text``, its ``n_chars``, and ``template_chars`` (template characters removed).

    A subtree is recurring if it appears on at least ``min_pages`` pages of its host; pages with the same article count
    once. Articles quote each other, so a recurring subtree inside the article is removed only if it appears on at
    least ``site_wide_share`` of the host's pages. Character references are decoded, whitespace is collapsed, and
    blocks are joined with a single space.

    Every row is returned. Null and empty pages produce empty text, and malformed HTML is parsed on a best-effort
    basis. Pages without a host have no template. Long pages are not truncated, duplicate rows get the same result,
    empty input produces empty output, and existing columns with the output names are replaced.

    Counts are partially aggregated before the shuffle and pages are shuffled by row key, so large hosts cause no skew.
    """
    key, compressed_col, templates_col = (
        unique_column_name(df, stem) for stem in ("key", "packed", "found")
    )
    keyed_df = df.withColumn(key, row_key(page_id, url, html))
    page_hashes = map_rows(
        _hash_page, "article long, subtrees array<long>", to_utf8_bytes(html)
    )
    hashes_df = keyed_df.filter(url_host(url) != "").select(
        key, F.xxhash64(url_host(url)), page_hashes
    )
    hashes_df = materialize(
        hashes_df.toDF("key", "host", "outline").select("key", "host", "outline.*")
    )
    subtrees_df = hashes_df.select(
        "key", "host", F.explode("subtrees").alias("subtree")
    )
    matches_df = _find_recurring_subtrees(hashes_df, min_pages, site_wide_share).join(
        subtrees_df, ["host", "subtree"]
    )
    templates_df = (
        matches_df.groupBy("key")
        .agg(F.collect_set(F.struct("subtree", "site_wide")))
        .toDF(key, templates_col)
    )
    # Compress pages before the join shuffles them; this makes them a third smaller than Spark's own codec does.
    pages_df = keyed_df.withColumn(
        compressed_col, map_rows(zstandard.compress, "binary", to_utf8_bytes(html))
    ).drop(html)
    extracted = map_rows(
        _extract_page_text,
        "text string, n_chars long, template_chars long",
        F.col(compressed_col),
        F.col(templates_col),
    )
    return with_struct_fields(pages_df.join(templates_df, key, "left"), extracted).drop(
        key, compressed_col, templates_col
    )


def _find_recurring_subtrees(
    hashes_df: DataFrame, min_pages: int, site_wide_share: float
) -> Lookup:
    """Return ``host``, ``subtree`` and ``site_wide`` for each recurring subtree.

    A null sentinel subtree is appended to every page so that the same aggregation also counts pages per host.
    """
    deduped_df = hashes_df.groupBy("host", "article").agg(
        F.max("subtrees").alias("subtrees")
    )
    subtrees_df = deduped_df.select(
        "host",
        F.explode(F.array_append("subtrees", F.lit(None).cast("long"))).alias(
            "subtree"
        ),
    )
    counts_df = materialize(
        subtrees_df.groupBy("host", "subtree")
        .count()
        .filter(F.col("count") >= min_pages)
    )
    pages_per_host = Lookup(
        counts_df.filter(F.isnull("subtree")).select(
            "host", F.col("count").alias("pages")
        )
    )
    is_site_wide = (F.col("count") >= site_wide_share * F.col("pages")).alias(
        "site_wide"
    )
    return Lookup(
        pages_per_host.join(counts_df.dropna(), ["host"]).select(
            "host", "subtree", is_site_wide
        )
    )


def _hash_page(html: bytes) -> tuple[int | None, list[int]]:
    """Return the hash of the page's article and the sorted, distinct hashes of its block subtrees."""
    page = _Page(html)
    page.delete_furniture()
    return page.marked_article().digest, sorted({block.digest for block in page.blocks})


def _extract_page_text(
    packed: bytes, templates: list[dict] | None
) -> tuple[str, int, int]:
    page = _Page(zstandard.decompress(packed))
    site_wide_by_digest = {
        template["subtree"]: template["site_wide"] for template in templates or ()
    }
    recurring_blocks = [
        block for block in page.blocks if block.digest in site_wide_by_digest
    ]
    site_wide_blocks = [
        block for block in recurring_blocks if site_wide_by_digest[block.digest]
    ]
    page.delete(site_wide_blocks)
    page.delete_furniture()
    non_article_blocks = page.beside_article(recurring_blocks)
    page.delete(non_article_blocks)
    page.delete(page.beside_article(page.link_lists()))
    text = page.text_of(page.article())
    return text, len(text), page.original_size(site_wide_blocks + non_article_blocks)


class _Page:
    """A parsed page that supports incremental removal of subtrees."""

    def __init__(self, html: bytes):
        tree = PageTree(html.decode("utf-8-sig", errors="replace"))
        self._texts = tree.texts
        self._elements = tree.elements
        self._root = tree.root
        self.blocks = [
            element for element in tree.elements if element.tag in BLOCK_TAGS
        ]
        self._original_chars_before = self._chars_before = self._measured()

    def text_of(self, element: Element) -> str:
        """Return the element's remaining text with whitespace normalized."""
        return normalize_whitespace("".join(self._texts[element.first : element.end]))

    def original_size(self, elements: Iterable[Element]) -> int:
        """Return the character count of the given subtrees before any deletions."""
        prefix_sums = self._original_chars_before
        return sum(
            prefix_sums[end] - prefix_sums[start]
            for start, end in _iter_text_ranges(elements)
        )

    def delete(self, elements: Iterable[Element]) -> None:
        """Delete the text of the given subtrees."""
        ranges = list(_iter_text_ranges(elements))
        for start, end in ranges:
            self._texts[start:end] = [""] * (end - start)
        if ranges:
            self._chars_before = self._measured()

    def delete_furniture(self) -> None:
        """Delete elements whose markup identifies them as boilerplate.

        Class names, ids and forms can be false positives, such as a wrapper named ``with-sidebar``. These elements
        are kept if they contain the headline or main element or, on a page with neither, nearly all the text.
        """
        self.delete(self._left(FURNITURE))
        landmarks = [*self._left(MAIN)[:1], *self._headlines()[:1]]

        def is_wrapper(element: Element) -> bool:
            if landmarks:
                return any(_is_within(landmark, element) for landmark in landmarks)
            return self._size(element) >= _WRAPPER_SHARE * self._size(self._root)

        self.delete(
            element
            for element in self._left(LIKELY_FURNITURE)
            if not is_wrapper(element)
        )

    def marked_article(self) -> Element:
        """Return the article container indicated by semantic markup.

        Prefer the article element with the headline, then the common ancestor of all articles, then the main element,
        then the root. Articles that exclude the headline and contain little of the text are ignored as teasers.
        """
        articles, headlines = self._left(ARTICLE), self._headlines()
        with_headline = [
            article
            for article in articles
            if len(headlines) == 1 and _is_within(headlines[0], article)
        ]
        if len(headlines) == 1 and sum(
            map(self._size, articles)
        ) < _BODY_SHARE * self._size(self._root):
            articles = []
        candidates = with_headline[-1:] or articles or self._left(MAIN) or [self._root]
        ancestor = candidates[-1]
        while not _is_within(candidates[0], ancestor):
            ancestor = ancestor.parent
        return ancestor

    def article(self) -> Element:
        """Return the marked article, falling back to the headline's nearest ancestor with enough of the body text."""
        marked = self.marked_article()
        headlines = self._headlines()
        if marked is not self._root or len(headlines) != 1:
            return marked
        ancestor = headlines[0].parent
        h1_size = self._size(headlines[0])
        while ancestor.parent and self._size(ancestor) - h1_size <= _BODY_SHARE * (
            self._size(self._root) - h1_size
        ):
            ancestor = ancestor.parent
        return ancestor

    def beside_article(self, blocks: list[Element]) -> list[Element]:
        """Return the blocks outside the article or, if there is none, non-prose blocks with under half of the text."""
        if not blocks:
            return []
        article = self.article()
        if article is not self._root:
            return [
                block
                for block in blocks
                if block.end <= article.first or block.first >= article.end
            ]
        half_page_size = self._size(article) / 2
        return [
            block
            for block in blocks
            if block.tag not in _PROSE_TAGS and self._size(block) < half_page_size
        ]

    def link_lists(self) -> list[Element]:
        """Return the blocks whose link density exceeds ``_MENU_LINK_SHARE``."""
        link_chars = [0] * (len(self._texts) + 1)
        for element in self._elements:
            if element.tag == "a":
                link_chars[element.end] = self._size(element)
        cumsum = list(accumulate(link_chars))
        return [
            b
            for b in self.blocks
            if cumsum[b.end] - cumsum[b.first] > _MENU_LINK_SHARE * self._size(b) > 0
        ]

    def _measured(self) -> list[int]:
        return [0, *accumulate(map(len, map(str.strip, self._texts)))]

    def _size(self, element: Element) -> int:
        return self._chars_before[element.end] - self._chars_before[element.first]

    def _left(self, purpose: str) -> list[Element]:
        return [
            element
            for element in self._elements
            if element.purpose == purpose and self._size(element)
        ]

    def _headlines(self) -> list[Element]:
        return [
            block for block in self.blocks if block.tag == "h1" and self._size(block)
        ]


def _iter_text_ranges(elements: Iterable[Element]) -> Iterator[tuple[int, int]]:
    """Yield non-overlapping index ranges of the text fragments covered by the given subtrees."""
    prev_end = 0
    for start, end in sorted((element.first, element.end) for element in elements):
        if end > prev_end:
            yield max(start, prev_end), end
            prev_end = end


def _is_within(inner: Element, outer: Element) -> bool:
    return outer.first <= inner.first and inner.end <= outer.end
