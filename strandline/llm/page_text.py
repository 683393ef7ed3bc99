"""Main text of web pages, from markup and from what pages with neighbouring addresses share.

A page is a list of text blocks.  Markup rules out menus, footers, adverts, forms, scripts and
the like.  Every page is compared with the page before and after it in the order of URL paths
on their host, among those that name their article or among the others: blocks are aligned by longest common subsequence, and those that both pages
share look like template, not text.  Where a page names its article, its markup has the last
word, since articles quote each other too; on other pages, shared blocks go.
"""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strandline.operators.common import bounded_broadcast
from strandline.session import stage_table

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold main text.
NEVER = frozenset("aside button canvas dialog footer form head iframe menu nav noscript object option script select "
                  "style svg template textarea title".split())
ARTICLE = frozenset(["article", "main"])
#: Whole class names and ids that mark what surrounds an article.
MARKED = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies cookie-banner "
                   "cookie-notice footer menu modal nav navbar navigation newsletter notice popup promo related share sidebar "
                   "site-footer site-header social sponsor sponsored subscribe toolbar widget".split())
#: The same for what readers write; articles in there are comments.
REMARKS = frozenset("comment comments comment-list reader-comments".split())
ROLES = frozenset("banner complementary contentinfo form menu menubar navigation search".split())
#: Elements that end an open paragraph, as browsers read them.
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 "
                           "h6 header hr main menu nav ol p pre section table ul".split())
#: Elements whose start ends an open one of the same group, up to the element that holds the group.
ENDS_SIBLING = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
HOLDERS = frozenset("ul ol menu dl table".split())
HEAD = frozenset("base link meta noscript script style template title".split())
#: How much a block counts as main text: in an article, in an article that marks would rule out, or elsewhere.
ARTICLE_TEXT, MARKED_ARTICLE, OTHER_TEXT = 2, 1, 0
#: Most pages with shared blocks that every task may hold, about 100 bytes each.
MOST_SHARED = 500_000


class _Blocks(HTMLParser):
    """Collects blocks as (text, how much it counts)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Per open element: its name, whether it is out, whether only marks say so, and how its text counts.
        self.open: list[tuple[str, bool, bool, int]] = []
        self.blocks: list[tuple[str, int]] = []
        self.parts: list[str] = []

    def state(self) -> tuple[bool, bool, int]:
        return self.open[-1][1:] if self.open else (False, False, OTHER_TEXT)

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts.clear()
        if text:
            self.blocks.append((text, self.state()[2]))

    def end_open(self, tag: str) -> None:
        """Close what may not stay open when ``tag`` starts, though the page does not say so."""
        if tag not in HEAD and any(name == "head" for name, *_ in self.open):
            self.handle_endtag("head")
        closes = ("p",) if tag in ENDS_PARAGRAPH else ENDS_SIBLING.get(tag, ())
        for i in range(len(self.open) - 1, -1, -1):
            name = self.open[i][0]
            if name in closes:
                del self.open[i:]
            elif name not in INLINE and (name in HOLDERS or "p" in closes):
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.flush()
        self.end_open(tag)
        if tag in VOID:
            return
        out, by_marks, counts = self.state()
        named = dict(attrs)
        names = {n for key in ("class", "id") for n in (named.get(key) or "").lower().split()}
        role = (named.get("role") or "").lower()
        never = tag in NEVER and tag != "form" or "hidden" in named or bool(names & REMARKS)
        marked = (tag == "form" or tag == "header" and counts == OTHER_TEXT or role in ROLES
                  or tag not in ("html", "body", "article", "main") and bool(names & MARKED))
        if never:
            out, by_marks = True, False
        elif (tag in ARTICLE or role == "main") and (by_marks or not out):
            # Marks on what is around an article say nothing about the article.
            out, by_marks, counts = False, False, MARKED_ARTICLE if out else max(counts, ARTICLE_TEXT)
        elif marked and not out:
            out, by_marks = True, True
        self.open.append((tag, out, by_marks, counts))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        if not self.state()[0]:
            self.parts.append(data)


def page_blocks(html: str | None) -> list[tuple[str, int]]:
    """Blocks that markup does not rule out, in page order; none for a null or empty page."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks


def common_subsequence(a: list, b: list) -> list[tuple[int, int]]:
    """Index pairs of a longest common subsequence, by bit-parallel rows of the length table."""
    where: dict = {}
    for j, y in enumerate(b):
        where[y] = where.get(y, 0) | 1 << j
    full = (1 << len(b)) - 1
    row, rows = full, []
    for x in a:
        hits = row & where.get(x, 0)
        row = (row + hits | row - hits) & full
        rows.append(row)
    # A zero bit j in row i: the length grows from column j to j + 1.
    pairs, i, j = [], len(a) - 1, len(b)
    while i >= 0 and j > 0:
        if rows[i] >> (j - 1) & 1:
            j -= 1
        elif i and not rows[i - 1] >> (j - 1) & 1:
            i -= 1
        else:
            pairs.append((i, j - 1))
            i, j = i - 1, j - 1
    return pairs[::-1]


def shared_blocks(own: list[str], other: list[str]) -> list[int]:
    """Own blocks that the other page has too; none if these are all, for then it is a copy and no template."""
    shared = [i for i, _ in common_subsequence(own, other)]
    return [] if len(shared) == len(own) else shared


def _host_and_path(url: str | None) -> tuple[str, str]:
    try:
        parts = urlsplit(url or "")
        return (parts.hostname or "").lower(), parts.path
    except ValueError:
        return "", url or ""


def neighbours(pages: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place`` and ``next_place`` in the order of the columns, over the whole table.

    Rows are range-sorted and written; a row's successor is the next in its file, and the
    first of the next file for the last one.  Only one row per file meets in one task.
    """
    placed = stage_table(pages.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("file", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()),
                         "ordered-pages")
    ends = placed.groupBy("file").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    ends = ends.select(F.col("last").alias("place"), F.lead("first").over(W.orderBy("file")).alias("first"),
                       F.lit(True).alias("is_last"))
    return placed.join(ends, "place", "left").withColumn(
        "next_place", F.when(F.col("is_last"), F.col("first")).otherwise(F.col("place") + 1)).drop("file", "first", "is_last")


def page_texts(pages: DataFrame) -> DataFrame:
    """Add ``text`` to every page, and ``n_shared``; other columns but ``html`` are kept.

    White space in a block becomes one space, and blocks are joined by one.  Null and empty
    pages, and pages with nothing but what surrounds an article, get an empty text.
    Repeated pages stay, and a copy next to a page deletes nothing from it.  ``n_shared`` counts
    the blocks of the text that a neighbouring page has too: boilerplate that an article may hold.
    """
    kind = T.StructType([T.StructField("host", T.StringType()), T.StructField("path", T.StringType()),
                         T.StructField("names_article", T.BooleanType()), T.StructField("blocks", T.ArrayType(T.StringType()))])

    @F.pandas_udf(kind)
    def extract(html, url):
        import pandas as pd

        rows = []
        for page, address in zip(html, url):
            blocks = page_blocks(page)
            most = max((counts for _, counts in blocks), default=OTHER_TEXT)
            rows.append((*_host_and_path(address), most != OTHER_TEXT, [text for text, counts in blocks if counts == most]))
        return pd.DataFrame(rows, columns=["host", "path", "names_article", "blocks"])

    # A page's own columns travel in one, so that none can clash with those made here.
    kept = [c for c in pages.columns if c not in ("html", "text", "n_shared")]
    own = pages.select(F.struct(*kept).alias("own"), extract("html", "url").alias("page"))
    read = stage_table(own.select("own", "page.*", F.monotonically_increasing_id().alias("row")), "page-blocks")
    # Texts stay where they are: pages are put in order and compared by the hashes of their blocks.
    marks = F.transform("blocks", lambda block: F.xxhash64(block))
    ordered = neighbours(read.where(F.size("blocks") > 0).select("row", "own", "names_article", "host", "path", marks.alias("marks")),
                         ["names_article", "host", "path", "own"]).drop("own", "path")
    after = ordered.select(F.col("place").alias("next_place"), F.col("row").alias("next_row"), F.col("host").alias("next_host"),
                           F.col("names_article").alias("next_names_article"), F.col("marks").alias("next_marks"))

    @F.pandas_udf(T.StructType([T.StructField("own", T.ArrayType(T.IntegerType())),
                                T.StructField("next", T.ArrayType(T.IntegerType()))]))
    def align(own, following):
        import pandas as pd

        return pd.DataFrame([(shared_blocks(list(a), list(b)), shared_blocks(list(b), list(a)))
                             for a, b in zip(own, following)], columns=["own", "next"])

    pairs = (ordered.join(after, "next_place").where("host = next_host and names_article = next_names_article")
             .select("row", "next_row", align("marks", "next_marks").alias("both")))
    shared = (pairs.select(F.inline(F.array(F.struct("row", F.col("both.own").alias("shared")),
                                            F.struct(F.col("next_row").alias("row"), F.col("both.next").alias("shared")))))
              .where(F.size("shared") > 0).groupBy("row").agg(F.array_distinct(F.flatten(F.collect_list("shared"))).alias("shared")))
    # Few pages share a block; up to the limit, they go to the texts and no text moves.
    shared = bounded_broadcast(stage_table(shared, "shared-blocks"), MOST_SHARED)
    own_blocks = F.filter("blocks", lambda b, i: F.col("names_article") | F.col("shared").isNull() | ~F.array_contains("shared", i))
    n_shared = F.when(F.col("names_article") & F.col("shared").isNotNull(), F.size("shared")).otherwise(0)
    return read.join(shared, "row", "left").select("own.*", F.array_join(own_blocks, " ").alias("text"), n_shared.alias("n_shared"))


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page, its length in characters, and how many of its blocks a neighbouring page has too."""
    texts = page_texts(spark.read.parquet(f"{root}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_shared")
