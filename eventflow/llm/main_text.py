"""The main text of web pages, found by the template that the pages of a site share.

A page is a sequence of tokens: its elements, told apart by their path and names, and its texts.
Tokens that occur equally often on every page of a site form an equivalence class.  A class is
valid if an element belongs to it and at least ``MIN_PAGES`` pages and ``MIN_SHARE`` of the site's
pages have it.  As paths tell elements apart, valid classes nest in each other, and together they
are the site's template.

The template's elements are slots, and the slots have roles.  Names show articles, menus, adverts
and the like.  Slots that hold links almost only, over all pages, are menus as well.  Texts that
belong to a class are part of the template and not of any page's content.  The main text of a page
is what is left in the other slots, or in those of its articles where it has any.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.tables import read
from eventflow.llm.url_filter import url_host

MIN_PAGES = 3                  # pages that show a template
MIN_SHARE = 0.01               # keeps a template below 100 average pages
LINK_SHARE = 0.8               # a slot with more of its text in links is a menu
HOT_SHARE = 0.001              # sites with more of all pages are dealt over several tasks

PLAIN, MAIN, ASIDE, CONSTANT = range(4)

BREAKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre
    search section select summary table tbody td tfoot th thead title tr ul""".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# What is still open when another element of the same kind starts.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"),
          "option": ("option",)}
HOLDERS = frozenset("ul ol menu dl table select div section article".split())
MAX_DEPTH = 500                # deeper elements count as their place, as in browsers
ASIDE_TAGS = frozenset("""aside button canvas datalist dialog footer form head header iframe math menu nav noscript
    object script search select style svg template textarea""".split())
ASIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu navigation search".split())
ASIDE_WORDS = frozenset("""ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice
    notices pager pagination popup promo promotion related replies share sharing sidebar signup social sponsor sponsored
    subscribe toolbar widget""".split())
# Names such as "with-sidebar" describe the page around them.
NOT_ITSELF = frozenset("has have hide no not show with without".split())
NAMING = ("id", "class", "role", "hidden")
_UNFINISHED = re.compile(r"<[/!]?[A-Za-z][^<>]*\Z")     # a tag that the end of the page cuts off
_DIGITS = re.compile(r"\d+")
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def names_role(tag: str, attrs: dict[str, str | None], in_main: bool) -> int:
    """What an element's tag, role, id and classes tell about it.

    An article's own header holds its title and is part of it.
    """
    if "hidden" in attrs:
        return ASIDE
    role = (attrs.get("role") or "").lower()
    if role in ASIDE_ROLES:
        return ASIDE
    if tag in ("html", "body"):
        return PLAIN
    for name in f"{attrs.get('id') or ''} {attrs.get('class') or ''}".split():
        words = [w.lower() for w in _WORDS.findall(name)]
        if not ASIDE_WORDS.isdisjoint(words) and NOT_ITSELF.isdisjoint(words) and not (in_main and "header" in words):
            return ASIDE
    if tag in ("article", "main") or role == "main":
        return MAIN
    return ASIDE if tag in ASIDE_TAGS and not (in_main and tag == "header") else PLAIN


class Element:
    """A place in the pages: elements with the same names inside the same place."""

    __slots__ = ("tag", "parent", "key", "role", "in_link", "inside")

    def __init__(self, tag: str = "", label: str = "", attrs: dict | None = None, parent: Element | None = None):
        self.tag, self.parent, self.inside = tag, parent, {}
        self.key = _digest(f"{parent.key if parent else 0}/{label}")
        outer = parent.role if parent else PLAIN
        # What stands in a menu, advert or the like belongs to it.
        self.role = outer if outer == ASIDE else names_role(tag, attrs or {}, outer == MAIN) or outer
        self.in_link = tag == "a" or parent is not None and parent.in_link


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


class Page(HTMLParser):
    """The elements of a page, counted, and its blocks of text as ``(element, text)`` parts."""

    def __init__(self, html: str, root: Element):
        super().__init__(convert_charrefs=True)
        self.open, self.waiting = [root], Counter()
        self.elements, self.blocks = Counter([root]), [[]]
        self.feed(_UNFINISHED.sub("", html))
        self.close()

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are not needed."""
        return j

    def _break(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])

    def _shut(self, tags: tuple[str, ...], within: frozenset[str] = frozenset()) -> None:
        """Close the innermost open element with one of ``tags``, unless one of ``within`` is nearer."""
        if not any(map(self.waiting.__getitem__, tags)):
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                for element in self.open[at:]:
                    self.waiting[element.tag] -= 1
                del self.open[at:]
                return
            if self.open[at].tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BREAKS:
            self._break()
            if self.waiting["p"]:
                self._shut(("p",), HOLDERS)
        elif tag == "br":
            self.blocks[-1].append((self.open[-1], " "))
        if tag in EMPTY or len(self.open) > MAX_DEPTH:
            return
        if tag in CLOSES:
            self._shut(CLOSES[tag], HOLDERS)
        values, label, place = dict(attrs), tag, self.open[-1]
        if attrs:
            label = _DIGITS.sub("0", " ".join([tag, *[f"{n}={values[n]}" for n in NAMING if n in values]]))
        element = place.inside.get(label)
        if element is None:
            element = place.inside[label] = Element(tag, label, values, place)
        self.open.append(element)
        self.waiting[tag] += 1
        self.elements[element] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BREAKS:
            self._break()
        self._shut((tag,))

    def handle_data(self, data: str) -> None:
        self.blocks[-1].append((self.open[-1], data))


def _joined(parts: list[tuple[Element, str]]) -> str:
    return " ".join("".join([text for _, text in parts]).split())


def _text_key(parts: list[tuple[Element, str]], text: str) -> int:
    return _digest(f"{parts[0][0].key}:{text}")


def role_of(element: Element, template: dict[int, int]) -> int:
    """The role of the template's innermost slot around ``element``, or else what names tell."""
    while element is not None:
        role = template.get(element.key, element.role)
        if role != PLAIN:
            return role
        element = element.parent
    return PLAIN


def main_text(page: Page, template: dict[int, int]) -> str:
    """The page's blocks in the template's content slots, one on each line."""
    main, plain, constant = [], [], []
    for parts in page.blocks:
        roles = [role_of(element, template) for element, _ in parts]
        text = _joined([part for part, role in zip(parts, roles) if role != ASIDE])
        if text and MAIN in roles:
            main.append(text)
        elif text:
            constant.append(text)
            if template.get(_text_key(parts, _joined(parts))) != CONSTANT:
                plain.append(text)
    # Where all pages of a site are copies, all their texts are constant.
    return "\n".join(main or plain or constant)


def page_tokens(pages: DataFrame) -> DataFrame:
    """``site, page, token, is_text, times, named, chars, link_chars`` for each distinct token of each page.

    Texts in articles or in places named as menus and the like are no tokens: they never belong to
    a template, or are dropped with it.
    """
    def tokens(batches):
        for batch in batches:
            root, rows = Element(), []
            for site, number, html in zip(*[c.to_pylist() for c in batch.columns]):
                page = Page(html, root)
                chars, links, texts = Counter(), Counter(), Counter()
                for parts in page.blocks:
                    text = _joined(parts)
                    if text and parts[0][0].role == PLAIN:
                        texts[_text_key(parts, text)] += 1
                        for element, part in parts:
                            size, place = len(part.strip()), element
                            while place is not None:
                                if place.tag in BREAKS:
                                    chars[place] += size
                                    links[place] += size * element.in_link
                                place = place.parent
                rows += [(site, number, e.key, False, n, e.role, chars[e], links[e]) for e, n in page.elements.items()]
                rows += [(site, number, key, True, n, CONSTANT, 0, 0) for key, n in texts.items()]
            columns = zip(*rows) if rows else [()] * len(TOKEN_FIELDS)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, TOKEN_FIELDS.values())], names=list(TOKEN_FIELDS))

    return pages.select("site", "page", "html").mapInArrow(
        tokens, "site long, page long, token long, is_text boolean, times int, named int, chars long, link_chars long")


TOKEN_FIELDS = {"site": pa.int64(), "page": pa.int64(), "token": pa.int64(), "is_text": pa.bool_(), "times": pa.int32(),
                "named": pa.int32(), "chars": pa.int64(), "link_chars": pa.int64()}


def site_templates(tokens: DataFrame) -> DataFrame:
    """``site, template``: the tokens of each site's valid classes with their roles.

    An occurrence vector is a count for each page.  Equal vectors are recognised by the number of
    pages and two sums of hashes, which are added up before the shuffle.
    """
    cell = F.xxhash64("page", "times")
    low = F.lit((1 << 31) - 1).cast("long")
    vectors = (tokens.groupBy("site", "token").agg(
        F.count("*").alias("pages"), F.sum(cell.bitwiseAND(low)).alias("low"),
        F.sum(F.shiftrightunsigned(cell, 31).bitwiseAND(low)).alias("high"), F.first("is_text").alias("is_text"),
        F.max("named").alias("named"), F.sum("chars").alias("chars"), F.sum("link_chars").alias("link_chars"))
        .where(F.col("pages") >= MIN_PAGES))
    menu = (F.col("named") == PLAIN) & (F.col("link_chars") > F.col("chars") * LINK_SHARE)
    member = F.struct("token", F.when(menu, ASIDE).otherwise(F.col("named")).alias("role"))
    classes = (vectors.groupBy("site", "pages", "low", "high")
               .agg(F.collect_list(member).alias("members"), F.bool_or(~F.col("is_text")).alias("valid"))
               .where("valid"))
    sizes = classes.groupBy("site").agg(F.max("pages").alias("site_pages"))
    return (classes.join(sizes, "site").where(F.col("pages") >= F.col("site_pages") * MIN_SHARE)
            .groupBy("site").agg(F.flatten(F.collect_list("members")).alias("template")))


def _dealt(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Each page beside its site's template, with large sites dealt over several tasks."""
    share = max(1, int(pages.count() * HOT_SHARE))
    # At most 1 / HOT_SHARE sites are large, so their list may be broadcast.
    hot = F.broadcast(pages.groupBy("site").agg(F.ceil(F.count("*") / share).alias("shares")).where("shares > 1"))
    shares = F.coalesce("shares", F.lit(1))
    left = pages.join(hot, "site", "left").withColumn("share", F.pmod("page", shares)).drop("shares")
    right = (templates.join(hot, "site", "left")
             .select("site", "template", F.explode(F.sequence(F.lit(0).cast("long"), shares - 1)).alias("share")))
    return left.join(right, ["site", "share"], "left")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    White space inside a block becomes one space; blocks are joined by line ends.  Null and empty
    pages have an empty text, repeated rows are kept, and pages without a host count as one site.
    Other columns are ignored.
    """
    sites = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"),
                         F.xxhash64(url_host(F.col("url"))).alias("site"), F.xxhash64("page_id", "url").alias("page"))

    def extract(batches):
        for batch in batches:
            root, texts, templates = Element(), [], {}
            for at, (site, html) in enumerate(zip(batch.column(4).to_pylist(), batch.column(2))):
                if site not in templates:
                    templates[site] = {m["token"]: m["role"] for m in batch.column(3)[at].as_py() or ()}
                texts.append(main_text(Page(html.as_py(), root), templates[site]))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                   pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    dealt = _dealt(sites, site_templates(page_tokens(sites)))
    return dealt.select("page_id", "url", "html", "template", "site").mapInArrow(
        extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read(spark, tables_dir, "pages"))
