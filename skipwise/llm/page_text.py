"""Main text of web pages, with site templates found by counting element subtrees.

Menus, footers, adverts and the like are known by their tags, roles and class
names. What a site repeats under other names is found by comparing its pages:
every element subtree is hashed, the hashes are counted per host, and subtrees that
recur across many pages with different content are deleted.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skipwise.llm.arrow_columns import append_columns, bounded_slices
from skipwise.session import shared_dir

SLICE_BYTES = 1 << 20
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split())
#: Elements whose end tag may be left out, with the open elements that a new one ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table article body html".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Running text of an article; it stays even if many pages repeat it.
FLOW = HEADINGS | {"p", "li", "ul", "ol", "dl", "dt", "dd", "blockquote", "pre", "figcaption", "table", "tr", "td", "th"}
DROPPED = frozenset(
    "head title script style noscript template nav aside footer button select textarea iframe object svg canvas "
    "audio video dialog menu".split())
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog form menu".split())
DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer menu modal nav navbar navigation newsletter notice popup promo related respond share "
    "sharing sidebar social sponsored subscribe".split())
#: Words that may stand beside those in the name of a part to leave out. Inside the story, names with
#: other words, such as related-work, say what the text is about.
PART_WORDS = frozenset(
    "area articles bar block body box button buttons container content form inner item items link links list media outer "
    "posts section signup slot stories thread top bottom unit widget wrap wrapper".split())
#: Class names on the page as a whole describe it, not a part to leave out.
WHOLE = frozenset({"html", "body", "article", "main"})
#: Ways to leave an element out: for its name, role or as a form, unless it holds the main content; or in any case.
BY_NAME, ALWAYS = 1, 2
NAME = re.compile(r"[A-Za-z0-9]+")


def names_part(tag: str, given: dict[str, str | None], in_story: bool) -> bool:
    """Whether an element's class or id names a part of the page that isn't the story.

    Inside the story all words of a name must do so, and the id of running text is only an anchor.
    """
    names = f"{given.get('class') or ''} {'' if in_story and tag in FLOW else given.get('id') or ''}".lower()
    if DROPPED_NAMES.isdisjoint(NAME.findall(names)):
        return False
    return not in_story or any(
        not DROPPED_NAMES.isdisjoint(words) and all(w in DROPPED_NAMES or w in PART_WORDS or w.isdigit() for w in words)
        for words in map(NAME.findall, names.split()))


class Element:
    __slots__ = ("tag", "parent", "reason", "dropped", "region", "digest", "subtree", "size", "template")

    def __init__(self, tag: str, parent: Element | None, reason: int, region: int, name: str):
        self.tag, self.parent, self.reason, self.region = tag, parent, reason, region
        self.dropped = max(parent.dropped if parent else 0, 0 if tag in WHOLE else reason)
        self.digest = xxhash.xxh64(f"{tag} {name}")
        self.subtree, self.size, self.template = 0, 0, False


class Page(HTMLParser):
    """Blocks of text of a page, each with the element that holds it.

    A region is the sum of 1 in the main part and 2 in an article.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.top = Element("", None, 0, 0, "")
        self.open, self.elements, self.blocks, self.pending = [self.top], [], [], []
        self.contents, self.open_tags = [], Counter()
        self.feed(html)
        self.close()
        while len(self.open) > 1:
            self._end()
        self._break()
        if any(e.dropped == BY_NAME for e in self.contents):
            self._keep_wrappers()

    def _keep_wrappers(self) -> None:
        """Keep elements that were left out for their name but hold the main part or a chief article.

        Chief are the first and the longest article, and others of at least half that
        length unless they are named like comments or adverts themselves.
        """
        found = [e for e in self.contents if e.dropped != ALWAYS]
        articles = [e for e in found if e.tag == "article"]
        longest = max(articles, key=lambda e: e.size, default=None)
        wrappers = set()
        for element in found:
            if (element.tag != "article" or element is longest or element is articles[0]
                    or not element.reason and 2 * element.size >= longest.size):
                while element is not None and element not in wrappers:
                    wrappers.add(element)
                    element = element.parent
        for element in self.elements:
            kept = element.tag in WHOLE or element.reason == BY_NAME and element in wrappers
            element.dropped = max(element.parent.dropped, 0 if kept else element.reason)

    def _break(self) -> None:
        text = " ".join("".join(self.pending).split())
        self.pending.clear()
        if text:
            self.blocks.append((text, self.open[-1]))
            self.open[-1].digest.update(text.encode("utf-8", "replace"))
            self.open[-1].size += len(text)

    def _end(self) -> None:
        self._break()
        element = self.open.pop()
        self.open_tags[element.tag] -= 1
        element.subtree = element.digest.intdigest() - (1 << 63)
        element.parent.digest.update(element.digest.digest())
        element.parent.size += element.size

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br" or tag == "img":
            self.pending.append(" ")
        if tag in INLINE and not attrs or tag in VOID and tag != "hr":
            return
        given = dict(attrs)
        name = f"{given.get('class') or ''} {given.get('id') or ''}"
        reason = 0
        if "hidden" in given or given.get("aria-hidden") == "true":
            reason = ALWAYS
        elif tag == "form" or given.get("role") in DROPPED_ROLES or names_part(tag, given, self.open[-1].region > 0):
            reason = BY_NAME
        if tag in INLINE and not reason:
            return
        self._break()
        if tag == "hr":
            return
        self._close_open(ENDS.get(tag, ()), SCOPES)
        if tag not in INLINE:
            self._close_open({"p"} | (HEADINGS if tag in HEADINGS else set()), SCOPES | {"div", "section", "td", "li"})
        above = self.open[-1]
        main = tag == "main" or given.get("role") == "main"
        region = above.region | main | 2 * (tag == "article")
        if tag in DROPPED or tag == "header" and not region & 2:
            reason = ALWAYS
        element = Element(tag, above, reason, region, name)
        if main or tag == "article":
            self.contents.append(element)
        self.open.append(element)
        self.open_tags[tag] += 1
        self.elements.append(element)

    def _close_open(self, tags, scope) -> None:
        if not any(self.open_tags[tag] for tag in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                while len(self.open) > i:
                    self._end()
                return
            if self.open[i].tag in scope:
                return

    def handle_endtag(self, tag: str) -> None:
        if self.open_tags[tag]:
            while self.open[-1].tag != tag:
                self._end()
            self._end()

    def handle_data(self, data: str) -> None:
        self.pending.append(data)

    def main_blocks(self) -> list[tuple[str, Element]]:
        """Blocks of the main part, or of the body if it has none, without dropped elements.

        Where articles hold most of that text, only they count. Articles beside the
        main part belong to it.
        """
        kept = [(text, e) for text, e in self.blocks if not e.dropped]
        if any(e.region & 1 for _, e in kept):
            kept = [(text, e) for text, e in kept if e.region]
        articles = [(text, e) for text, e in kept if e.region & 2]
        most = 2 * sum(len(text) for text, _ in articles) > sum(len(text) for text, _ in kept)
        return articles if most else kept

    def template_candidates(self) -> set[int]:
        """Hashes of subtrees with text that would go if other pages of the site had them too."""
        return {e.subtree for e in self.elements if e.size and removable(e)}

    def main_text(self, templates: set[int]) -> str:
        for e in self.elements:  # parents come first
            e.template = e.parent.template or e.subtree in templates and removable(e)
        return "\n".join(text for text, e in self.main_blocks() if not e.template)


def removable(element: Element) -> bool:
    """Whether an element may be part of a template: not one that holds an article, nor its running text."""
    if element.region & 2:
        return element.tag not in FLOW and element.tag != "article"
    return element.tag not in {"html", "body", "main"}


def site_templates(pages: DataFrame, min_pages: int) -> DataFrame:
    """Rows (page_id, _templates): hashes of the template subtrees that each page has.

    Pages of a host with equal main text count as one, so copies of an article
    don't turn it into a template.
    """
    shared_dir(pages.sparkSession)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in bounded_slices(batch, "html", SLICE_BYTES):
                found, content = [], []
                for html in piece.column("html").to_pylist():
                    page = Page(html or "")
                    found.append(sorted(page.template_candidates()))
                    content.append(xxhash.xxh64_intdigest("\n".join(
                        t for t, _ in page.main_blocks()).encode("utf-8", "replace")) - (1 << 63))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("page_id"), piece.column("_host"), pa.array(content, pa.int64()),
                     pa.array(found, pa.list_(pa.int64()))], ["page_id", "host", "content", "subtrees"])

    hashed = pages.select("page_id", "_host", "html").mapInArrow(
        candidates, "page_id long, host long, content long, subtrees array<long>").checkpoint()
    each = hashed.select("page_id", "host", "content", F.explode("subtrees").alias("subtree"))
    counts = each.select("host", "subtree", "content").distinct().groupBy("host", "subtree").agg(F.count("*").alias("n"))
    templates = counts.where(F.col("n") >= min_pages).select("host", "subtree")
    return (each.join(templates, ["host", "subtree"]).groupBy("page_id")
            .agg(F.collect_set("subtree").alias("_templates")))


def extract_main_text(pages: DataFrame, min_pages: int = 5) -> DataFrame:
    """``pages`` (page_id, url, html, ...) with text: blocks in page order, one a line.

    A subtree is a template if at least ``min_pages`` pages of its host have it,
    however many pages the host has. Running text of an article stays in any case. A
    null html counts as empty and gives an empty text; pages without a host are
    compared with each other. A column named text in ``pages`` gives way.
    """
    host = F.coalesce(F.lower(F.try_parse_url("url", F.lit("HOST"))), F.lit(""))
    templates = site_templates(pages.withColumn("_host", F.xxhash64(host)), min_pages)
    joined = pages.join(templates, "page_id", "left")

    def extract(batch: pa.RecordBatch) -> list:
        return [[Page(html or "").main_text(set(own or ())) for html, own in
                 zip(batch.column("html").to_pylist(), batch.column("_templates").to_pylist(), strict=True)]]

    return append_columns(joined, "html", "text string", extract).drop("_templates")
