"""Main text of web pages, found by deducing the template that pages of a host share.

A page is a sequence of tags and runs of text. Within a group of pages of one host, tokens
that occur equally often on each page form an equivalence class. A text in the class of an
element around it, in the same order everywhere, comes with that element: it is template. So
classes nest as their elements do, from what stands once on a page to what each entry of a
list repeats. What lies between are slots that differ from page to page. The main text is
what the slots hold, apart from slots inside elements for menus, headers, footers, sidebars,
notices, adverts, forms, comments and code. Articles may share a heading or a closing line by
chance, so their text is template only where many pages show it.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from statistics import fmean

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_PAGES = 128
# So many pages of a layout show its template even where most pages of the group have another,
# and a template's share in articles.
LAYOUT_PAGES = 8
# Fewer pages that share their longest text may be versions of one page.
VERSION_PAGES = 4
# So many hosts with several groups, a few MB, may be broadcast.
MOST_BROADCAST_HOSTS = 100_000

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
             "track", "wbr"}
INLINE_TAGS = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn",
               "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s", "samp", "small", "span",
               "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
SKIPPED_TAGS = {"aside", "button", "dialog", "footer", "form", "head", "header", "iframe", "menu",
                "nav", "noscript", "object", "script", "select", "style", "svg", "template",
                "textarea", "title"}
SKIPPED_ROLES = {"alert", "banner", "complementary", "contentinfo", "dialog", "form", "menu",
                 "navigation", "search"}
SKIPPED_NAMES = {"ad", "ads", "advert", "advertisement", "advertising", "banner", "breadcrumb",
                 "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "disqus",
                 "footer", "header", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
                 "notice", "popup", "promo", "related", "share", "sharing", "sidebar", "signup",
                 "social", "sponsor", "sponsored", "subscribe", "widget"}
# Words that only say which of several menus, footers and so on an element is.
PLACING_WORDS = {"area", "bar", "block", "bottom", "box", "container", "inner", "left", "links", "list",
                 "main", "primary", "right", "secondary", "section", "site", "top", "wrapper", ""}
# Elements that hold main text whatever they are called.
HOLDING_TAGS = {"html", "body", "main", "article", "h1", "h2", "h3", "h4", "h5", "h6"}
# A page's head ends at the first other element, closing tag or not.
HEAD_TAGS = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
_ARTICLE = re.compile(r"/(article|main)\b")
# Elements that only hold code end at their own closing tag, whatever looks like a tag inside.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|noscript|template|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*+)"
    r"((?:=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s\"'>][^\s>]*+)|[^<>])*+)>", re.S | re.I)
_NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_CLOSED_BY = {"p": {"p", "div", "ul", "ol", "table", "section", "article", "h1", "h2", "h3", "h4", "h5",
                    "h6", "blockquote", "pre", "footer", "nav", "aside", "header", "form"},
              "li": {"li"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"},
              "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}


def _skipped(tag: str, attributes: str) -> bool:
    """Whether an element keeps no main text, by its tag, its role, or a class or id that as a
    whole names such an element: ``site-footer`` does, ``has-sidebar`` does not."""
    if tag in SKIPPED_TAGS:
        return True
    if tag in HOLDING_TAGS or not attributes:
        return False
    for kind, *values in _NAMES.findall(attributes):
        for name in "".join(values).lower().split():
            if kind.lower() == "role":
                if name in SKIPPED_ROLES:
                    return True
                continue
            words = set(re.split(r"[^a-z]+", name))
            if words & SKIPPED_NAMES and words <= SKIPPED_NAMES | PLACING_WORDS:
                return True
    return False


def page_tokens(page: str) -> list[tuple[str, str, bool]]:
    """The page's tokens as (place, text, skipped): ``place`` names the open elements, ``text``
    is empty for a tag, and ``skipped`` tells whether an open element keeps no main text."""
    tokens, open_tags, at = [], [], 0

    def text(stop: int) -> None:
        if page[at:stop].strip():
            tokens.append((open_tags[-1][2] if open_tags else "", page[at:stop],
                           bool(open_tags) and open_tags[-1][1]))

    def close(depth: int) -> None:
        while len(open_tags) > depth:
            tag, skipped, place = open_tags.pop()
            tokens.append((f"{place}/end", "", skipped))

    for match in _TOKEN.finditer(page):
        text(match.start())
        at = match.end()
        closing, tag, attributes = match[2], (match[3] or "").lower(), match[4]
        if not tag:
            continue
        if closing:
            depth = max((i for i, held in enumerate(open_tags) if held[0] == tag), default=None)
            if depth is not None:
                close(depth)
            continue
        if tag not in HEAD_TAGS:
            head = next((i for i, held in enumerate(open_tags[:2]) if held[0] == "head"), None)
            if head is not None:
                close(head)
        if tag not in INLINE_TAGS:
            # An opening tag ends elements whose closing tag may be left out.
            for depth in range(len(open_tags) - 1, -1, -1):
                if tag in _CLOSED_BY.get(open_tags[depth][0], ()):
                    close(depth)
                    break
                if open_tags[depth][0] not in INLINE_TAGS:
                    break
        above = open_tags[-1] if open_tags else ("", False, "")
        place = f"{above[2]}/{tag}"
        skipped = above[1] or _skipped(tag, attributes)
        tokens.append((place, "", skipped))
        if tag not in VOID_TAGS:
            open_tags.append((tag, skipped, place))
    text(len(page))
    close(0)
    return tokens


def _in_order(orders: list[list[tuple[str, str]]]) -> Counter:
    """On how many pages each token follows the order that the pages have in common, for the
    tokens of a class as each page orders them."""
    ranks = defaultdict(list)
    for order in orders:
        for at, token in enumerate(order):
            ranks[token].append((at + 1) / (len(order) + 1))
    usual = {token: i for i, token in enumerate(sorted(ranks, key=lambda t: (fmean(ranks[t]), t)))}
    kept = Counter()
    for order in orders:
        # The longest run of tokens in the usual order, by the smallest end of each length.
        ends, runs = [], []
        for token in order:
            length = bisect_left(ends, usual[token])
            ends[length:length + 1] = [usual[token]]
            runs[length:length + 1] = [(token, runs[length - 1] if length else None)]
        run = runs[-1] if runs else None
        while run:
            kept[run[0]] += 1
            run = run[1]
    return kept


def different_pages(pages: list[list[tuple[str, str, bool]]]) -> list[list[tuple[str, str, bool]]]:
    """The pages that tell something about a template: one of each text, none without tokens.

    Versions of a page share its longest text and count as one, unless VERSION_PAGES or more
    have that text, so that it is no page's own."""
    different = list({tuple(text for _, text, _ in page): page for page in pages if page}.values())
    longest = [max((text for _, text, skipped in page if not skipped), key=len, default="") for page in different]
    holders = Counter(text for page in different for text in {text for _, text, _ in page})
    own = {text for text in longest if text and holders[text] < VERSION_PAGES}
    return list({text if text in own else at: page
                 for at, (text, page) in enumerate(zip(longest, different))}.values())


def template_texts(pages: list[list[tuple[str, str, bool]]]) -> set[tuple[str, str]]:
    """Texts, with their places, that belong to the template of a group of pages.

    They occur as often as an element around them, in the same order, on most pages that have
    the element. These are most pages of the group or enough to be a layout of their own. Two of
    several pages may share a title by chance, so two are enough only where there are no more.
    Texts in articles always need enough pages for a layout."""
    different = different_pages(pages)
    counts = [Counter((place, text) for place, text, _ in page) for page in different]
    for count in counts:
        count["", ""] = 1  # the page itself
    having = defaultdict(list)
    for count in counts:
        for token in count:
            having[token].append(count)

    def enough(found: int, element: str, place: str) -> bool:
        least = LAYOUT_PAGES if _ARTICLE.search(place) else max(2, min(3, len(different)))
        return (found >= least and 2 * found > len(having[element, ""])
                and (2 * found > len(different) or found >= LAYOUT_PAGES))

    classes = defaultdict(set)
    for token in [token for token, held in having.items() if token[1] and len(held) > 1]:
        element = token[0]
        while not enough(sum(count[token] == count[element, ""] for count in having[token]), element,
                         token[0]):
            if not element:
                break
            element = element.rpartition("/")[0]
        else:
            classes[element].add(token)
    template = set()
    for element, members in classes.items():
        orders = [list(dict.fromkeys((p, t) for p, t, _ in page if (p, t) in members)) for page in different]
        template |= {token for token, kept in _in_order(orders).items() if enough(kept, element, token[0])}
    return template


def main_text(tokens: list[tuple[str, str, bool]], template: set[tuple[str, str]]) -> str:
    """The text of a page's slots, a line per block. Where elements marked as article or main
    part hold at least half of it, only what they hold counts; else they may be teasers."""
    slots = [bool(text) and not skipped and (place, text) not in template for place, text, skipped in tokens]
    marked = [slot and bool(_ARTICLE.search(place)) for slot, (place, _, _) in zip(slots, tokens)]
    length = lambda chosen: sum(len(text) for (_, text, _), held in zip(tokens, chosen) if held)
    if any(marked) and 2 * length(marked) >= length(slots):
        slots = marked
    blocks, parts = [], []
    for (place, text, _), slot in zip([*tokens, ("/end", "", False)], [*slots, False]):
        if not text:
            tag = place.removesuffix("/end").rpartition("/")[2]
            if tag == "br":
                parts.append(" ")
            elif tag not in INLINE_TAGS:
                blocks.append("".join(parts))
                parts = []
        elif slot:
            parts.append(text)
    lines = (" ".join(html.unescape(block).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, group_pages: int = GROUP_PAGES) -> DataFrame:
    """The main text of every row of ``pages`` (``page_id``, ``url``, ``html``), with its
    length in characters as ``n_chars``.

    Character references are decoded, white space within a block becomes one space, and blocks
    are joined by line breaks. Null and empty pages have an empty text. Pages are compared in
    groups of at most about ``group_pages`` of one host, however many the host has; pages
    without a host form groups of their own.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#]+)", 1)), F.lit(""))
    named = pages.select("page_id", "url", "html", host.alias("host"))
    large = (named.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / group_pages).alias("groups"))
             .where("groups > 1"))
    few = large.limit(MOST_BROADCAST_HOSTS + 1).count() <= MOST_BROADCAST_HOSTS
    grouped = named.join(F.broadcast(large) if few else large, "host", "left").withColumn(
        "part", F.pmod(F.xxhash64("page_id", "url"), F.coalesce("groups", F.lit(1))))
    if not few:  # the join dealt pages by host alone, which would keep a host in one task
        grouped = grouped.repartition("host", "part")

    def extract(group: pa.Table) -> pa.Table:
        read = [page_tokens(page or "") for page in group["html"].to_pylist()]
        template = template_texts(read)
        texts = [main_text(tokens, template) for tokens in read]
        return pa.table({"page_id": group["page_id"], "url": group["url"],
                         "text": pa.array(texts, pa.string()),
                         "n_chars": pa.array([len(text) for text in texts], pa.int64())})

    return grouped.groupBy("host", "part").applyInArrow(
        extract, "page_id long, url string, text string, n_chars long")
