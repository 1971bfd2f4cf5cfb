"""Main text of web pages: page structure, and a style tree of each site for what structure doesn't tell.

Menus, footers, forms, adverts, comments and the like are known by their element or by
the names that pages give them. What is left of all pages of a host is merged into one
tree: a branch that looks the same on most pages and holds the same text there has a low
entropy, hence little importance, and is removed. What elements of the same kind are worth
on all hosts counts too, like half a page, so that few pages of a host tell little by themselves.
Where a page marks its article, a branch inside has to be less important still to be removed.

A site's tree grows with its pages, so no page gets the whole of it: each page is joined
only to what the trees say about its own elements.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from sitekpi.llm.arrow import add_columns
from sitekpi.session import materialize

# Branches below this importance are removed: with 0.1, text found on most pages of a host.
MIN_IMPORTANCE = 0.1
# The same inside article and main elements: text found on nearly all pages of a host.
MIN_MARKED_IMPORTANCE = 0.05
# Pages that the average importance of an element's kind over all hosts counts for.
PRIOR_PAGES = 0.5
# Elements nested deeper than this become part of the one around them.
MAX_DEPTH = 200
# Weight of the children's importance for each further style of an element.
DAMPING = 0.9
# Stands for all looks of an element, where a text's hash stands for one.
ANY_LOOK = 0

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|svg|title|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>",
    re.S | re.I,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_INLINE = set("a abbr b bdi bdo big cite code data dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that end an open one of the same kind, and where the search for it stops.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_STOPS = set("ul ol dl table select article section div main body".split())

_ASIDE = set("head nav footer aside form button select menu dialog label fieldset".split())
_ASIDE_NAMES = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus "
    "footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices outbrain pager pagination popup promo promoted "
    "related recommended replies search share sharing sidebar signup social sponsor sponsored subscribe taboola toolbar widget".split()
)
_HEADER_NAMES = {"header", "banner"}
# Words that say where or how large a part of the page is, not what it is.
_PLACE_NAMES = set(
    "area article articles bar block body bottom box center col column container content footer form global group header inner item items left "
    "links list main mobile outer page panel post posts primary right row secondary section site stories sub text title top wrap wrapper".split()
)
# Elements by which a page marks its article.
_MARKS = ("article", "main")


def _names(term: str) -> set[str]:
    """Words of a class, id or role that say what an element is; none if they say more than one thing, as in ``share-price``."""
    words = {w.lower() for w in _WORDS.findall(term)} - _PLACE_NAMES | {w for w in (term.lower(),) if w in _HEADER_NAMES | _ASIDE_NAMES}
    return words if words <= _ASIDE_NAMES | _HEADER_NAMES else set()


class Node:
    """An element: tag, names (of what it is, by class, id and role), label for comparison, children (nodes and strings)."""

    __slots__ = ("tag", "names", "label", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.children, self.names, self.label = tag, [], frozenset(), tag
        if attributes and (found := _NAMED.findall(attributes)):
            text = " ".join("".join(x) for x in found)
            self.names, self.label = frozenset(w for term in text.split() for w in _names(term)), f"{tag} {text}"


def parse(source: str) -> Node:
    """The element tree; unclosed and wrongly nested elements end where a browser would end them."""
    root = Node("html")
    stack, at = [root], 0
    for m in _TOKEN.finditer(source):
        if m.start() > at:
            stack[-1].children.append(source[at : m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if m[2]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    if i >= MAX_DEPTH and tag not in _INLINE:
                        stack[-1].children.append(" ")
                    break
            continue
        if tag in ("html", "body"):
            continue
        ends = _ENDS.get(tag, set() if tag in _INLINE or tag in _VOID else {"p"})
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in ends:
                del stack[i:]
                break
            if stack[i].tag in _STOPS:
                break
        node = Node(tag, m[4])
        if len(stack) < MAX_DEPTH:
            stack[-1].children.append(node)
        else:
            stack[-1].children.append("" if tag in _INLINE else " ")
            node.children = stack[-1].children
        if tag not in _VOID:
            stack.append(node)
    if at < len(source):
        stack[-1].children.append(source[at:])
    return root


def _holds(node: Node, tags: tuple[str, ...], outside: str = "") -> bool:
    """Whether the branch has an element of these kinds below it, not counting those in ``outside`` elements."""
    return any(isinstance(c, Node) and (c.tag in tags or c.tag != outside and _holds(c, tags, outside)) for c in node.children)


def _holds_body(node: Node, n_chars: int) -> bool:
    """Whether the page's own text is in the branch; ``n_chars`` is the length of all text of the page.

    Teasers and comments can be article elements too, so these tell it only of a branch
    with half of the page's text.
    """
    return _holds(node, ("main", "h1"), "article") or _holds(node, ("article",)) and 2 * len(node_text(node)) >= n_chars


def _is_aside(node: Node, in_article: bool, n_chars: int) -> bool:
    """Whether structure tells that the branch is not part of the page's own text."""
    if node.tag in _ASIDE:
        return not (node.tag == "form" and _holds_body(node, n_chars))
    if not in_article and (node.tag == "header" or node.names & _HEADER_NAMES):
        return 2 * len(node_text(node)) < n_chars
    return bool(node.names & _ASIDE_NAMES) and node.tag != "main" and not _holds_body(node, n_chars)


def _prune(node: Node, n_chars: int, in_article: bool = False) -> None:
    in_article = in_article or node.tag in _MARKS
    node.children = [c for c in node.children if isinstance(c, str) or not _is_aside(c, in_article, n_chars)]
    for c in node.children:
        if isinstance(c, Node):
            _prune(c, n_chars, in_article)


def page_tree(source: str) -> Node:
    """The page's element tree without the branches that structure tells apart from its own text."""
    root = parse(source)
    _prune(root, len(node_text(root)))
    return root


def _strings(node: Node) -> Iterator[str]:
    edge = "" if node.tag in _INLINE else " "
    yield edge
    for c in node.children:
        if isinstance(c, str):
            yield c
        else:
            yield from _strings(c)
    yield edge


def node_text(node: Node) -> str:
    """Text of a branch with character references decoded and white space runs turned into one space."""
    return " ".join(html.unescape("".join(_strings(node))).split())


def _hash(*parts) -> int:
    return xxhash.xxh3_64_intdigest("\0".join(map(str, parts)).encode("utf-8", "replace")) - (1 << 63)


def _is_leaf(node: Node) -> bool:
    return all(isinstance(c, str) or c.tag in _INLINE or c.tag in _VOID for c in node.children)


def style_features(node: Node, place: int) -> Iterator[tuple[int, int, int, bool]]:
    """(element of the site's style tree, what this page shows there, kind of element, whether it is a leaf): child elements, or the text of a leaf."""
    if _is_leaf(node):
        if text := node_text(node):
            yield place, _hash(text), _hash("leaf", node.label), True
        return
    style = _hash(*[c.label for c in node.children if isinstance(c, Node)])
    yield place, style, _hash("branch", node.label), False
    for i, c in enumerate(node.children):
        if isinstance(c, Node):
            yield from style_features(c, _hash(place, style, i, c.label))


def importance(node: Node, place: int, worth: dict[tuple[int, int], float], marked: bool = False) -> float:
    """Importance of a branch from 0 to 1; branches of too little importance are taken out of the tree on the way.

    ``worth`` holds what texts are worth at a place of the site's tree, and, under ``ANY_LOOK``, what
    the element there is worth; others count in full. ``marked`` tells that the branch is in an
    article or main element.
    """
    if _is_leaf(node):
        text = node_text(node)
        return worth.get((place, _hash(text)), 1.0) if text else 0.0
    style = _hash(*[c.label for c in node.children if isinstance(c, Node)])
    values, kept = [], []
    for i, c in enumerate(node.children):
        if isinstance(c, Node):
            inside = marked or c.tag in _MARKS
            value = importance(c, _hash(place, style, i, c.label), worth, inside)
            if value < (MIN_MARKED_IMPORTANCE if inside else MIN_IMPORTANCE) and node_text(c):
                values.append(value)
                continue
            values.append(value)
        elif c.strip():
            values.append(1.0)
        kept.append(c)
    node.children = kept
    own = worth.get((place, ANY_LOOK), 1.0)
    return max(values, default=0.0) * DAMPING + own * (1 - DAMPING)


def _outline(node: Node) -> list:
    """A branch as nested lists: tag, label, then the children. All that a leaf holds becomes one string."""
    if _is_leaf(node):
        return [node.tag, node.label, "".join(_strings(node))]
    return [node.tag, node.label, *(c if isinstance(c, str) else _outline(c) for c in node.children)]


def _from_outline(outline: list) -> Node:
    node = Node(outline[0])
    node.label = outline[1]
    node.children = [c if isinstance(c, str) else _from_outline(c) for c in outline[2:]]
    return node


def _page_features(pages: DataFrame) -> DataFrame:
    """Per page: _host, _key, a hash of its text, and its elements as ``style_features`` gives them."""
    feature = StructType([StructField(c, LongType()) for c in ("place", "shows", "kind")] + [StructField("leaf", BooleanType())])
    arrow_feature = pa.struct([("place", pa.int64()), ("shows", pa.int64()), ("kind", pa.int64()), ("leaf", pa.bool_())])

    def make():
        def features(sources):
            keys, found = [], []
            for s in sources:
                root = page_tree(s or "")
                found.append([dict(zip(("place", "shows", "kind", "leaf"), f)) for f in style_features(root, 0)])
                keys.append(_hash(node_text(root)))
            return [pa.array(keys, pa.int64()), pa.array(found, pa.list_(arrow_feature))]

        return features

    fields = [StructField("content", LongType()), StructField("features", ArrayType(feature))]
    return add_columns(pages.select("_host", "_key", "_html"), "_html", fields, make).where(F.size("features") > 0)


def _tree_worths(features: DataFrame) -> DataFrame:
    """Per host: worth of the texts found on most pages that have their element, and of the elements that hold them or hardly vary."""
    # Copies of a page count once: their text repeats, but isn't the site's.
    seen = features.select("_host", "content", "features").dropDuplicates(["_host", "content"])
    shows = seen.select("_host", F.inline("features")).groupBy("_host", "place", "shows").agg(F.count("*").alias("k"), F.min("kind").alias("kind"))
    shows = materialize(shows, "style-tree")
    k = F.col("k")
    # Entropy of an element's looks over its m pages, to base m: log(m) - sum(k log k) / m, divided by log(m).
    places = shows.groupBy("_host", "place").agg(F.sum("k").alias("m"), F.sum(k * F.log(k)).alias("s"), F.min("kind").alias("kind")).where("m > 1")
    entropy = 1 - F.col("s") / F.col("m") / F.log("m")
    places = places.select("_host", "place", "m", "kind", F.greatest(F.lit(0.0), entropy).alias("entropy"))
    kinds = places.groupBy(F.col("kind").alias("_kind")).agg((F.sum(F.col("entropy") * F.col("m")) / F.sum("m")).alias("usual"))

    def weighed(own):
        return (F.col("m") * own + PRIOR_PAGES * F.col("usual")) / (F.col("m") + PRIOR_PAGES)

    low = shows.where("k > 1").select("_host", "place", "shows", "k").join(places, ["_host", "place"]).join(kinds, F.col("kind") == F.col("_kind"))
    value = F.greatest(F.lit(0.0), 1 - F.log("k") / F.log("m"))
    rows = low.select("_host", "place", "shows", weighed(value).alias("value"), weighed(F.col("entropy")).alias("entropy")).where("value < 0.5")
    element = F.struct(F.lit(ANY_LOOK).cast("long").alias("shows"), F.col("entropy").alias("worth"))
    both = rows.select("_host", "place", F.inline(F.array(F.struct("shows", F.col("value").alias("worth")), element)))
    return both.groupBy("_host", "place", "shows").agg(F.min("worth").alias("worth"))


def _page_worths(pages: DataFrame) -> DataFrame:
    """Per _host and _key: what the site's tree says about the page's own elements."""
    features = materialize(_page_features(pages), "page-features")
    # Written, so that Spark knows its size: a small table reaches the pages without a shuffle.
    worths = materialize(_tree_worths(features), "style-worths")
    looks = features.select("_host", "_key", F.inline("features"))
    looks = looks.select("_host", "_key", "place", F.when(F.col("leaf"), F.col("shows")).otherwise(F.lit(ANY_LOOK)).alias("shows"))
    # A set, since copies of a page have one key.
    return looks.join(worths, ["_host", "place", "shows"]).groupBy("_host", "_key").agg(F.collect_set(F.struct("place", "shows", "worth")).alias("_worths"))


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per row: ``id_col``, ``url_col``, text and n_chars, its number of code points.

    Text is joined in page order by single spaces; null or empty pages give an empty one.
    Null addresses form a host of their own. Repeated rows and null ids are kept; an
    empty table gives an empty result.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"://([^/?#]*)", 1)), F.lit(""))
    # Should two pages of a host share a key, each also gets what is known about the other's elements, which changes nothing.
    key = F.xxhash64(html_col).alias("_key")
    rows = pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("_url"), host.alias("_host"), key, F.col(html_col).alias("_html"))
    worths = _page_worths(rows)

    def make_outlines():
        return lambda sources: [pa.array([json.dumps(_outline(page_tree(s or "")), ensure_ascii=False) for s in sources], pa.string())]

    # Outlines are smaller than pages, which spares the shuffle.
    outlines = add_columns(rows, "_html", [StructField("_outline", StringType())], make_outlines)
    joined = outlines.join(worths, ["_host", "_key"], "left")
    paired = joined.select("_id", "_url", F.struct(F.col("_outline").alias("text"), F.col("_worths").alias("worths")).alias("_page"))

    def make():
        def extract(found):
            texts = []
            for page in found:
                root = _from_outline(json.loads(page["text"]))
                if page["worths"]:
                    importance(root, 0, {(r["place"], r["shows"]): r["worth"] for r in page["worths"]})
                texts.append(node_text(root))
            return [pa.array([t.encode("utf-8", "replace").decode() for t in texts], pa.string())]

        return extract

    extracted = add_columns(paired, "_page", [StructField("text", StringType())], make)
    return extracted.select(F.col("_id").alias(id_col), F.col("_url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))
