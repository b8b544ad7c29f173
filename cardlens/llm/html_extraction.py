"""Main text of web pages, by wrappers learned from the pages of each host.

One page of every host, the one with the smallest hash, serves as its
reference.  Simple tree matching aligns every other page with it: the largest
set of node pairs that keeps tags, ancestors and order.  A reference node whose
text is the same on all aligned pages is template; one whose text varies is a
content slot.  Content inside elements that are marked as menus, notices,
adverts, forms, comments and the like is left out, too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.dom import Node, from_shape, parse
from cardlens.llm.tables import written

#: Pages that must agree before a text counts as template.
LEAST_PAGES = 10
#: The wrappers are sent to every executor while they are no larger than this; beyond it they are joined.
BROADCAST_BYTES = 32 << 20

OUTSIDE = set(
    "nav footer aside form script style noscript template iframe svg button select option head menu dialog object search".split()
)
#: Words in class, id and role that mark an element as no part of the article.
MARKS = set(
    "ad ads adbox advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer gdpr login menu modal nav navbar navigation "
    "newsletter notice pagination popup promo promoted promotion related replies respond share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)
MARKED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)


def is_outside(node: Node, in_article: bool) -> bool:
    """Whether an element and all it holds is no part of an article."""
    if node.tag in OUTSIDE or (node.tag == "header" and not in_article):
        return True
    if not node.attributes:
        return False
    marks = {w for m in MARKED.findall(node.attributes) for w in re.split(r"[^a-z]+", m.lower())}
    return bool(marks & MARKS) or (not in_article and "header" in marks) or bool(HIDDEN.search(node.attributes))


def align(page: Node, reference: Node) -> list[tuple[Node, Node]]:
    """Pairs of nodes of the largest top-down, order-keeping match of two trees with equal roots."""
    pairs = [(page, reference)]
    if page.shape == reference.shape:
        for a, b in zip(page.kids, reference.kids):
            pairs += align(a, b)
        return pairs
    table = _match_table(page.kids, reference.kids)
    i, j = len(page.kids), len(reference.kids)
    while i and j:
        if table[i][j] == table[i - 1][j]:
            i -= 1
        elif table[i][j] == table[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs += align(page.kids[i], reference.kids[j])
    return pairs


def _match_table(a: list[Node], b: list[Node]) -> list[list[int]]:
    above = [0] * (len(b) + 1)
    table = [above]
    for x in a:
        row = [0]
        for j, y in enumerate(b):
            best = above[j + 1] if above[j + 1] >= row[j] else row[j]
            if x.tag == y.tag:
                both = above[j] + _match_size(x, y)
                best = both if both > best else best
            row.append(best)
        table.append(row)
        above = row
    return table


def _match_size(a: Node, b: Node) -> int:
    if a.shape == b.shape:
        return a.size
    if not a.kids or not b.kids:
        return 1
    return 1 + _match_table(a.kids, b.kids)[-1][-1]


@lru_cache(maxsize=256)
def _reference(shape: str) -> tuple[Node, dict[int, int]]:
    """The tree of a reference page, and the number of each of its nodes by identity."""
    root = from_shape(shape)
    numbers, stack = {}, [root]
    while stack:
        node = stack.pop()
        numbers[id(node)] = len(numbers)
        stack += node.kids
    return root, numbers


def slots(page: Node, shape: str) -> dict[int, int]:
    """Reference node numbers by identity of the page nodes aligned with them."""
    reference, numbers = _reference(shape)
    return {id(a): numbers[id(b)] for a, b in align(page, reference)}


def main_text(page: Node, template: dict[int, int] | None = None, constant: frozenset[int] = frozenset()) -> str:
    """The article's blocks in page order, joined by blank lines.

    `template` gives the reference nodes of the page's nodes, and `constant`
    the reference nodes whose text belongs to the template.
    """
    regions: dict[str, list[tuple[int, str]]] = {"article": [], "main": [], "": []}

    def collect(node: Node, region: str) -> None:
        if node.tag == "article" or (node.tag == "main" and not region):
            region = node.tag
        if is_outside(node, bool(region)):
            return
        if not (template and template.get(id(node)) in constant):
            regions[region].extend(node.texts)
        for kid in node.kids:
            collect(kid, region)

    collect(page, "")
    blocks = regions["article"] or regions["main"] or regions[""]
    return "\n\n".join(text for _, text in sorted(blocks))


def _reference_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    best: dict[str, tuple[int, str]] = {}
    for batch in batches:
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            key = (xxhash.xxh64_intdigest(page) >> 1, page)
            if host not in best or key < best[host]:
                best[host] = key
    rows = [(host, h, parse(page).shape) for host, (h, page) in best.items()]
    yield pa.RecordBatch.from_pydict(dict(zip(("host", "hash", "shape"), map(list, zip(*rows)))) if rows else {"host": pa.array([], pa.string()), "hash": pa.array([], pa.int64()), "shape": pa.array([], pa.string())})


def _slot_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per host and reference node: pages with text there, smallest and largest hash of that text."""
    seen: dict[tuple[str, int], list[int]] = {}
    for batch in batches:
        for host, page, shape in zip(*(c.to_pylist() for c in batch.columns)):
            root = parse(page)
            aligned = slots(root, shape)
            stack = [root]
            while stack:
                node = stack.pop()
                stack += node.kids
                if node.texts and id(node) in aligned:
                    h = xxhash.xxh64_intdigest("\n".join(t for _, t in node.texts)) >> 1
                    old = seen.setdefault((host, aligned[id(node)]), [0, h, h])
                    old[0] += 1
                    old[1], old[2] = min(old[1], h), max(old[2], h)
    kinds = {"host": pa.string(), "node": pa.int32(), "pages": pa.int64(), "low": pa.int64(), "high": pa.int64()}
    rows = [(*k, *v) for k, v in seen.items()]
    columns = zip(*rows) if rows else [()] * len(kinds)
    yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, kinds.values())], list(kinds))


def wrappers(pages: DataFrame) -> DataFrame:
    """host, shape of its reference page, and constant: the reference nodes that hold template text.

    `pages` has host and html, neither NULL.  A node is template if its text is the
    same on all pages aligned with it, at least LEAST_PAGES, while another
    node's text varies on as many.
    """
    firsts = pages.mapInArrow(_reference_pages, "host string, hash long, shape string")
    shapes = written(firsts.groupBy("host").agg(F.min_by("shape", F.struct("hash", "shape")).alias("shape")), "page-shapes")
    texts = with_wrappers(pages, shapes).select("host", "html", "shape")
    slot = texts.mapInArrow(_slot_texts, "host string, node int, pages long, low long, high long")
    slot = slot.groupBy("host", "node").agg(F.sum("pages").alias("pages"), F.min("low").alias("low"), F.max("high").alias("high"))
    enough = slot.where(F.col("pages") >= LEAST_PAGES)
    same = F.collect_list(F.when(F.col("low") == F.col("high"), F.col("node")))
    varied = F.bool_or(F.col("low") != F.col("high"))
    constant = enough.groupBy("host").agg(F.when(varied, same).alias("constant"))
    nothing = F.array().cast("array<int>")
    return shapes.join(constant, "host", "left").withColumn("constant", F.coalesce("constant", nothing))


def with_wrappers(pages: DataFrame, found: DataFrame) -> DataFrame:
    """Each page with its host's row of `found`, which is broadcast only if it is small."""
    size = found.agg(F.sum(F.length("shape"))).first()[0] or 0
    return pages.join(F.broadcast(found) if size <= BROADCAST_BYTES else found, "host")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page.

    NULL or empty html gives an empty text; pages without a host in their url
    share one wrapper.  Repeated rows each give a row.
    """
    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    found = written(wrappers(rows.select("host", "html")), "page-wrappers")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, shape, constant in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4))):
                root = parse(page)
                texts.append(main_text(root, slots(root, shape), frozenset(constant)) if constant else main_text(root))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = dict(pages.dtypes)["page_id"]
    joined = with_wrappers(rows, found).select("page_id", "url", "html", "shape", "constant")
    texts = joined.mapInArrow(extract, f"page_id {kind}, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
