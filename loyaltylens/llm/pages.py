"""Main text of web pages, with per-host wrappers learned by aligning page trees.

Pages of one host share a template.  Every page's element tree is aligned with that of
one reference page of its host by simple tree matching, which finds the largest common
tree that keeps order and parents.  Reference nodes whose text is the same on nearly all
pages are template; those whose text varies are slots for content.  Extraction aligns each
page again, leaves out what falls on template nodes, and also what HTML itself marks as
navigation, advertising and the like.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from html.parser import HTMLParser
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyaltylens.llm.storage import join_side, settle

#: A node is template if its text is the same on this share of at least so many pages with other content.
CONSTANT = 0.9
LEAST_PAGES = 10
#: Articles are a page's main text if they hold this share of what is not left out.
ARTICLE = 1 / 3

EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
SKIPPED = set(
    "head title script style noscript template nav footer aside form button select textarea menu dialog iframe svg canvas object audio video".split()
)
#: Elements whose text is never part of a page.
UNSEEN = set("head title script style noscript template select textarea iframe svg canvas object audio video".split())
#: Words that mark what is not the article, and words that only say where it stands.  A class, id or role counts if its parts
#: are such words and one is a mark: site-footer does, entry-header and no-sidebar do not.
MARKS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header "
    "menu nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor sponsored subscribe toolbar".split()
)
PLACES = set("area bar block bottom box container global left list main page primary right secondary section site top wrap wrapper".split())
#: An element that holds this share of a page's text is not left out for its tag or marks; half is enough with the main heading.
WHOLE = 0.9
#: Deeper elements become siblings, so that tags that are never closed do not pile up.
DEEPEST = 150


class Node:
    """An element: its tag, whether it is no content, its parts in order (texts and elements), and how much text it holds."""

    __slots__ = ("tag", "skipped", "parts", "unseen", "size", "headings")

    def __init__(self, tag: str, skipped: bool = False, unseen: bool = False, size: int = 0, headings: int = 0):
        self.tag, self.skipped, self.unseen, self.parts, self.size, self.headings = tag, skipped, unseen, [], size, headings


def marked(names: str) -> bool:
    """Whether one of the blank-separated names marks what is not the article."""
    parts = [set(re.split("[-_]+", name)) for name in names.lower().split()]
    return any(p & MARKS and p <= MARKS | PLACES for p in parts)


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Node("")]
        self.flat: list[str] = []
        self.doubtful: list[Node] = []
        self.size = self.headings = 0

    def close_from(self, place: int) -> None:
        """Close the open elements from ``place`` on; what was counted since they opened is theirs."""
        for node in self.open[place:]:
            node.size, node.headings = self.size - node.size, self.headings - node.headings
        del self.open[place:]
        self.flat.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        names = [n.tag for n in self.open]
        if tag not in INLINE and "p" in names:  # a block ends an open paragraph, with what is open in it
            self.close_from(len(names) - 1 - names[::-1].index("p"))
        elif tag in ("li", "dt", "dd", "tr", "td", "th", "option") and names[-1] == tag:
            self.close_from(len(names) - 1)
        above = self.open[-1]
        marks = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        skipped = tag in SKIPPED or tag == "header" and "article" not in names or tag not in ("html", "body", "main", "article") and marked(marks)
        node = Node(tag, skipped, above.unseen or tag in UNSEEN, self.size, self.headings)
        self.headings += tag in ("h1", "main")
        above.parts.append(node)
        if tag in EMPTY:
            return
        if len(self.open) > DEEPEST and (above.skipped or not skipped):
            self.flat.append(tag)
            return
        self.open.append(node)
        if skipped and not node.unseen:
            self.doubtful.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in self.flat:
            self.flat.remove(tag)
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                self.close_from(i)
                return

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)
        if not self.open[-1].unseen:
            self.size += len(data.strip())

    def finish(self) -> Node:
        root = self.open[0]
        self.close_from(0)
        for node in self.doubtful:
            node.skipped = node.size < (WHOLE if not node.headings else 0.5) * root.size or not root.size
        return root


def parse(html: str | None) -> Node:
    """Element tree of a page."""
    builder = _Builder()
    builder.feed(html or "")
    builder.close()
    return builder.finish()


def inline_text(node: Node) -> str | None:
    """All text in an element that holds no blocks; None for others."""
    texts = []
    for part in node.parts:
        if isinstance(part, Node) and not part.skipped:
            part = " " if part.tag == "br" else inline_text(part) if part.tag in INLINE else None
            if part is None:
                return None
        texts.append(part if isinstance(part, str) else "")
    return "".join(texts)


def outline(node: Node) -> list:
    """[tag, text checksum or None, children, nodes] of an element and its content blocks.

    Neighbours of one shape are folded into one slot, whose checksum is over all their texts.  Only elements without blocks in
    them have a checksum.
    """
    text = inline_text(node)
    if text is not None:
        return [node.tag, crc32(" ".join(text.split()).encode()) if text.strip() else None, [], [node]]
    children: list[list] = []
    for part in node.parts:
        if isinstance(part, Node) and not part.skipped and (part.tag not in INLINE or inline_text(part) is None):
            child = outline(part)
            if children and shape(children[-1]) == shape(child):
                both = children[-1][1], child[1]
                children[-1][1] = None if None in both else crc32(repr(both).encode())
                children[-1][3] += child[3]
            else:
                children.append(child)
    return [node.tag, None, children, [node]]


def shape(tree: list) -> list:
    return [tree[0], [shape(c) for c in tree[2]]]


def bare(tree: list) -> list:
    """An outline without its nodes, to be stored."""
    return [tree[0], tree[1], [bare(c) for c in tree[2]]]


def align(a: list, b: list) -> tuple[int, list[tuple[list, list]]]:
    """Simple tree matching: size of the largest common tree, and its pairs of nodes."""
    if a[0] != b[0]:
        return 0, []
    best: list[list[tuple[int, tuple]]] = [[(0, ())] * (len(b[2]) + 1)]
    for x in a[2]:
        row: list[tuple[int, tuple]] = [(0, ())]
        for j, y in enumerate(b[2]):
            size, pairs = align(x, y)
            met = (best[-1][j][0] + size, (best[-1][j][1], pairs))
            row.append(max(met, best[-1][j + 1], row[-1], key=lambda c: c[0]))
        best.append(row)
    pairs, rest = [(a, b)], best[-1][-1][1]
    while rest:
        rest, found = rest
        pairs += found
    return best[-1][-1][0] + 1, pairs


def numbered(tree: list) -> dict[int, int]:
    """Number of every node of a stored outline, by identity, in page order."""
    numbers, open_nodes = {}, [tree]
    while open_nodes:
        node = open_nodes.pop()
        numbers[id(node)] = len(numbers)
        open_nodes += reversed(node[2])
    return numbers


def _blocks(top: Node, left_out: set[int]) -> str:
    """Blocks of text in page order, one per line, without skipped and left-out elements."""
    blocks, current = [], []

    def walk(node: Node) -> None:
        for part in node.parts:
            if isinstance(part, str):
                current.append(part)
            elif part.skipped or id(part) in left_out:
                continue
            elif part.tag in INLINE:
                current.append(" " if part.tag == "br" else "")
                walk(part)
            else:
                end_block()
                walk(part)
                end_block()

    def end_block() -> None:
        if text := " ".join("".join(current).split()):
            blocks.append(text)
        current.clear()

    walk(top)
    end_block()
    return "\n".join(blocks)


def main_text(page: Node, left_out: set[int]) -> str:
    """The text of the page's articles, or of the whole page if they hold a small part of it, such as teasers."""
    articles: list[Node] = []

    def find(node: Node) -> None:
        for part in node.parts:
            if isinstance(part, Node) and not part.skipped:
                articles.append(part) if part.tag == "article" else find(part)

    find(page)
    whole = _blocks(page, left_out)
    found = "\n".join(filter(None, (_blocks(a, left_out) for a in articles)))
    return found if len(found) >= ARTICLE * len(whole) else whole


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = [json.dumps(bare(outline(parse(t.as_py())))) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(trees, pa.string())], ["host", "reference"])


def _evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every reference node with a text: pages with other content, and how many of them have the same text there."""
    for batch in batches:
        counts: dict[tuple[str, int], list[int]] = {}
        references: dict[str, tuple[list, dict]] = {}
        for host, html, reference in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            if host not in references:
                tree = json.loads(reference)
                references[host] = tree, numbered(tree)
            tree, numbers = references[host]
            pairs = [(r, p) for r, p in align(tree, outline(parse(html.as_py())))[1] if r[1] is not None]
            # A copy of the reference page says nothing about the template.
            if all(r[1] == p[1] for r, p in pairs):
                continue
            for r, p in pairs:
                entry = counts.setdefault((host, numbers[id(r)]), [0, 0])
                entry[0] += 1
                entry[1] += r[1] == p[1]
        if counts:
            rows = [(host, node, pages, same) for (host, node), (pages, same) in counts.items()]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["host", "node", "pages", "same"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for html, reference, template in zip(batch.column(2), batch.column(3), batch.column(4).to_pylist()):
            page, left_out = parse(html.as_py()), set()
            if template:
                tree = json.loads(reference.as_py())
                numbers = numbered(tree)
                for r, p in align(tree, outline(page))[1]:
                    if numbers[id(r)] in template and r[1] == p[1]:
                        left_out |= {id(n) for n in p[3]}
            found.append(main_text(page, left_out))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.string())], ["page_id", "url", "text"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html), as (page_id, url, text, n_chars).

    Blocks of text are joined by line ends; white space within a block becomes one space.  A null or empty page has the
    text ''.  Pages without a host form a group of their own.  Hosts with fewer than ``LEAST_PAGES`` pages show no template;
    their pages lose only what HTML marks.  Other columns are ignored.
    """
    host = F.coalesce(F.regexp_extract(F.col("url").cast("string"), r"^[a-zA-Z]+://([^/?#]*)", 1), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"), host.alias("host"))
    first = rows.where("html <> ''").groupBy("host").agg(F.min_by("html", "page_id").alias("html"))
    references = join_side(first.select("host", "html").mapInArrow(_outlines, "host string, reference string"), "references")
    evidence = rows.join(references, "host").select("host", "html", "reference")
    template = (
        evidence.mapInArrow(_evidence, "host string, node long, pages long, same long")
        .groupBy("host", "node")
        .agg(F.sum("pages").alias("pages"), F.sum("same").alias("same"))
        .where((F.col("pages") >= LEAST_PAGES) & (F.col("same") >= CONSTANT * F.col("pages")))
        .groupBy("host")
        .agg(F.collect_list("node").alias("template"))
    )
    wrappers = join_side(references.join(settle(template, "template"), "host"), "wrappers")
    found = rows.join(wrappers, "host", "left").select("page_id", "url", "html", "reference", "template")
    texts = found.mapInArrow(_texts, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    return extract_pages(spark.read.parquet(f"{root}/pages.parquet"))
