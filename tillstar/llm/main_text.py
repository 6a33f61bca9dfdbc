"""Main text of web pages by a site style tree.

The pages of a host are merged into one tree of styles: containers with equal
tag, class and place are one node.  A node whose contents differ from page to
page (high entropy) carries content; one that repeats itself is a template.  What
the markup itself says (``article`` against ``nav``, or a class such as ``ad``)
weighs in as well, and decides where a host has few pages.  Text in nodes of low
importance is removed from each page, and the blocks that stay are its text.
"""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path
from .tasks import map_rows
from .url_filter import url_host

#: Comments, tags and declarations.  A quote counts only where a value starts, so a stray one doesn't hide the end of its tag.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
NAMED = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
#: Elements whose inside is no markup and never text of the page.
RAW = frozenset("script style title textarea noscript template iframe svg select button object".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that start a block of text.
BLOCK = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2"
    " h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements that are nodes of the style tree.
CONTAINER = frozenset("article aside details dialog div fieldset footer form header main menu nav section".split())
CONTENT = frozenset("article main".split())
CHROME = frozenset("aside dialog footer form menu nav".split())
#: Words in class, id or role that name a part around the content.
CHROME_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo"
    " cookie cookies disqus footer gdpr header menu modal nav navbar navigation newsletter notice notices pagination popup"
    " promo promoted promotion related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: A doubtful node is content by its tag, but not by its name.
CONTENT_SIGN, DOUBTFUL_SIGN, CHROME_SIGN, NO_SIGN = "+", "~", "-", "?"
#: Characters from which on a block is running text.
RUNNING = 100


def page_blocks(source: str) -> tuple[list[str], list[tuple[int, str]]]:
    """Style nodes of a page (their paths) and its blocks of text in order,
    each with the number of the node that holds it.

    A path lists the containers from the outside in, each as a sign (``+``
    content, ``-`` around the content, ``~`` either, ``?`` unknown), the tag and its class.
    Unclosed and stray tags are tolerated.
    """
    paths, numbers = ["?page"], {"?page": 0}
    stack: list[tuple[str, int]] = [("", 0)]
    blocks: list[tuple[int, str]] = []
    words: list[str] = []
    node = at = 0

    def end_block() -> None:
        if words:
            if text := " ".join(html.unescape("".join(words)).split()):
                blocks.append((node, text))
            words.clear()

    while True:
        token = TOKEN.search(source, at)
        words.append(source[at:token.start() if token else len(source)])
        if not token:
            break
        at = token.end()
        closing, tag, rest = token[1], (token[2] or "").lower(), token[3]
        if tag == "br":
            words.append(" ")
        if tag in RAW and not closing:
            end = re.compile(rf"</{tag}\s*>", re.I).search(source, at)
            at = end.end() if end else len(source)
        if tag in BLOCK:
            end_block()
        elif tag in ("td", "th"):
            words.append(" ")
        if tag not in CONTAINER:
            continue
        if not closing:
            named = re.findall(r"[a-z0-9_-]+", " ".join(v for m in NAMED.findall(rest) for v in m).lower())
            words_named = {w for name in named for w in re.split(r"[^a-z]+", name)}
            inside = any(paths[n].rpartition(">")[2][0] in (CONTENT_SIGN, DOUBTFUL_SIGN) for _, n in stack)
            if inside:  # an article may have a header of its own
                words_named.discard("header")
            if tag in CONTENT:
                sign = DOUBTFUL_SIGN if CHROME_WORDS & words_named else CONTENT_SIGN
            else:
                sign = CHROME_SIGN if tag in CHROME or tag == "header" and not inside or CHROME_WORDS & words_named else NO_SIGN
            path = f"{paths[node]}>{sign}{tag}.{'.'.join(sorted(named))}"
            if path not in numbers:
                numbers[path] = len(paths)
                paths.append(path)
            node = numbers[path]
            stack.append((tag, node))
        elif any(open_tag == tag for open_tag, _ in stack):
            while stack.pop()[0] != tag:
                pass
            node = stack[-1][1]
    end_block()
    return paths, blocks


def _innermost(signs: str) -> int:
    """Place of the innermost content node on a path, -1 without one."""
    return max(signs.rfind(CONTENT_SIGN), signs.rfind(DOUBTFUL_SIGN))


def around_content(paths: list[str], blocks: list[tuple[int, str]]) -> list[bool]:
    """Which nodes of a page are parts around its content.

    Names are weak evidence: what holds the content is not around it, whatever it is
    called.  So the content nodes with the fewest doubts on their way are the content
    of the page, also in a form or a layout with a sidebar; those with more doubts,
    such as comments or teasers, are not.  A page without content nodes whose whole text
    is in such a part has its content in the unnamed nodes there, if they hold running text.
    """
    signs = ["".join(node[0] for node in path.split(">")) for path in paths]
    doubts = [sum(map(s[:_innermost(s) + 1 or None].count, (CHROME_SIGN, DOUBTFUL_SIGN))) for s in signs]
    content = [d for s, d in zip(signs, doubts) if _innermost(s) >= 0]
    if content:
        return [CHROME_SIGN in s if _innermost(s) < 0 else d > min(content) or CHROME_SIGN in s[_innermost(s) + 1:]
                for s, d in zip(signs, doubts)]
    least = 0
    if all(doubts[n] for n, _ in blocks):
        least = min((doubts[n] for n, text in blocks if len(text) >= RUNNING and signs[n][-1] != CHROME_SIGN), default=0)
    return [d > least for d in doubts]


def style_tree(pages: DataFrame) -> DataFrame:
    """Importance of the nodes whose markup says nothing, per host.

    Returns host, node, pages and importance: the entropy of the node's
    contents over the pages that have it, divided by that of as many different
    contents (1 if it occurs once).  Pages that agree in all but the parts around
    the content are copies and count once, so that an article with many copies
    is no template.
    """
    def work(batches: Iterator[dict]) -> Iterator[dict]:
        for b in batches:
            rows = []
            for host, source in zip(b["host"], b["html"]):
                paths, blocks = page_blocks(source or "")
                around = around_content(paths, blocks)
                content: dict[int, int] = {}
                page = hashlib.blake2b(digest_size=8)
                for node, text in blocks:
                    if not around[node]:  # never kept, whatever its entropy
                        content[node] = zlib.crc32(text.encode(), content.get(node, 0))
                        page.update(f"{paths[node]}\n{text}\n".encode())
                digest = int.from_bytes(page.digest(), "big", signed=True)
                rows += [(host, digest, paths[n], c) for n, c in content.items()]
            names = "host", "page", "node", "content"
            yield dict(zip(names, map(list, zip(*rows)))) if rows else {name: [] for name in names}

    seen = map_rows(pages.select("host", "html"), work, "host string, page long, node string, content long").distinct()
    n = seen.groupBy("host", "node", "content").agg(F.count(F.lit(1)).alias("n"))
    sums = n.groupBy("host", "node").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("s"))
    return sums.select("host", "node", "pages", F.when(F.col("pages") == 1, 1.0).otherwise(
        1 - F.col("s") / (F.col("pages") * F.log("pages"))).alias("importance"))


def importance(path: str, tree: dict[str, float], has_content: bool, around: bool) -> float:
    """Importance of the text directly in a node, from its markup and the
    entropy of that text on the host.

    Text in a content node always counts for at least half, text around the
    content for a fifth at most, and so does an unknown node beside a content
    node.  Inside a content node, an unknown one is measured against it.  What
    outer nodes say themselves does not matter: a line that all pages have in
    their body takes nothing from the articles below it.
    """
    entropy = tree.get(path, 1.0)
    nodes = path.split(">")
    innermost = _innermost("".join(node[0] for node in nodes))
    if around:
        return 0.2 * entropy
    if innermost < 0:
        return 0.2 * entropy if has_content else entropy
    if innermost == len(nodes) - 1:
        return 0.5 + 0.5 * entropy
    outer = tree.get(">".join(nodes[:innermost + 1]), 1.0)
    return min(1.0, entropy / outer) if outer else 1.0


def main_text(pages: DataFrame, least: float = 0.3, least_pages: int = 10) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html).

    The text of a node stays if its importance reaches ``least``; entropy counts for
    nodes on at least ``least_pages`` different pages of a host.  Where the markup
    names no content, the only node with running text stays in any case.  Blocks are joined by
    two line breaks, white space inside a block is one blank, character references
    are decoded.

    Returns page_id, url, text and n_chars.  Null or empty html gives an empty
    text; pages with a null url form a host of their own; repeated rows give
    equal rows; nothing is cut or capped.
    """
    rows = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
    tree = style_tree(rows).where((F.col("pages") >= least_pages) & (F.col("importance") < 0.95))
    at = scratch_path(pages.sparkSession, "style_tree")
    tree.groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("node", "importance"))).alias("tree")).write.parquet(at)
    # Written first, so that Spark knows its size and moves the pages only if it is large.
    rows = rows.join(pages.sparkSession.read.parquet(at), "host", "left")

    def work(batches: Iterator[dict]) -> Iterator[dict]:
        for b in batches:
            texts = []
            for source, known in zip(b["html"], b["tree"]):
                paths, blocks = page_blocks(source or "")
                known = dict(known or ())
                around = around_content(paths, blocks)
                has_content = any(f">{sign}" in p for p in paths for sign in (CONTENT_SIGN, DOUBTFUL_SIGN))
                keep = [importance(p, known, has_content, a) >= least for p, a in zip(paths, around)]
                if not has_content:
                    running = {n for n, text in blocks if len(text) >= RUNNING and not around[n]}
                    if len(running) == 1:
                        keep[running.pop()] = True
                texts.append("\n\n".join(text for node, text in blocks if keep[node]))
            yield {"page_id": b["page_id"], "url": b["url"], "text": texts, "n_chars": [len(t) for t in texts]}

    return map_rows(rows.select("page_id", "url", "html", "tree"), work, "page_id long, url string, text string, n_chars long")
