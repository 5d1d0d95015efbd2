"""Main text of web pages, by the style tree of each site.

Pages of one host are merged into a tree of their elements' styles. For each branch the
entropy over the site's pages of its layout and of its content tells how much it matters: a
menu or notice that looks and reads the same everywhere matters little and is removed from
every page. Elements that name their role (``nav``, ``footer``, a class such as ``ad``) are
known without statistics.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.tables import table
from .columns import add_columns

MIN_PAGES = 5  # of a site that hold a branch, before its statistics count
LEAST_IMPORTANCE = 0.2
SPREAD = 64  # tasks that the pages of one site can go to
LAYOUT_SHARE = 0.1  # of a branch's importance; the rest is its content's

#: Elements without a closing tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand within a line of text; all others begin a block of their own.
_INLINE = frozenset(("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
                     "s samp small span strike strong sub sup time tt u var wbr").split())
#: Elements that never hold main text.
_ASIDE = frozenset(("aside button dialog footer head header iframe menu nav noscript object script select "
                    "style svg template textarea").split())
#: Words in a class, id or role that name a part of the page other than the article.
_ASIDE_WORDS = frozenset((
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer form header masthead menu modal nav navbar navigation newsletter notice "
    "notices popup promo promoted related replies reply search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget").split())
#: Of these, the ones that also count at the head of a longer name inside an article, as in "comment-list".
_NEVER_ARTICLE = frozenset(("ad ads advert adverts advertisement advertising comment comments cookie cookies disqus "
                            "newsletter promo promoted sponsor sponsored").split())
_ADVERTS = frozenset("ad ads advert adverts advertisement advertising promo promoted sponsor sponsored".split())
#: Elements of an article that are its text, whatever their class says.
_TEXT = frozenset("blockquote figcaption figure h1 h2 h3 h4 h5 h6 header li p pre".split())
#: Elements that can be the article itself, or parts of it, whatever their class says.
_MAIN = frozenset(("article", "main"))
_WHOLE = _MAIN | {"html", "body"}  # never an aside by a word in their class
NEARLY_ALL = 0.9  # of a page's text
_PRIME, _BASE = (1 << 61) - 1, 0x9E3779B97F4A7C1
_BRANCHES = frozenset("aside dl div footer header nav ol section table ul".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)>"  # quotes open after "=" only
    r"|<[!?/a-zA-Z][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def _names(attributes: str) -> str:
    return " ".join("".join(m) for m in _NAMES.findall(attributes)).lower() if "=" in attributes else ""


class _Node:
    __slots__ = ("tag", "key", "skip", "main", "branch", "children", "text_from")

    def __init__(self, tag, key, skip, main, branch, text_from):
        self.tag, self.key, self.skip, self.main = tag, key, skip, main
        self.branch, self.children, self.text_from = branch, [], text_from


def _held(page: str) -> dict[int, tuple[bool, bool, bool]]:
    """Whether each element, by where its tag begins, holds a main element, an article, and nearly all text."""
    found: dict[int, tuple[int, int, int]] = {}
    text = mains = articles = hidden = at = 0
    stack, open_tags = [("", 0, 0, 0, 0)], Counter()

    def close(depth: int) -> None:
        nonlocal hidden
        for tag, start, *before in stack[depth:]:
            found[start] = (mains - before[0], articles - before[1], text - before[2])
            hidden -= tag in _ASIDE
            open_tags[tag] -= 1
        del stack[depth:]

    for token in _TOKEN.finditer(page):
        if not hidden:
            text += len(page[at: token.start()].strip())
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag or tag in _INLINE or tag in _VOID:
            continue
        if token[2]:
            if open_tags[tag]:
                close(next(k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag))
            continue
        if tag in ("p", "li") and stack[-1][0] == tag:
            close(len(stack) - 1)
        stack.append((tag, token.start(), mains, articles, text))
        open_tags[tag] += 1
        mains, articles, hidden = mains + (tag == "main"), articles + (tag == "article"), hidden + (tag in _ASIDE)
    if not hidden:
        text += len(page[at:].strip())
    close(1)
    return {start: (m > 0, a > 0, n > 0 and n >= NEARLY_ALL * text) for start, (m, a, n) in found.items()}


def walk(page: str, drop: frozenset[int] = frozenset()) -> tuple[list[tuple[str, int]], list[tuple[int, int, int]]]:
    """Text blocks of a page, each with the number of its article or 0, and its branches.

    A branch is an element that could be removed: its key on the site's style tree, and
    hashes of its layout and of its content. Branches in ``drop`` give no text.
    """
    blocks: list[tuple[str, int]] = []
    branches: list[tuple[int, int, int]] = []
    line: list[str] = []
    top = _Node("", 0, False, 0, False, 0)
    stack, open_tags = [top], Counter()
    sums = [0]  # checksum of all blocks up to each, from which that of any stretch follows
    held: dict[int, tuple[bool, bool, bool]] = {}

    def end_block() -> None:
        if line:
            if text := " ".join(html.unescape("".join(line)).split()):
                blocks.append((text, stack[-1].main))
                sums.append((sums[-1] * _BASE + xxhash.xxh3_64_intdigest(text)) % _PRIME)
            line.clear()

    def is_aside(tag: str, names: str, start: int, inside: bool) -> bool:
        """Whether a form, or an element with a telling name, is a part beside the article and not around it.

        Inside an article most names tell of its own parts, such as "post-header", so there only whole ones count.
        """
        if tag in _WHOLE or tag != "form" and _ASIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", names)):
            return False
        if inside and tag != "form":
            whole = names.split()
            heads = {re.split(r"[^a-z]+", name)[0] for name in whole}
            return tag not in _TEXT and not (_ASIDE_WORDS.isdisjoint(whole) and _NEVER_ARTICLE.isdisjoint(heads))
        if not held:
            held.update(_held(page))
        main, article, nearly_all = held[start]
        # "has-sidebar" only mentions a part. Comments and teasers can be articles too, in a list with a plain name.
        mentioned = _ASIDE_WORDS.isdisjoint(names.split())
        return not main and mentioned + article + nearly_all < 2

    def close(node: _Node) -> None:
        open_tags[node.tag] -= 1
        if node.branch:
            layout = xxhash.xxh3_64_intdigest(" ".join(node.children)) >> 1
            content = (sums[-1] - sums[node.text_from] * pow(_BASE, len(blocks) - node.text_from, _PRIME)) % _PRIME
            branches.append((node.key, layout, content))

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at and not stack[-1].skip:
            line.append(page[at: token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            # Inline elements are part of the line, but for adverts and what those hold.
            if tag == "br":
                line.append(" ")
            elif token[2]:
                if stack[-1].tag == tag:
                    close(stack.pop())
            elif tag not in _VOID and (stack[-1].tag == tag or not _ADVERTS.isdisjoint(_names(token[4]).split())):
                stack.append(_Node(tag, stack[-1].key, True, stack[-1].main, False, len(blocks)))
                open_tags[tag] += 1
            continue
        end_block()
        if token[2]:
            while open_tags[tag]:
                node = stack.pop()
                close(node)
                if node.tag == tag:
                    break
            continue
        if tag in _VOID:
            continue
        if tag in ("p", "li") and stack[-1].tag == tag:  # these end where the next begins
            close(stack.pop())
        above, names = stack[-1], _names(token[4])
        style = f"{tag}.{names}" if names else tag
        key = xxhash.xxh3_64_intdigest(f"{above.key}/{style}") >> 1
        in_article_header = tag == "header" and above.main  # holds the article's title
        skip = above.skip or (tag in _ASIDE and not in_article_header) or key in drop \
            or is_aside(tag, names, token.start(), above.main > 0)
        above.children.append(style)
        # Inside an article only named elements can be the site's; the others are its text.
        branch = not skip and tag in _BRANCHES and (bool(names) or tag != "div" and not above.main)
        stack.append(_Node(tag, key, skip, above.main or (token.end() if tag in _MAIN else 0), branch, len(blocks)))
        open_tags[tag] += 1
    if at < len(page) and not stack[-1].skip:
        line.append(page[at:])
    end_block()
    for node in reversed(stack[1:]):
        close(node)
    return blocks, branches


def main_text(page: str | None, drop=None) -> str:
    """The page's article, one line a block.

    All remaining text if the page marks no article, or if more text stands outside than in the
    longest one: then the marked ones can be teasers beside an article that isn't marked.
    """
    blocks, _ = walk(page or "", frozenset(drop or ()))
    if drop and not blocks:
        blocks, _ = walk(page or "")
    sizes = Counter()
    for text, article in blocks:
        sizes[article] += len(text)
    outside = sizes.pop(0, 0)
    marked_only = sizes and outside <= max(sizes.values())
    return "\n".join(text for text, article in blocks if article or not marked_only)


def unimportant_branches(pages: DataFrame, site: str = "site", page: str = "html") -> DataFrame:
    """``site, branches``: keys of the branches to remove from each site's pages.

    A branch's importance is the entropy of its layouts and contents over the site's pages, to
    the base of their number: 0 if all are alike, 1 if all differ. Pages of one site with the
    same text count once, so that an article's copies don't make it look like a notice.
    """

    def branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, source in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                blocks, found = walk(source or "")
                copy = xxhash.xxh3_64_intdigest("\n".join(text for text, _ in blocks)) >> 1
                rows.extend((name, copy, *branch) for branch in set(found))
            columns = list(zip(*rows)) or [[], [], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.string())] + [pa.array(c, pa.int64()) for c in columns[1:]],
                ["site", "copy", "branch", "layout", "content"])

    found = pages.select(F.col(site), F.col(page)) \
        .mapInArrow(branches, "site string, copy long, branch long, layout long, content long").distinct()
    features = found.select("site", "branch", F.inline(F.array(
        F.struct(F.lit(True).alias("is_layout"), F.col("layout").alias("feature")),
        F.struct(F.lit(False).alias("is_layout"), F.col("content").alias("feature")))))
    pages_with, n = F.col("n"), F.sum("n")
    entropy = (F.log(n) - F.sum(pages_with * F.log(pages_with)) / n) / F.log(n)
    kinds = features.groupBy("site", "branch", "is_layout", "feature").agg(F.count("*").alias("n")) \
        .groupBy("site", "branch", "is_layout").agg(n.alias("pages"), entropy.alias("entropy")) \
        .where(F.col("pages") >= MIN_PAGES)
    share = F.when(F.col("is_layout"), LAYOUT_SHARE).otherwise(1 - LAYOUT_SHARE)
    return kinds.groupBy("site", "branch").agg(F.sum(share * F.col("entropy")).alias("importance")) \
        .where(F.col("importance") < LEAST_IMPORTANCE) \
        .groupBy("site").agg(F.collect_set("branch").alias("branches"))


def extract_main_text(pages: DataFrame, url: str = "url", page: str = "html", keep=("page_id", "url")) -> DataFrame:
    """``keep``, ``text`` and ``n_chars`` of each whole page; a null or empty page has the text ``''``.

    Pages whose address names no host form a site of their own. Repeated pages are kept. A site's style tree
    says something only about branches that ``MIN_PAGES`` of its pages hold; smaller sites are read by their
    elements' names alone.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[a-zA-Z]+://([^/?#]*)", 1)), F.lit(""))
    sited = pages.select(*[F.col(c) for c in keep], F.col(page).alias("_html"), host.alias("_site"))
    # A large site's pages are spread over many tasks, each with a copy of the site's short list.
    removed = unimportant_branches(sited, "_site", "_html").select(
        F.col("site").alias("_site"), "branches", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_part"))
    ready = sited.withColumn("_part", F.pmod(F.xxhash64("_html"), F.lit(SPREAD)).cast("int")) \
        .join(removed, ["_site", "_part"], "left").withColumn("_page", F.struct("_html", "branches"))

    def compute(rows: pa.Array):
        texts = [main_text(r["_html"], r["branches"]) for r in rows.to_pylist()]
        return pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())

    return add_columns(ready, "_page", "text string, n_chars long", compute, keep)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page. Columns ``page_id, url, text, n_chars``."""
    return extract_main_text(table(spark, tables_dir, "pages"))
