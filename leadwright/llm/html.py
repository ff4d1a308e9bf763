"""Main text of web pages by two passes over their blocks.

The markup is cut into blocks of text. Parts that are never main text (menus, forms,
scripts and the like, or elements whose class or id says so) are left out. The first pass
judges each block by its share of stop words, its length and the share of text in links.
The second gives short, undecided blocks the label of their nearest decided neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Common function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """the of and to in a is that it for on was be with as by this are from or at an not have
    der die das und in den von zu mit ist im für auf nicht ein eine sich dem des als auch es an
    le la les de des et en un une du que qui est pour dans par sur pas au avec ce il ne plus
    el los las y del se por con para una su al lo como más o pero sus""".split()
)
HIDDEN = frozenset("head script style noscript template iframe object svg canvas audio video select button textarea".split())
ASIDE = frozenset("nav aside form footer dialog menu fieldset".split())
BLOCKS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    title tr ul""".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Class or id words of parts beside the article.
BESIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|side-?bar|nav\w*|menu|breadcrumbs?|cookies?|consent|notices?|gdpr|alert"
    r"|comments?|disqus|replies|footer|site-header|page-header|masthead|newsletter|subscribe|signup|login|share|social|related"
    r"|popup|modal|widget)(?:$|[\s_-])", re.I,
)
LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|textarea|svg)\b(?:=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|[^>])*+>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|[^>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
    re.I | re.S,
)
WORD = re.compile(r"[^\W\d_]+")
GOOD, BAD, NEAR, SHORT = "good", "bad", "near", "short"


def page_blocks(html: str) -> list[tuple[str, int, bool]]:
    """(text, characters in links, heading?) of each block outside the parts left out."""
    blocks: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    linked = 0
    open_tags: list[tuple[str, bool]] = []
    counts: dict[str, int] = {}
    out = links = 0
    heading = False

    def close() -> None:
        nonlocal linked, heading
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((text, min(linked, len(text)), heading))
        parts.clear()
        linked, heading = 0, False

    def add(text: str) -> None:
        nonlocal linked
        if text and not out:
            parts.append(text)
            if links:
                linked += len(" ".join(text.split()))

    def pop(name: str) -> None:
        nonlocal out, links
        while open_tags:
            last, left_out = open_tags.pop()
            counts[last] -= 1
            out -= left_out
            links -= last == "a"
            if last == name:
                return

    at = 0
    for m in MARKUP.finditer(html):
        add(html[at : m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name in BLOCKS:
            close()
        elif name == "br":
            add(" ")
        if m[2]:
            if counts.get(name):
                pop(name)
        elif name not in VOID:
            if name in ("p", "li", "a") and counts.get(name) and open_tags[-1][0] == name:
                pop(name)
            in_article = counts.get("article") or counts.get("main")
            label = " ".join(next(x for x in g if x is not None) for g in (v.groups() for v in LABEL.finditer(m[4])))
            left_out = name in HIDDEN or name in ASIDE or (name == "header" and not in_article)
            left_out = left_out or (name not in ("html", "body", "article", "main") and bool(label) and bool(BESIDE.search(label)))
            open_tags.append((name, left_out))
            counts[name] = counts.get(name, 0) + 1
            out += left_out
            links += name == "a"
            heading = heading or name in HEADINGS
    add(html[at:])
    close()
    return blocks


def first_pass(text: str, linked: int, min_chars: int = 60, low: float = 0.08, high: float = 0.2) -> str:
    """Label of a block by itself."""
    if linked > 0.5 * len(text):
        return BAD
    if len(text) < min_chars:
        return SHORT
    words = WORD.findall(text.lower())
    density = sum(w in STOP_WORDS for w in words) / max(len(words), 1)
    if density >= high:
        return GOOD
    return NEAR if density >= low or len(text) >= 3 * min_chars else SHORT


def main_text(html: str | None) -> str:
    """Text of the blocks that belong to the article, one per line."""
    blocks = page_blocks(html) if html else []
    labels = [first_pass(text, linked) for text, linked, _ in blocks]
    # Nearest decided label before and after each block. Long blocks with some stop words
    # count as decided when a block beside them is good or nothing speaks against them.
    decided = [label if label in (GOOD, BAD) else None for label in labels]
    before, after = [None] * len(blocks), [None] * len(blocks)
    last = None
    for i, label in enumerate(decided):
        before[i], last = last, label or last
    last = None
    for i in range(len(blocks) - 1, -1, -1):
        after[i], last = last, decided[i] or last
    kept = []
    for i, (text, _, heading) in enumerate(blocks):
        around = {before[i], after[i]} - {None}
        if labels[i] == SHORT:
            good = after[i] != BAD if heading and after[i] else BAD not in around or (GOOD in around and i and labels[i - 1] != BAD)
        else:
            good = labels[i] == GOOD or (labels[i] == NEAR and around != {BAD})
        if good:
            kept.append(text)
    return "\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text and its length in code points for each row of pages (page_id, url, html).

    A null or empty page has an empty text. Repeated rows stay; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column("html")]
            yield pa.record_batch({
                "page_id": batch.column("page_id"), "url": batch.column("url"),
                "text": pa.array(texts, pa.string()), "n_chars": pa.array([len(t) for t in texts], pa.int64()),
            })

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def text_of_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(spark.read.parquet(f"{tables}/pages.parquet"))
