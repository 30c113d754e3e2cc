"""Finding benchmark items in documents, small edits included."""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Edits allowed per character of an item.
EDIT_RATE = 0.08
#: Shorter items are found as exact whole words only: an edit soon makes another question of them.
LEAST_CHARS = 30
#: Characters of benchmark text that are searched for together; longer benchmarks take several passes.
BLOCK_CHARS = 4_000_000


def normalised(text: str | None) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join((text or "").lower().split())


def edit_distance(pattern: str, text: str) -> tuple[int, int]:
    """The smallest edit distance of ``pattern`` to any substring of ``text``, and where that first ends.

    Myers' algorithm: a column of the distance table is held as the bits of
    two integers, one for steps up and one for steps down.
    """
    full, top = (1 << len(pattern)) - 1, 1 << max(len(pattern) - 1, 0)
    places: dict[str, int] = defaultdict(int)
    for i, sign in enumerate(pattern):
        places[sign] |= 1 << i
    up, down, distance, best = full, 0, len(pattern), (len(pattern), 0)
    for end, sign in enumerate(text, 1):
        same = places.get(sign, 0)
        across = (((same & up) + up) ^ up) | same
        rise, fall = down | (full & ~(across | up)), up & across
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        kept = same | down
        up, down = fall | (full & ~(kept | rise)), rise & kept
        best = min(best, (distance, end))
    return best


def whole_words(text: str, start: int, end: int) -> bool:
    """Whether ``text[start:end]`` neither begins nor ends inside a word."""
    inside = lambda at: 0 < at < len(text) and all(unicodedata.category(sign)[0] in "LMN" for sign in text[at - 1 : at + 1])
    return not inside(start) and not inside(end)


class ItemSearch:
    """Searches texts for a block of benchmark items."""

    def __init__(self, items: list[tuple[object, str]], rate: float = EDIT_RATE) -> None:
        self.items = [(key, text, int(len(text) * rate) if len(text) >= LEAST_CHARS else 0) for key, text in items]
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for at, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                pieces[text[start:end]].append((at, end))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        self.pieces.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[object, int, str]]:
        """The key, edit distance and passage of every item within its error budget.

        An item with as many edits as its budget still has one of its
        budget-plus-one pieces unharmed. Stretches around such pieces are
        merged before they are verified, so each part of the text is
        compared with an item once, however often its pieces occur.
        """
        near: dict[int, list[list[int]]] = defaultdict(list)
        for last, places in self.pieces.iter(text) if len(self.pieces) else ():
            for at, end in places:
                _, item, budget = self.items[at]
                start = last + 1 - end
                if len(item) < LEAST_CHARS and (at in near or not whole_words(text, start, last + 1)):
                    continue
                near[at].append([max(start - budget, 0), start + len(item) + budget])
        for at, stretches in near.items():
            key, item, budget = self.items[at]
            merged: list[list[int]] = []
            for start, end in sorted(stretches):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([start, end])
            distance, end = min((d, start + e) for start, stop in merged for d, e in [edit_distance(item, text[start:stop])])
            if distance <= budget:
                yield key, distance, text[max(end - len(item), 0) : end]


def find_items(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains.

    Texts are compared in lower case with white space collapsed. An item is
    contained if some passage differs from it by at most ``EDIT_RATE`` edits
    per character; one of fewer than ``LEAST_CHARS`` characters has to stand
    there exactly, as whole words. Short items that are ordinary phrases are
    found wherever they are used, so leave out those that tell no leak.
    Returns ``(key, item_id, distance, passage)``, one row per pair and input
    row. Null and empty texts contain nothing, null and blank items are in no
    text, and repeated items are found repeatedly. Items are sent to the
    tasks in blocks of bounded size, with one pass over the documents per
    block.
    """
    wanted = items.select(F.col(item).alias("item"), F.col(item_text).alias("wanted")).where(F.length("wanted") > 0)
    blocks = (wanted.agg(F.sum(F.length("wanted"))).first()[0] or 0) // BLOCK_CHARS + 1
    item_type = dict(wanted.dtypes)["item"]
    schema = f"`{key}` {dict(docs.dtypes)[key]}, item_id {item_type}, distance int, passage string"
    found = None
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("item", "wanted"), F.lit(blocks)) == block).collect()
        texts = [(r["item"], t) for r in rows if (t := normalised(r["wanted"]))]

        def search(batches: Iterator[pd.DataFrame], texts: list = texts) -> Iterator[pd.DataFrame]:
            searcher = ItemSearch(texts)
            for batch in batches:
                hits = [(k, *m) for k, t in zip(batch[key], batch["text"], strict=True) for m in searcher.matches(normalised(t))]
                yield pd.DataFrame(hits, columns=[key, "item_id", "distance", "passage"])

        part = docs.select(key, F.col(text).alias("text")).where(F.col(key).isNotNull()).mapInPandas(search, schema)
        found = part if found is None else found.union(part)
    return found


def without_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop the documents that contain a benchmark item; all columns stay, as do rows with a null key."""
    return docs.join(find_items(docs, items, key, text).select(key).distinct(), key, "left_anti")
