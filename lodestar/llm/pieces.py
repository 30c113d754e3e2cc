"""SentencePiece encoding and decoding with batched numpy dynamic programming."""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.words import slices

_SPACE = "\u2581"
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_BYTE = re.compile("<0x([0-9A-F]{2})>")
#: Longer words are rare; they are solved one by one, so that a word's length never multiplies a batch.
_BATCH_LENGTH = 64
#: Encoded words, and pairs of pieces in very long words, that a task remembers between texts.
_REMEMBERED = 200_000
#: Judged pairs are kept in a table of two to this power.
_SLOT_BITS = 21
#: Characters of text that are encoded together, to bound a task's memory.
_TOGETHER = 1 << 20


class Vocabulary(NamedTuple):
    """The pieces of a model: texts and scores by id, and whether merges decide between them."""

    pieces: list[str]
    scores: list[float]
    merges: bool


class Encoder:
    """Encodes texts into the ids that the model's own library gives.

    Text is cut where no piece spans two neighbouring characters, which
    leaves words that can be solved apart. The best pieces up to each
    character of a word follow from the best ones up to earlier characters.
    Words of equal length advance together: hashes of all substrings that end
    at a character are looked up in the sorted hashes of the pieces, and the
    greatest score leaves a pointer to where its piece began.

    In a unigram model the score is the sum of the pieces' scores. A model of
    merges takes the pieces that greedy merging leaves. Merging a word's
    beginning gives the beginning's own pieces, and a further piece may
    follow only if merging would keep it apart from the last one; exactly one
    piece satisfies that at each character, and all others are ruled out.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.bytes = {int(m[1], 16): i for i, p in enumerate(vocabulary.pieces) if (m := _BYTE.fullmatch(p))}
        plain = {p: i for i, p in enumerate(vocabulary.pieces) if p and not re.fullmatch("<.*>", p)}
        self.score = {p: vocabulary.scores[i] for p, i in plain.items()}
        self.ids = plain
        if vocabulary.merges:
            self.ids = {p: i for p, i in plain.items() if len(p) == 1 or self._merged(p) == [p]}
        self.unknown = vocabulary.pieces.index("<unk>") if "<unk>" in vocabulary.pieces else 0
        # The bytes of every piece; control pieces have none.
        raw = {i: bytes([b]) for b, i in self.bytes.items()} | {i: p.encode() for p, i in plain.items()} | {self.unknown: " \u2047 ".encode()}
        self.raw = [raw.get(i, b"") for i in range(len(vocabulary.pieces))]
        self.longest = max(map(len, self.ids), default=1)
        self.inside = np.unique([ord(a) << 32 | ord(b) for p in self.ids for a, b in zip(p, p[1:], strict=False)]).astype(np.int64)
        self.hashes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        by_length = defaultdict(list)
        for piece, i in self.ids.items():
            by_length[len(piece)].append((piece, i))
        for length, entries in by_length.items():
            codes = np.array([[ord(c) for c in p] for p, _ in entries], np.uint64)
            hashes = self._prefix_hashes(codes)[:, -1]
            order = np.argsort(hashes)
            self.hashes[length] = hashes[order], np.array([i for _, i in entries])[order]
        self.apart: dict[int, bool] = {}
        self.judged, self.answers = np.full(1 << _SLOT_BITS, -1), np.zeros(1 << _SLOT_BITS, bool)
        # The ids of words solved before, packed as 32-bit numbers.
        self.known: dict[str, bytes] = {}

    def _merged(self, text: str) -> list[str]:
        """The pieces that remain when the best-scored neighbours are merged first, leftmost among equals."""
        score, never = self.score.get, -np.inf
        parts = list(text)
        joined = [score(a + b, never) for a, b in zip(parts, parts[1:], strict=False)]
        while joined and (top := max(joined)) > never:
            at = joined.index(top)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del joined[at]
            if at:
                joined[at - 1] = score(parts[at - 1] + parts[at], never)
            if at < len(joined):
                joined[at] = score(parts[at] + parts[at + 1], never)
        return parts

    @staticmethod
    def _prefix_hashes(codes: np.ndarray) -> np.ndarray:
        """Polynomial hashes of the first 0, 1, 2, ... characters of every row."""
        out = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
        for i in range(codes.shape[1]):
            out[:, i + 1] = out[:, i] * _PRIME + codes[:, i]
        return out

    def _stays(self, before: int, after: int) -> bool:
        """Whether merging keeps two neighbouring pieces apart."""
        a, b = self.vocabulary.pieces[before], self.vocabulary.pieces[after]
        return a + b not in self.score and self._merged(a + b) == [a, b]

    def _follows(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """:meth:`_stays` for many pairs; every slot of a fixed table remembers the latest pair that fell into it."""
        pairs = before << 32 | after
        slots = (pairs.astype(np.uint64) * _PRIME >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        answers = self.answers[slots]
        new = np.flatnonzero(self.judged[slots] != pairs)
        if len(new):
            unseen, places = np.unique(pairs[new], return_inverse=True)
            found = np.array([self._stays(pair >> 32, pair & 0xFFFFFFFF) for pair in unseen.tolist()])
            answers[new] = found[places]
            # Where new pairs share a slot, the first one is kept.
            kept, first = np.unique(slots[new], return_index=True)
            self.judged[kept], self.answers[kept] = pairs[new][first], answers[new][first]
        return answers

    def _solve(self, words: list[str]) -> list[list[int]]:
        """Encode words of one length together."""
        length = len(words[0])
        codes = np.array("".join(words)).reshape(1).view(np.uint32).reshape(len(words), length).astype(np.uint64)
        prefix = self._prefix_hashes(codes)
        best = np.full((len(words), length + 1), -np.inf)
        best[:, 0] = 0
        back, piece = np.zeros(best.shape, np.int64), np.full(best.shape, self.unknown)
        power = np.cumprod(np.full(self.longest + 1, _PRIME))
        scores = np.array(self.vocabulary.scores)
        for end in range(1, length + 1):
            # Longer pieces come first, so that of equal scores the shortest piece is written last and stays.
            matches = []
            for size in range(min(end, self.longest), 0, -1):
                if size not in self.hashes:
                    continue
                hashes, ids = self.hashes[size]
                start = end - size
                wanted = prefix[:, end] - prefix[:, start] * power[size - 1]
                at = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
                rows = np.flatnonzero((hashes[at] == wanted) & (best[:, start] > -np.inf))
                matches.append((rows, ids[at[rows]], np.full(len(rows), size)))
            if not matches:
                continue
            rows, found, sizes = map(np.concatenate, zip(*matches, strict=True))
            starts = end - sizes
            if self.vocabulary.merges:
                total = np.zeros(len(rows))
                later = np.flatnonzero(starts)
                apart = self._follows(piece[rows[later], starts[later]], found[later])
                order = np.sort(np.concatenate([np.flatnonzero(starts == 0), later[apart]]))
            else:
                total = best[rows, starts] + scores[found]
                order = np.argsort(total, kind="stable")
            rows = rows[order]
            best[rows, end], back[rows, end], piece[rows, end] = total[order], sizes[order], found[order]
        out = []
        for row, (steps, ids) in enumerate(zip(back.tolist(), piece.tolist(), strict=True)):
            end, found = length, []
            while end > 0 and steps[end]:
                found.append(ids[end])
                end -= steps[end]
            out.append(found[::-1] if end == 0 else self._single(words[row]))
        return out

    def _single(self, word: str) -> list[int]:
        """Encode one word by the same rule, a character at a time."""
        scores = self.vocabulary.scores
        best: list[tuple[float, int, int] | None] = [(0.0, 0, -1)]
        for end in range(1, len(word) + 1):
            choice = None
            for start in range(max(end - self.longest, 0), end):
                found = self.ids.get(word[start:end])
                if found is None or best[start] is None:
                    continue
                total = best[start][0] + scores[found]
                if self.vocabulary.merges:
                    total = 0.0
                    if start:
                        pair = best[start][2] << 32 | found
                        if pair not in self.apart:
                            self.apart[pair] = self._stays(best[start][2], found)
                        if not self.apart[pair]:
                            continue
                if choice is None or total > choice[0]:
                    choice = total, start, found
            if choice is None:  # a character outside the vocabulary
                if best[end - 1] is None:
                    return self._spelled(word)
                choice = best[end - 1][0] - 1e6, end - 1, -1 - ord(word[end - 1])
            best.append(choice)
        out, end = [], len(word)
        while end:
            _, start, found = best[end]
            out.extend([found] if found >= 0 else self._spelled(chr(-1 - found))[::-1])
            end = start
        return out[::-1]

    def _spelled(self, text: str) -> list[int]:
        """The ids of the text's UTF-8 bytes, or the unknown piece in models without bytes."""
        return [self.bytes[b] for b in text.encode("utf-8", "surrogatepass")] if len(self.bytes) == 256 else [self.unknown]

    def _words(self, text: str) -> list[str]:
        """Cut a text between all characters that no piece spans."""
        codes = np.array(text).reshape(1).view(np.uint32).astype(np.int64)
        pairs = codes[:-1] << 32 | codes[1:]
        at = np.minimum(np.searchsorted(self.inside, pairs), max(len(self.inside) - 1, 0))
        cuts = [0, *(np.flatnonzero(self.inside[at] != pairs) + 1).tolist(), len(text)] if len(self.inside) else range(len(text) + 1)
        return [text[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """The ids of every text; null stays null and an empty text has none."""
        cut = [self._words((_SPACE + t.replace(" ", _SPACE))) if t else [] for t in texts]
        if len(self.known) > _REMEMBERED:
            # Frequent words are among those at hand, so they need not be solved again.
            self.known = {w: self.known[w] for words in cut for w in words if w in self.known}
        if len(self.apart) > _REMEMBERED:
            self.apart.clear()
        known, by_length = self.known, defaultdict(list)
        for word in {w for words in cut for w in words if w not in known}:
            if len(word) > _BATCH_LENGTH or (len(word) == 1 and word not in self.ids):
                known[word] = array("i", self._single(word)).tobytes()
            else:
                by_length[len(word)].append(word)
        for words in by_length.values():
            for start in range(0, len(words), 20000):
                part = words[start : start + 20000]
                known.update((w, array("i", ids).tobytes()) for w, ids in zip(part, self._solve(part), strict=True))
        return [
            None if t is None else np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32)
            for t, words in zip(texts, cut, strict=True)
        ]

    def decode(self, ids: list[int] | None) -> str | None:
        """The text of a list of ids, bytes that are not UTF-8 replaced."""
        if ids is None:
            return None
        raw = b"".join(map(self.raw.__getitem__, ids))
        text = raw.decode("utf-8", "replace").replace(_SPACE, " ")
        return text[1:] if text.startswith(" ") else text


def read_vocabulary(path: str) -> Vocabulary:
    """The pieces of a SentencePiece model file whose text rules are the identity with a leading space."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    # A model of merges scores its pieces by their rank, so the scores are whole numbers.
    scores = [model.get_score(i) for i in ids]
    return Vocabulary([model.id_to_piece(i) for i in ids], scores, all(s == int(s) for s in scores))


@lru_cache(maxsize=1)
def _encoder(name: str) -> Encoder:
    return Encoder(read_vocabulary(SparkFiles.get(name)))


def ship_model(spark: SparkSession, path: str) -> str:
    """Send a model file to all executors and return the name they find it under."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def coded(model: str, text: str) -> Column:
    """The text column's ids and the text they decode to, for a model sent with :func:`ship_model`.

    Both come from one function, so a task needs one Python process and one
    copy of the vocabulary.
    """

    @F.pandas_udf("piece_ids array<int>, decoded_text string")
    def ids_and_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(model)
        for batch in batches:
            texts = batch.tolist()
            for part in slices(texts, _TOGETHER):
                ids = encoder.encode(texts[part])
                back = [encoder.decode(None if i is None else i.tolist()) for i in ids]
                yield pd.DataFrame({"piece_ids": pd.Series(ids, dtype=object), "decoded_text": pd.Series(back, dtype=object)})

    return ids_and_texts(text)


def decoded(model: str, ids: str) -> Column:
    """The column of texts of a column of stored ids."""

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                yield pd.Series([_encoder(model).decode(None if i is None else i.tolist()) for i in part], dtype=object)

    return texts(ids)


def encode_documents(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Add ``piece_ids`` and ``decoded_text`` to every document; columns of these names are replaced.

    The ids are those of the model's own library. Decoding gives the text
    back exactly, save that U+2581, the sign that stands for a space in
    pieces, comes back as a space. Null texts have null ids.
    """
    model = ship_model(docs.sparkSession, path)
    others = docs.drop("piece_ids", "decoded_text").columns
    return docs.select(F.struct(*others).alias("row"), coded(model, text).alias("coded")).select("row.*", "coded.*")
