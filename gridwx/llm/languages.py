"""Language identification with unigram pieces, summed over all segmentations.

A fixed public vocabulary gives the pieces. Each language has its own piece
probabilities; a word's probability in a language is the sum over every way to cut
it into pieces, found by a forward pass, and a text's is the product over its words.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwx.llm.batches import bound_batches
from gridwx.llm.words import NOT_ALPHANUMERIC, HashIndex, text_slices, words

MAX_PIECE = 6
#: Longer runs of letters are scored in blocks of so many bytes.
BLOCK = 24
MAX_WORDS = 1 << 18
UNKNOWN = "und"

_SEPARATORS = NOT_ALPHANUMERIC.copy()
_SEPARATORS[0x30:0x3A] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def vocabulary(path: str | None = None) -> np.ndarray:
    """Codes of the pieces of letters in a rank file (base64 piece, rank), sorted; all single bytes are in it."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    pieces = {bytes([b]) for b in range(1, 256)}
    with open(path, "rb") as lines:
        for line in lines:
            piece = base64.b64decode(line.split()[0])
            if len(piece) <= MAX_PIECE and not _SEPARATORS[list(piece)].any():
                pieces.add(piece.lower())
    return np.array(sorted(int.from_bytes(p, "little") for p in pieces), np.uint64)


def _blocks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte matrix of the words, longer ones over several rows; each row's length and word."""
    parts = (ends - starts + BLOCK - 1) // BLOCK
    word = np.repeat(np.arange(len(starts)), parts)
    nth = np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)
    at = starts[word] + nth * BLOCK
    size = np.minimum(ends[word] - at, BLOCK)
    column = np.arange(BLOCK)
    inside = column < size[:, None]
    return np.where(inside, _LOWER[data[np.minimum(at[:, None] + column, len(data) - 1)]], 0), size, word


def _piece_rows(codes: np.ndarray, chars: np.ndarray, size: np.ndarray) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
    """For each (end, length): the matrix rows with a piece there, and the piece's number."""
    found = {}
    for end in range(1, int(size.max(initial=0)) + 1):
        code = np.zeros(len(chars), np.uint64)
        for n in range(1, min(end, MAX_PIECE) + 1):
            code = code << np.uint64(8) | chars[:, end - n].astype(np.uint64)
            piece = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
            rows = np.flatnonzero((codes[piece] == code) & (size >= end))
            if len(rows):
                found[end, n] = rows, piece[rows]
    return found


@dataclass
class LanguageModel:
    """Piece probabilities by language over a vocabulary."""

    languages: list[str]
    codes: np.ndarray
    probability: np.ndarray  # pieces x languages
    _memory: tuple[HashIndex, np.ndarray] | None = field(default=None, repr=False)

    def __getstate__(self):
        return {**self.__dict__, "_memory": None}

    def forward(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log probability of each word in each language, over all its segmentations."""
        chars, size, word = _blocks(data, starts, ends)
        reach = np.zeros((BLOCK + 1, len(chars), len(self.languages)))
        reach[0] = 1
        for (end, n), (rows, piece) in _piece_rows(self.codes, chars, size).items():
            reach[end, rows] += reach[end - n, rows] * self.probability[piece]
        logs = np.log(reach[size, np.arange(len(size))])
        out = np.zeros((len(starts), len(self.languages)))
        np.add.at(out, word, logs)
        return out

    def word_scores(self, data: np.ndarray, found) -> np.ndarray:
        """``forward`` for all words of a slice, each different word being scored once per worker."""
        if self._memory is None or self._memory[0].rows > MAX_WORDS:
            self._memory = HashIndex(2 * MAX_WORDS), np.zeros((2 * MAX_WORDS, len(self.languages)), np.float32)
        index, scores = self._memory
        hashes = found.hashes | np.uint64(1)
        rows = index.find(hashes)
        missing = np.flatnonzero(rows < 0)
        if len(missing):
            new, first = np.unique(hashes[missing], return_index=True)
            where = missing[first]
            if index.rows + len(new) > index.max_rows:  # one text with more different words than the memory holds
                return self.forward(data, found.starts, found.ends)
            scores[index.rows : index.rows + len(new)] = self.forward(data, found.starts[where], found.ends[where])
            index.add(new)
            rows = index.find(hashes)
        return scores[rows]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability; ``und`` and 0 without letters."""
        names, sure = [], []
        for part in text_slices(texts):
            found = words(part, _SEPARATORS)
            total = np.zeros((len(part), len(self.languages)))
            full = np.flatnonzero(np.diff(found.offsets))
            if len(full):
                total[full] = np.add.reduceat(self.word_scores(part.data, found).astype(float), found.offsets[full])
            posterior = np.exp(total - total.max(axis=1, keepdims=True))
            posterior /= posterior.sum(axis=1, keepdims=True)
            ascii_letter = ((_LOWER[part.data] >= 0x61) & (_LOWER[part.data] <= 0x7A)).astype(np.int64)
            letters = np.diff(np.concatenate([[0], np.cumsum(ascii_letter)])[part.offsets]) > 0
            for row in full[~letters[full]]:
                text = part.data[part.offsets[row] : part.offsets[row + 1]].tobytes().decode()
                letters[row] = any(map(str.isalpha, text))
            best = posterior.argmax(axis=1)
            names += [self.languages[b] if x else UNKNOWN for b, x in zip(best, letters)]
            sure.append(np.where(letters, posterior.max(axis=1), 0.0))
        return names, np.concatenate([*sure, np.zeros(0)])


def estimate(languages: list[str], counts: list[dict[str, int]], codes: np.ndarray, rounds: int = 2) -> LanguageModel:
    """Fit piece probabilities to word counts by expectation-maximisation over all segmentations."""
    prior = np.full((len(codes), len(languages)), 1.0 / len(codes))
    model = LanguageModel(languages, codes, prior)
    for _ in range(rounds):
        fitted = np.full_like(prior, 0.01)
        for k, table in enumerate(counts):
            joined = [w.encode() for w in table]
            ends = np.cumsum([len(w) for w in joined]).astype(np.int64)
            data = np.frombuffer(b"".join(joined), np.uint8)
            weights = np.array(list(table.values()), float)
            for lo in range(0, len(joined), 50_000):
                hi = min(lo + 50_000, len(joined))
                chars, size, word = _blocks(data, np.concatenate([[0], ends])[lo:hi], ends[lo:hi])
                places = _piece_rows(codes, chars, size)
                p = model.probability[:, k]
                reach, rest = np.zeros((2, BLOCK + 1, len(chars)))
                reach[0] = 1
                for (end, n), (rows, piece) in places.items():
                    reach[end, rows] += reach[end - n, rows] * p[piece]
                rest[size, np.arange(len(size))] = 1
                for (end, n), (rows, piece) in reversed(sorted(places.items())):
                    rest[end - n, rows] += rest[end, rows] * p[piece]
                share = weights[lo:hi][word] / rest[0]
                for (end, n), (rows, piece) in places.items():
                    used = reach[end - n, rows] * p[piece] * rest[end, rows] * share[rows]
                    fitted[:, k] += np.bincount(piece, used, len(codes))
        model = LanguageModel(languages, codes, fitted / fitted.sum(axis=0))
    return model


def train(labelled: DataFrame, vocabulary_path: str | None = None, docs_per_language: int = 500) -> LanguageModel:
    """Learn from (text, lang) rows, of which about ``docs_per_language`` of each language are used.

    The sample is drawn by a hash of the text, so it is the same in every run. Rows
    without text or language teach nothing. Only its word counts reach the driver.
    """
    rows = labelled.where("text is not null and lang is not null and lang != ''")
    sizes = {r[0]: r[1] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], vocabulary(vocabulary_path), np.zeros((0, 0)))
    share = F.create_map(*[F.lit(x) for k, n in sorted(sizes.items()) for x in (k, min(1.0, docs_per_language / n))])
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    word = F.explode(F.expr(r"regexp_extract_all(lower(text), '[^\\x00-\\x60\\x7B-\\x7F]+', 0)")).alias("word")
    counted = drawn.select("lang", word).groupBy("lang", "word").count().collect()
    languages = sorted(sizes)
    tables: dict[str, dict[str, int]] = {k: {} for k in languages}
    for lang, w, n in sorted(counted):
        tables[lang][w] = n
    return estimate(languages, [tables[k] for k in languages], vocabulary(vocabulary_path))


def has_letters(text: str) -> Column:
    """Whether a text column has any letter of any script; false for null."""
    return F.coalesce(F.col(text).cast("string").rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score (0 to 1) to the rows, judged by the whole text alone.

    A null text, one without letters, and any text under a model that has learned no
    language get ``und`` and 0. Columns of these two names are replaced; all others stay.
    """
    bound_batches(docs)
    kept = docs.drop("lang_pred", "score")
    if not model.languages:
        return kept.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})

    @F.pandas_udf("lang_pred string, score double")
    def judge(texts):
        import pandas as pd

        names, sure = model.predict(pa.array(texts, pa.large_string(), from_pandas=True))
        return pd.DataFrame({"lang_pred": names, "score": sure})

    judged = kept.withColumn("_judged", judge(F.col("text").cast("string")))
    return judged.select(*kept.columns, "_judged.lang_pred", "_judged.score")
