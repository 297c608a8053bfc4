"""Language identification by unigram models over a fixed public vocabulary, summed over all segmentations.

A language assigns a probability to every piece of the vocabulary.  The probability
of a word is the sum, over all ways of cutting it into pieces, of the product of
their probabilities; a forward pass over the word's bytes gives that sum without
listing the ways.  A text's score under a language is the sum of its words' log
probabilities.  Piece probabilities are learned by expectation maximisation from
word counts of labelled texts; the vocabulary itself is only read.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loyaltylens.llm.rows import add_columns
from loyaltylens.llm.storage import join_side, settle
from loyaltylens.llm.words import spans, word_hashes

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
LONGEST = 8
TRAINING_DOCUMENTS = 2_000
TRAINING_WORDS = 20_000
ROUNDS = 4
#: Longer words are learned in stretches of so many bytes.  Their scores still cover all segmentations, see ``long_word_scores``.
WORD_BYTES = 24
UNDECIDED = "und"
LETTERS = r"[\p{L}\p{M}]+"
BATCH_WORDS = 1 << 14
BATCH_STRETCHES = 1 << 11
NOT_A_LETTER = np.ones(256, bool)
NOT_A_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = False


def read_pieces(path: str, longest: int = LONGEST) -> list[bytes]:
    """Pieces of a rank file, lower case only, up to ``longest`` bytes; all single bytes are among them."""
    with open(path, "rb") as lines:
        pieces = {base64.b64decode(line.split()[0]) for line in lines if line.strip()}
    kept = {p for p in pieces if len(p) <= longest and not any(c in p for c in b" \t\r\n0123456789") and p == p.lower()}
    return sorted(kept | {bytes([b]) for b in range(256)})


class Pieces:
    """Looks up which pieces occur where in a block of words."""

    def __init__(self, pieces: list[bytes]):
        self.longest = max(map(len, pieces))
        self.keys, self.ids = [], []
        for n in range(1, self.longest + 1):
            own = np.array([i for i, p in enumerate(pieces) if len(p) == n], np.int32)
            keys = np.array([int.from_bytes(pieces[i], "big") for i in own], np.uint64)
            order = np.argsort(keys)
            self.keys.append(keys[order])
            self.ids.append(own[order])

    def cut(self, words: list[bytes]) -> tuple[np.ndarray, list[list[tuple[np.ndarray, np.ndarray]]]]:
        """Word lengths, and for each end position and piece length the words where a piece ends there, with its id."""
        lengths = np.array([len(w) for w in words])
        width = int(lengths.max())
        text = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width).astype(np.uint64)
        found = []
        for end in range(1, width + 1):
            rows = np.flatnonzero(lengths >= end)
            value, here = np.zeros(len(rows), np.uint64), []
            for n in range(1, min(end, self.longest) + 1):
                value |= text[rows, end - n] << np.uint64(8 * (n - 1))
                if len(keys := self.keys[n - 1]):
                    spot = np.minimum(np.searchsorted(keys, value), len(keys) - 1)
                    hit = keys[spot] == value
                    here.append((n, rows[hit], self.ids[n - 1][spot[hit]]))
            found.append(here)
        return lengths, found


def forward(lengths: np.ndarray, found: list, chances: np.ndarray) -> np.ndarray:
    """Probability of every word's beginnings under every language, over all segmentations: [position, word, language]."""
    total = np.zeros((len(found) + 1, len(lengths), chances.shape[1]))
    total[0] = 1
    for end, here in enumerate(found, 1):
        for n, rows, ids in here:
            total[end, rows] += total[end - n, rows] * chances[ids]
    return total


def transfers(lengths: np.ndarray, found: list, chances: np.ndarray, reach: int) -> np.ndarray:
    """What stretches of words make of the probabilities at the ``reach`` positions up to their begin: [stretch, after, before, language].

    Every stretch comes with the ``reach`` - 1 bytes before it, in which pieces that cross its begin start.  The result holds
    the last ``reach`` positions for each of those first ones alone.
    """
    total = np.zeros((len(found) + 1, len(lengths), reach, chances.shape[1]))
    for i in range(reach):
        total[i, :, i] = 1
    for end in range(reach, len(found) + 1):
        for n, rows, ids in found[end - 1]:
            total[end, rows] += total[end - n, rows] * chances[ids][:, None]
    return np.stack([total[lengths - back, np.arange(len(lengths))] for back in range(reach - 1, -1, -1)], axis=1)


def long_word_scores(index: Pieces, word: bytes, chances: np.ndarray) -> np.ndarray:
    """Log probability of a word of any length under every language, over all segmentations.

    The forward pass is linear in the last few positions, so stretches are worked out side by side and then chained.
    """
    reach = index.longest
    padded = bytes(reach - 1) + word
    state = np.zeros((reach, chances.shape[1]))
    state[-1] = 1
    score = np.zeros(chances.shape[1])
    begins = range(0, len(word), WORD_BYTES)
    for at in range(0, len(begins), BATCH_STRETCHES):
        stretches = [padded[b : b + WORD_BYTES + reach - 1] for b in begins[at : at + BATCH_STRETCHES]]
        for change in transfers(*index.cut(stretches), chances, reach):
            state = np.einsum("abl,bl->al", change, state)
            size = state.max(axis=0)
            state /= size
            score += np.log(size)
    return score + np.log(state[-1])


def expected_counts(lengths: np.ndarray, found: list, chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often each piece is used in ``counts`` [word, language] occurrences of the words, over all segmentations."""
    before = forward(lengths, found, chances)
    whole = before[lengths, np.arange(len(lengths))]
    after = np.zeros_like(before)
    after[lengths, np.arange(len(lengths))] = counts / whole
    used = np.zeros_like(chances)
    for end in range(len(found), 0, -1):
        for n, rows, ids in found[end - 1]:
            share = after[end, rows] * chances[ids]
            after[end - n, rows] += share
            np.add.at(used, ids, before[end - n, rows] * share)
    return used


def learn(pieces: list[bytes], words: list[bytes], counts: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Piece probabilities [piece, language] from word counts [word, language]."""
    index = Pieces(pieces)
    chances = np.full((len(pieces), counts.shape[1]), 1 / len(pieces))
    for _ in range(rounds):
        used = np.full_like(chances, 0.01)
        for at in range(0, len(words), BATCH_WORDS):
            lengths, found = index.cut(words[at : at + BATCH_WORDS])
            used += expected_counts(lengths, found, chances, counts[at : at + BATCH_WORDS])
        chances = used / used.sum(axis=0)
    return chances


def word_counts(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS, words: int = TRAINING_WORDS) -> DataFrame:
    """The ``words`` most frequent words (lang, word, n) of each language in about ``documents`` of its labelled texts.

    Texts are drawn by a hash of their own content, so the draw doesn't depend on order or partitions.
    """
    sizes = join_side(labelled.groupBy("lang").agg(F.count("*").alias("texts")), "languages")
    spot = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = labelled.join(sizes, "lang").where(spot * F.col("texts") < documents)
    split = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(LETTERS), F.lit(0))).alias("word")
    counted = settle(drawn.select("lang", split).groupBy("lang", "word").agg(F.count("*").alias("n")), "words")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    return counted.withColumn("place", place).where(F.col("place") <= words).drop("place")


class Model:
    """Languages with their piece probabilities, and the share of training words each one has."""

    def __init__(self, pieces: list[bytes], languages: list[str], chances: np.ndarray, shares: np.ndarray):
        self.pieces, self.languages, self.chances, self.shares = pieces, languages, chances, np.log(shares)
        self.index: Pieces | None = None

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Log probability of every word under every language."""
        self.index = self.index or Pieces(self.pieces)
        scores = np.zeros((len(words), len(self.languages)))
        short = [i for i, w in enumerate(words) if len(w) <= WORD_BYTES]
        short.sort(key=lambda i: len(words[i]))  # words of a block are about equally long
        for at in range(0, len(short), BATCH_WORDS):
            rows = short[at : at + BATCH_WORDS]
            lengths, found = self.index.cut([words[i] for i in rows])
            scores[rows] = np.log(forward(lengths, found, self.chances)[lengths, np.arange(len(lengths))])
        for i, word in enumerate(words):
            if len(word) > WORD_BYTES:
                scores[i] = long_word_scores(self.index, word, self.chances)
        return scores

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and its probability among the known ones, per text; each different word is scored once."""
        data = [(t or "").lower().encode() for t in texts]
        hashes = [word_hashes(d, NOT_A_LETTER) for d in data]
        doc = np.repeat(np.arange(len(data)), [len(h) for h in hashes])
        _, first, same = np.unique(np.concatenate([np.empty(0, np.uint64), *hashes]), return_index=True, return_inverse=True)
        places: dict[int, list[int]] = {}
        begins = np.cumsum([0] + [len(h) for h in hashes])
        for d, at in zip(doc[first].tolist(), first.tolist()):
            places.setdefault(d, []).append(at - int(begins[d]))
        words: dict[int, bytes] = {}
        for d, own in places.items():
            start, end = spans(data[d], NOT_A_LETTER)
            words |= {int(begins[d]) + w: data[d][start[w] : end[w]] for w in own}
        scores = np.tile(self.shares, (len(data), 1))
        if len(first):
            by_word = self.word_scores([words[at] for at in first.tolist()])
            for k in range(len(self.languages)):
                scores[:, k] += np.bincount(doc, by_word[same, k], len(data))
        best = scores.argmax(axis=1)
        chance = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        known = [len(h) > 0 and (d.isascii() or any(map(str.isalpha, t))) for h, d, t in zip(hashes, data, texts)]
        return (
            [self.languages[b] if k else UNDECIDED for b, k in zip(best, known)],
            [float(c) if k else 0.0 for c, k in zip(chance, known)],
        )


def train(labelled: DataFrame, vocabulary: str, documents: int = TRAINING_DOCUMENTS, words: int = TRAINING_WORDS) -> Model | None:
    """Model of the languages in ``labelled`` (text, lang); rows with a null are left out.  None without any words."""
    known = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).dropna()
    rows = word_counts(known, documents, words).collect()
    if not rows:
        return None
    languages, listed = sorted({r.lang for r in rows}), sorted({r.word for r in rows})
    counts = np.zeros((len(listed), len(languages)))
    place, column = {w: i for i, w in enumerate(listed)}, {x: i for i, x in enumerate(languages)}
    for r in rows:
        counts[place[r.word], column[r.lang]] = r.n
    pieces = read_pieces(vocabulary)
    shares = counts.sum(axis=0) / counts.sum()
    cut, cut_counts = [], []
    for word, own in zip(listed, counts):
        data = word.encode()
        for at in range(0, len(data), WORD_BYTES):
            cut.append(data[at : at + WORD_BYTES])
            cut_counts.append(own)
    return Model(pieces, languages, learn(pieces, cut, np.array(cut_counts)), shares)


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` with the language predicted from ``text`` (lang_pred) and its probability among the model's languages (score).

    Null texts, texts without a letter, and all texts without a model get ``und`` and 0.
    """

    def predict(texts: pa.Array) -> list[pa.Array]:
        langs, scores = model.predict(texts.to_pylist()) if model else ([UNDECIDED] * len(texts), [0.0] * len(texts))
        return [pa.array(langs, pa.string()), pa.array(scores, pa.float64())]

    return add_columns(docs, "lang_pred string, score double", predict)


def held_out(doc_id: str = "doc_id"):
    """A third of all documents, by a checksum of their id, takes no part in training."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every text in the ``documents`` table, learned from the labels of two thirds of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = train(docs.where(~held_out()), vocabulary_path())
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
