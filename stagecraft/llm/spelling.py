"""Grouping the spellings of a corpus: each rare word with the frequent word that it
most likely stands for.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. Such an edit leaves at least one half of a word as it is. So each word is
searched for twice in an index of the vocabulary: once its second half is matched
exactly and the first may hold the edit, once the other way round. The index is an
FM-index over words between delimiters: what is matched so far is a range of suffix
ranks, and each further letter narrows it. It reads from right to left; for the
other direction, words are indexed and searched reversed.

Near words share the last letters of the half that is matched, so Spark deals the
vocabulary to blocks by these letters. The words of a frequent ending are dealt to
several blocks, and each part is searched for in each other. A task holds one block.

Defined results: a NULL or empty text has no words; case is folded for A-Z only;
equal counts are decided by the order of code points; an empty table gives an empty
result. Only the named column is read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scratch import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"

#: Words are compared if they have this many letters and occurrences.
LEAST_LETTERS, LEAST_COUNT = 5, 3

#: Words of one ending in a block.
BLOCK_WORDS = 50_000

#: A word stands for a near word that occurs this many times as often.
MORE_FREQUENT = 2

#: Words searched for at once.
SEARCHED_AT_ONCE = 20_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(text: Column) -> Column:
    """The words of a text: its longest runs of Latin letters, A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _UPPER.lower()), F.lit(LETTERS), F.lit(0))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """``spelling_forms`` of the words in the ``text`` of all documents."""
    return spelling_forms(docs.select(F.explode(letter_runs(F.col("text"))).alias("word")))


def spelling_forms(words: DataFrame) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` per distinct ``word``.

    ``words`` has a row per occurrence. ``form`` is the near word that occurs most
    often, if it is frequent enough, and ``root`` what the forms lead to in the end.
    """
    long_enough = words.where(F.char_length("word") >= LEAST_LETTERS)
    counts = long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_COUNT)
    vocabulary = stored(counts, "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), "near"))
    nearest = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    joined = vocabulary.join(nearest, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.minus") >= MORE_FREQUENT * F.col("n"), F.struct("best.near", (-F.col("best.minus")).alias("n"))).alias("form"),
    )
    forms = stored(joined.select("word", "n", "n_near", F.col("form.near").alias("form"), F.col("form.n").alias("form_n")), "forms")
    roots = _roots(forms.where("form is not null").select("word", F.col("form").alias("root")))
    result = forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
    return result.select("word", "form", "root", "n", "n_near", "form_n")


def _roots(links: DataFrame) -> DataFrame:
    """``links`` followed to their ends. Counts rise along them, so there are no
    circles, and each pass doubles the steps taken."""
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = links.join(further, "root", "left")
        moved = stored(joined.select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")), "roots")
        links = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return links


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for all pairs of near words, in both directions.

    ``vocabulary`` has a row ``(word, n)`` per distinct word and is read three times.
    """
    both = vocabulary.select(F.explode(F.array(F.lit(False), F.lit(True))).alias("backward"), "word", "n")
    both = both.withColumn("word", F.when(F.col("backward"), F.reverse("word")).otherwise(F.col("word")))
    both = both.withColumn("ending", F.substring("word", -(LEAST_LETTERS // 2), LEAST_LETTERS // 2))
    # at most one row for each pair of letters and direction
    endings = both.groupBy("backward", "ending").agg((F.floor(F.count(F.lit(1)) / BLOCK_WORDS) + 1).cast("int").alias("parts"))
    # rare endings share blocks, frequent ones have their own
    shared = F.pmod(F.xxhash64("ending"), F.lit(vocabulary.count() // BLOCK_WORDS + 1)).cast("string")
    block = F.when(F.col("parts") > 1, F.col("ending")).otherwise(shared)
    part, every = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"), F.sequence(F.lit(0), F.col("parts") - 1)
    searched = F.transform(every, lambda other: F.struct(F.lit(True).alias("searched"), part.alias("of"), other.alias("among")))
    indexed = F.transform(every, lambda other: F.struct(F.lit(False).alias("searched"), other.alias("of"), part.alias("among")))
    dealt = both.join(F.broadcast(endings), ["backward", "ending"]).select(
        "backward", block.alias("block"), F.inline(F.concat(searched, indexed)), "word", "n"
    )
    return dealt.groupBy("backward", "block", "of", "among").applyInArrow(_near_in_block, "word string, near string, near_n long")


def _near_in_block(block: pa.Table) -> pa.Table:
    """Near words of the searched words among the indexed ones, which share with
    them the half that is matched exactly."""
    searched, indexed = block.filter(block["searched"]), block.filter(pa.compute.invert(block["searched"]))
    words, others, counts = searched["word"].to_pylist(), indexed["word"].to_pylist(), indexed["n"].to_numpy()
    rows, backward = [], bool(len(block)) and block["backward"][0].as_py()
    if words and others:
        index = SuffixRanks(others)
        for at in range(0, len(words), SEARCHED_AT_ONCE):
            some = words[at : at + SEARCHED_AT_ONCE]
            for i, j in zip(*index.near(some, backward), strict=True):
                word, near = some[i], others[j]
                if not backward:
                    rows.append((word, near, counts[j]))
                # the other direction finds those that also share the second half
                elif near[: len(word) // 2] != word[: len(word) // 2]:
                    rows.append((word[::-1], near[::-1], counts[j]))
    columns = zip(*rows, strict=True) if rows else ([], [], [])
    types = [pa.string(), pa.string(), pa.int64()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["word", "near", "near_n"])


class SuffixRanks:
    """An FM-index of words between delimiters.

    The suffixes of the text are ranked. Those that start with a pattern have
    neighbouring ranks, and the letters that stand before them tell the ranks of
    the suffixes that start one letter earlier.
    """

    #: Letters are counted up to every eighth rank; the rest is counted on demand.
    STEP = 8

    def __init__(self, words: list[str]):
        points = np.frombuffer(("\n" + "\n".join(words) + "\n").encode("utf-32-le"), "<u4")
        # 0 ends the text and 1 delimits words
        self.alphabet, text = np.unique(points, return_inverse=True)
        text = np.append(text + 1, 0)
        self.symbols = len(self.alphabet) + 1
        suffixes = self._sorted(text)
        self.delimiters = np.flatnonzero(text == 1)
        self.suffixes, self.before = suffixes, text[suffixes - 1].astype(np.int32)
        self.first = np.searchsorted(text[suffixes], np.arange(self.symbols))
        blocks = len(text) // self.STEP + 1
        at = np.arange(len(text)) // self.STEP + 1
        counts = np.bincount(at * self.symbols + self.before, minlength=(blocks + 1) * self.symbols)
        self.counts = np.cumsum(counts.reshape(-1, self.symbols), axis=0, dtype=np.int32)
        self.before = np.append(self.before, np.full(self.STEP, -1, np.int32))

    @staticmethod
    def _sorted(text: np.ndarray) -> np.ndarray:
        """Suffixes in order, comparing twice as many letters each time."""
        rank, width, n = text.astype(np.int64), 1, len(text)
        while True:
            key = rank * (n + 1)
            key[: n - width] += rank[width:] + 1
            order = np.argsort(key)
            key = key[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.append(0, key[1:] != key[:-1]))
            width *= 2
            if rank[order[-1]] == n - 1 or width >= n:
                return order

    def codes(self, words: list[str]) -> np.ndarray:
        """Symbols of all words, one after the other; unknown letters are -1."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        at = np.minimum(np.searchsorted(self.alphabet, points), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == points, at + 1, -1)

    def _all(self, ranks: np.ndarray) -> np.ndarray:
        """For each symbol, where the suffixes before ``ranks`` go once it precedes them."""
        out = self.counts[ranks // self.STEP] + self.first.astype(np.int32)
        start, rest, rows = ranks // self.STEP * self.STEP, ranks % self.STEP, np.arange(len(ranks))
        for i in range(self.STEP - 1):
            more = rest > i
            out[rows[more], self.before[start[more] + i]] += 1
        return out

    def _one(self, ranks: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """The same for one symbol each."""
        out = self.counts[ranks // self.STEP, symbol] + self.first[symbol]
        start, rest = ranks // self.STEP * self.STEP, ranks % self.STEP
        for i in range(self.STEP - 1):
            out += (rest > i) & (self.before[start + i] == symbol)
        return out

    def _preceded(self, states: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """``states`` (word, letters left, from rank, to rank) with ``symbol`` read."""
        states, symbol = states[:, symbol > 0], symbol[symbol > 0]
        out = np.stack([states[0], states[1] - 1, self._one(states[2], symbol), self._one(states[3], symbol)])
        return out[:, out[2] < out[3]]

    def near(self, words: list[str], longer_half: bool) -> tuple[list[int], list[int]]:
        """Pairs of a word and an indexed one that share the last half and differ
        by one letter before it. ``longer_half``: an odd letter belongs to that half."""
        letters, lengths = self.codes(words), np.array([len(w) for w in words])
        ends = np.cumsum(lengths)
        exact_letters = (lengths + longer_half) // 2

        def next_letter(states: np.ndarray) -> np.ndarray:
            return letters[(ends - lengths)[states[0]] + states[1] - 1]

        delimited = np.full(len(words), self.first[1]), np.full(len(words), self.first[1] + len(self.delimiters))
        exact = np.stack([np.arange(len(words)), lengths, *delimited])
        edited, found = exact[:, :0], []
        while exact.size or edited.size:
            free = exact[:, lengths[exact[0]] - exact[1] >= exact_letters[exact[0]]]
            new = [edited, *self._edits(free, next_letter)]
            edited = np.concatenate(new, axis=1)
            whole = edited[1] == 0
            ended = self._preceded(edited[:, whole], np.ones(int(whole.sum()), int))
            found.append(ended[0] * len(self.delimiters) + np.searchsorted(self.delimiters, self.suffixes[ended[2]]))
            edited = edited[:, ~whole]
            edited = self._preceded(edited, next_letter(edited))
            exact = exact[:, exact[1] > 0]
            exact = self._preceded(exact, next_letter(exact))
        pairs = np.unique(np.concatenate(found)) if found else np.empty(0, int)
        return (pairs // len(self.delimiters)).tolist(), (pairs % len(self.delimiters)).tolist()

    def _edits(self, states: np.ndarray, next_letter) -> list[np.ndarray]:
        """``states`` after one inserted, replaced or deleted letter."""
        low, high = self._all(states[2]), self._all(states[3])
        at, symbol = np.nonzero(low[:, 2:] < high[:, 2:])
        symbol += 2
        inserted = np.stack([states[0][at], states[1][at], low[at, symbol], high[at, symbol]])
        left = states[1] > 0
        letter = np.where(left, next_letter(states), 0)
        other = left[at] & (letter[at] != symbol)
        replaced = inserted[:, other] - np.array([[0], [1], [0], [0]])
        deleted = states[:, left] - np.array([[0], [1], [0], [0]])
        return [inserted, replaced, deleted]
