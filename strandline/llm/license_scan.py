"""Licence notices in texts, whole, edited or in part, found with a suffix automaton.

The automaton holds every word sequence that occurs in any known notice.  A text is read
through it once, word by word, which gives at each word the longest stretch ending there
that some notice contains.  Stretches of at least four words are joined along the notice
they come from, across small gaps, and a notice that is covered well enough is reported
with its place.  Short names such as "mit license" count wherever they stand in full.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import ArrowUDFType

from strandline.llm.license_texts import NOTICES, PHRASES

#: Lower-cases A-Z and puts a space for every other byte that belongs to no word.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

SPAN = T.StructType([T.StructField("license", T.StringType()), T.StructField("is_phrase", T.BooleanType()),
                     T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType()),
                     T.StructField("share", T.DoubleType())])
FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("share", T.DoubleType()),
                      T.StructField("spans", T.ArrayType(SPAN))])


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and any non-ASCII characters, in lower case for A-Z."""
    return (text or b"").translate(WORD_BYTES).split()


class SuffixAutomaton:
    """All stretches of several word sequences.

    A state stands for stretches that end in the same places; ``length`` is its longest one,
    ``link`` leads to the state of the shorter ones that end in more places.
    """

    def __init__(self, sequences: list[list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.ends: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for number, sequence in enumerate(sequences):
            state = 0
            for at, word in enumerate(sequence):
                state = self._append(state, word)
                self.ends[state].append((number, at))
        # What ends in a state also ends in the states of its shorter stretches.
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            if self.link[state] > 0:
                self.ends[self.link[state]] += self.ends[state]

    def _state(self, length: int, steps: dict[bytes, int], link: int) -> int:
        self.next.append(steps)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _append(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._exactly(last, word)
        state = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._exactly(last, word)
        return state

    def _exactly(self, before: int, word: bytes) -> int:
        """The state whose longest stretch is that of ``before`` and the word; split off if longer ones share it."""
        state = self.next[before][word]
        if self.length[state] == self.length[before] + 1:
            return state
        shorter = self._state(self.length[before] + 1, dict(self.next[state]), self.link[state])
        self.link[state] = shorter
        while before >= 0 and self.next[before].get(word) == state:
            self.next[before][word] = shorter
            before = self.link[before]
        return shorter

    def matches(self, words: list[bytes], least: int):
        """(position, state, length) of the longest known stretch that ends at each word, where it has ``least`` words."""
        steps, link, lengths = self.next, self.link, self.length
        state = size = 0
        for at, word in enumerate(words):
            following = steps[state].get(word)
            while following is None and state:
                state = link[state]
                size = lengths[state]
                following = steps[state].get(word)
            if following is None:
                continue
            state = following
            size += 1
            if size >= least:
                yield at, state, size


def chain(runs: list[tuple[int, int, int, int]], notice_size: int, max_gap: int) -> list[tuple[int, int, int]]:
    """Join runs (first and last word in the text, first and last in the notice) that follow each other in both.

    Returns (first, last, notice words covered) of chains, each run in one of them, the best first.
    A run is no longer than the notice, so only runs that start close by are looked at.
    """
    runs.sort()
    covered, before = [], []
    for i, (x0, x1, n0, n1) in enumerate(runs):
        most, best = n1 - n0 + 1, -1
        for j in range(i - 1, -1, -1):
            y0, y1, m0, m1 = runs[j]
            if y0 + notice_size + max_gap < x0:
                break
            if y1 < x1 and m1 < n1 and x0 - y1 <= max_gap + 1:
                total = covered[j] + min(x1 - max(x0, y1 + 1), n1 - max(n0, m1 + 1)) + 1
                if total > most:
                    most, best = total, j
        covered.append(most)
        before.append(best)
    out, used = [], [False] * len(runs)
    for i in sorted(range(len(runs)), key=lambda i: (-covered[i], i)):
        if used[i]:
            continue
        at = i
        while at >= 0 and not used[at]:
            used[at] = True
            first, at = runs[at][0], before[at]
        out.append((first, runs[i][1], covered[i] - (covered[at] if at >= 0 else 0)))
    return out


class LicenseFinder:
    """Finds phrases and notices in lists of words."""

    def __init__(self, phrases: dict[str, str], notices: list[tuple[str, str]], min_match: int, max_gap: int, min_share: float):
        self.labels = [*phrases.values(), *(label for label, _ in notices)]
        sequences = [words_of(text.encode()) for text in (*phrases, *(text for _, text in notices))]
        self.sizes = [len(sequence) for sequence in sequences]
        self.n_phrases, self.min_match, self.max_gap, self.min_share = len(phrases), min_match, max_gap, min_share
        self.automaton = SuffixAutomaton(sequences)
        self.named: dict[int, list[int]] = defaultdict(list)
        for number, sequence in enumerate(sequences[:len(phrases)]):
            state = 0
            for word in sequence:
                state = self.automaton.next[state][word]
            self.named[state].append(number)
        self.least = min([min_match, *self.sizes[:len(phrases)]])

    def find(self, words: list[bytes]) -> dict:
        link, length, ends = self.automaton.link, self.automaton.length, self.automaton.ends
        spans, runs = [], defaultdict(list)
        open_runs, read = {}, -1
        for at, state, size in self.automaton.matches(words, self.least):
            # A run goes on while text and notice move on together.
            carried, open_runs = open_runs if read == at - 1 else {}, {}
            read = at
            while state > 0:
                for number in self.named.get(state, ()):
                    if self.sizes[number] <= size:
                        spans.append((self.labels[number], True, at - self.sizes[number] + 1, at, 1.0))
                if size >= self.min_match:
                    for number, end in ends[state]:
                        if number >= self.n_phrases and (number, end) not in open_runs:
                            run = carried.get((number, end - 1))
                            if run is None:
                                run = [at - size + 1, at, end - size + 1, end]
                                runs[number].append(run)
                            run[1], run[3] = at, end
                            open_runs[number, end] = run
                state = link[state]
                size = length[state]
        chains = [(covered, first, last, number) for number, found in runs.items()
                  for first, last, covered in chain([tuple(r) for r in found], self.sizes[number], self.max_gap)]
        share = max([covered / self.sizes[number] for covered, _, _, number in chains], default=0.0)
        # Notices share passages: of those that overlap, the one with more words in the text stays.
        taken: list[tuple[int, int]] = []
        for covered, first, last, number in sorted(chains, key=lambda c: (-c[0], -c[0] / self.sizes[c[3]], c[1], c[3])):
            if covered < self.min_share * self.sizes[number]:
                continue
            i = bisect_left(taken, (first, last))
            if (i == 0 or taken[i - 1][1] < first) and (i == len(taken) or taken[i][0] > last):
                taken.insert(i, (first, last))
                spans.append((self.labels[number], False, first, last, covered / self.sizes[number]))
        names = [f.name for f in SPAN.fields]
        return {"n_words": len(words), "share": 1.0 if any(s[1] for s in spans) else share,
                "spans": [dict(zip(names, s)) for s in sorted(spans, key=lambda s: (s[2], s[3], s[0], s[1]))]}


def license_spans(text: Column, phrases: dict[str, str] | None = None, notices: list[tuple[str, str]] | None = None,
                  min_match: int = 4, max_gap: int = 8, min_share: float = 0.7) -> Column:
    """Licence notices in a text, as a struct.

    ``spans`` lists, in text order, each place of a phrase and each notice of which a chain of
    stretches of ``min_match`` words or more, at most ``max_gap`` words apart, covers
    ``min_share``; words count from 0.  ``share`` is the largest covered share of any notice or
    phrase, also of those that fall short.  ``n_words`` counts the text's words.  Texts of any
    length are read whole; null and empty ones have no words and no spans, and equal texts
    give equal results.
    """
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_type

    kind = to_arrow_type(FOUND)
    settings = (PHRASES if phrases is None else phrases, NOTICES if notices is None else notices, min_match, max_gap, min_share)

    @F.arrow_udf(FOUND, ArrowUDFType.SCALAR_ITER)
    def scan(batches):
        finder = LicenseFinder(*settings)
        for texts in batches:
            yield pa.array([finder.find(words_of(t.as_py())) for t in texts], kind)

    return scan(text.cast("binary"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or quoted in every document: where their names stand, and the labels with and without notices."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = docs.select("doc_id", license_spans(F.col("text")).alias("found"))
    places = F.filter("found.spans", lambda s: s["is_phrase"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["license"]))), ",")
    return found.select("doc_id", "found.n_words", F.size(places).cast("long").alias("n_base"),
                        F.array_min(F.transform(places, lambda s: s["first_word"])).alias("first_word"),
                        F.array_max(F.transform(places, lambda s: s["first_word"])).alias("last_word"),
                        labels(places).alias("base_labels"), labels(F.col("found.spans")).alias("labels"),
                        F.col("found.share").alias("score"))
