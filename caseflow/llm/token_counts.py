"""Exact token counts by a finite-state form of a word-level BPE tokenizer.

The merges of the tokenizer are compiled into a deterministic transducer over the bytes of a
word. A state keeps what later bytes can still depend on: the open positions where a token may
start, the token before each, and how many tokens lie before it. Every transition carries the
number of tokens that have become certain. States are made when first reached.

Very long texts are counted in chunks. A chunk's map takes the word that is open at its start to
the one open at its end, and to the number of tokens of all words that end in between. Two
neighbouring maps compose to the map of both chunks. As any grouping gives the same, a parallel
prefix scan finds the map from the text's start to the end of every chunk in a logarithmic number of steps.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.shared import table

END = "</w>"
#: Control characters that Python's str.split takes for white space and the tokenizer does not.
NOT_SPACE = "\x1c\x1d\x1e\x1f"
SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
#: Entries kept of each table that is filled on the way; a full table starts anew.
MOST = 400_000


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies use for each of the 256 bytes."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Transducer:
    """Counts the tokens of one word, given as the printable letters of its bytes."""

    def __init__(self, merges: list[tuple[str, str]]):
        self.rank = {tuple(pair): i for i, pair in enumerate(merges)}
        letters = byte_letters()
        self.tokens = {*letters, *(c + END for c in letters), *(a + b for a, b in self.rank)}
        self.starts = {t[:i] for t in (t.removesuffix(END) for t in self.tokens) for i in range(len(t) + 1)}
        self.valid: dict[tuple[str, str], bool] = {}
        self.clear()

    def clear(self) -> None:
        """Forgets all states but the first: nothing read, one open position, no token before it."""
        self.states = {(("", "", 0),): 0}
        self.open = [(("", "", 0),)]
        self.next: dict[tuple[int, str], tuple[int, int]] = {}
        self.last: dict[tuple[int, str], int] = {}

    def merged(self, symbols: list[str]) -> list[str]:
        """Plain BPE: joins the pair of lowest rank until none is left."""
        while len(symbols) > 1:
            low = min(range(len(symbols) - 1), key=lambda i: self.rank.get((symbols[i], symbols[i + 1]), len(self.rank)))
            if (symbols[low], symbols[low + 1]) not in self.rank:
                break
            symbols[low : low + 2] = [symbols[low] + symbols[low + 1]]
        return symbols

    def follows(self, before: str, token: str) -> bool:
        """Whether BPE leaves `token` as it is, and apart from the token `before` it."""
        key = before, token
        if key not in self.valid:
            body = token.removesuffix(END)
            symbols = [*before, *body]
            if len(token) > len(body):
                symbols[-1] += END
            if len(self.valid) > MOST:
                self.valid.clear()
            self.valid[key] = self.merged(symbols) == [x for x in key if x]
        return self.valid[key]

    def step(self, state: int, letter: str) -> tuple[int, int]:
        """Next state and the tokens that became certain, for a letter that is not the word's last."""
        spots = self.open[state]
        token, count = next((text + letter, n + 1) for text, before, n in spots
                            if text + letter in self.tokens and self.follows(before, text + letter))
        spots = [(text + letter, before, n) for text, before, n in spots if text + letter in self.starts]
        spots.append(("", token, count))
        sure = min(n for _, _, n in spots)
        found = tuple((text, before, n - sure) for text, before, n in spots)
        new = self.states.setdefault(found, len(self.open))
        if new == len(self.open):
            self.open.append(found)
        self.next[state, letter] = new, sure
        return new, sure

    def finish(self, state: int, letter: str) -> int:
        """Tokens still to count when `letter` ends the word."""
        self.last[state, letter] = found = next(
            n + 1 for text, before, n in self.open[state]
            if text + letter + END in self.tokens and self.follows(before, text + letter + END))
        return found

    def count(self, word: str) -> int:
        if len(self.next) > MOST:
            self.clear()
        state = total = 0
        for letter in word[:-1]:
            state, sure = self.next.get((state, letter)) or self.step(state, letter)
            total += sure
        return total + (self.last.get((state, word[-1])) or self.finish(state, word[-1]))


class Counter(dict):
    """Tokens of a run of characters without white space, by that run."""

    def __init__(self, spec: dict):
        super().__init__()
        kinds = [x["type"] for x in spec["normalizer"]["normalizers"]]
        if kinds != ["NFC", "Replace", "Lowercase"] or spec["model"]["end_of_word_suffix"] != END:
            raise ValueError("only lower-casing BPE tokenizers with word ends are supported")
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or "(?!)")
        self.transducer = Transducer([tuple(m) for m in spec["model"]["merges"]])
        self.letters = byte_letters()

    def __missing__(self, run: str) -> int:
        parts = self.special.split(run)
        total = len(parts) - 1
        for part in parts:
            # One character at a time, the capital sigma has one small form only.
            lower = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for piece in self.pieces.findall(lower):
                total += self.transducer.count("".join([self.letters[b] for b in piece.encode()]))
        if len(self) > MOST:
            self.clear()
        if len(run) < 100:
            self[run] = total
        return total

    def runs(self, text: str) -> list[str]:
        if any(c in text for c in NOT_SPACE):
            return [r for r in SPACE.split(text) if r]
        return text.split()

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, self.runs(text)))

    def chunk(self, text: str) -> tuple[int, str]:
        """The map of a chunk: tokens of its inner words, and its open ends with a blank between them."""
        runs = self.runs(text)
        if not runs:
            return 0, " " * bool(text)
        head = "" if SPACE.match(text[0]) else runs.pop(0)
        if head and not runs and not SPACE.match(text[-1]):
            return 0, head
        tail = "" if SPACE.match(text[-1]) else runs.pop()
        return sum(map(self.__getitem__, runs)), f"{head} {tail}"

    def compose(self, left: tuple[int, str], right: tuple[int, str]) -> tuple[int, str]:
        """The map of two neighbouring chunks: the word that the first leaves open goes on in the second."""
        (n, before), (m, after) = left, right
        head, first_ends, open_word = before.rpartition(" ")
        rest, second_ends, tail = after.partition(" ")
        if first_ends and second_ends:
            return n + m + self.count(open_word + rest), f"{head} {tail}"
        return n + m, before + after

    def scan(self, maps: list[tuple[int, str]]) -> list[tuple[int, str]]:
        """The maps from the start of the text to the end of each chunk; every step doubles the chunks spanned."""
        span = 1
        while span < len(maps):
            maps = maps[:span] + [self.compose(a, b) for a, b in zip(maps, maps[span:])]
            span *= 2
        return maps

    def closed(self, spanned: tuple[int, str]) -> int:
        """Tokens of all words that end before the chunks from the text's start do."""
        head, ends, _ = spanned[1].partition(" ")
        return spanned[0] + (self.count(head) if ends else 0)


def load(path: str) -> Counter:
    """The compiled form of the tokenizer file `path`, made once in each Python process."""
    if path not in LOADED:
        with open(path, encoding="utf-8") as file:
            LOADED[path] = Counter(json.load(file))
    return LOADED[path]


LOADED: dict[str, Counter] = {}


def token_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 chunk: int = 1 << 18) -> DataFrame:
    """`id`, `n_bytes`, `n_tokens` and `tokens_before` of every row of `docs`.

    `tokenizer` is the path of a tokenizer file on every executor. Texts longer than `chunk`
    characters are counted in chunks; `tokens_before` lists for each chunk the tokens of the words
    that end before it, which tells where a long text may be cut. Null and empty texts have no bytes
    and no tokens; repeated rows each keep their row.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    starts = F.sequence(F.lit(0), F.greatest((F.length("text") - 1) / chunk, F.lit(0)).cast("int"))
    pieces = rows.select("row", "id", "n_bytes", F.size(starts).alias("n"), F.posexplode(
        F.transform(starts, lambda i: F.substring(F.col("text"), i * chunk + 1, F.lit(chunk)))).alias("pos", "piece"))

    @F.pandas_udf("n long, ends string")
    def maps(pieces, whole):
        counter = load(tokenizer)
        return pd.DataFrame([(counter.count(t), "") if w else counter.chunk(t) for t, w in zip(pieces, whole)],
                            columns=["n", "ends"])

    @F.pandas_udf("n_tokens long, tokens_before array<long>")
    def scanned(counts, ends):
        counter, found = load(tokenizer), []
        for maps in map(list, map(zip, counts, ends)):
            spanned = counter.scan(maps)
            n, rest = spanned[-1]
            found.append((n + counter.count(rest), [0, *map(counter.closed, spanned[:-1])]))
        return pd.DataFrame(found, columns=["n_tokens", "tokens_before"])

    texts = (pieces.select("row", "id", "n_bytes", "pos", maps("piece", F.col("n") == 1).alias("map"))
             .groupBy("row").agg(F.first("id").alias("id"), F.first("n_bytes").alias("n_bytes"),
                                 F.array_sort(F.collect_list(F.struct("pos", "map.n", "map.ends"))).alias("maps")))
    return texts.select("id", "n_bytes", scanned("maps.n", "maps.ends").alias("found")).select("id", "n_bytes", "found.*")


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds `limit` tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = token_counts(table(spark, sf_dir, "documents"), path)
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
