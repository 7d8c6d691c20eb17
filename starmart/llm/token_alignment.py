"""Alignment of two tokenizers' tokens over the same bytes.

Both tokenizers cut a text's bytes into tokens, given by their ends. Ends that both share cut
the text into groups: the smallest stretches that are whole tokens on both sides. They are found
by galloping intersection. The last tokens of a group end together and form a link; how often a
pair of ids is linked in the whole corpus tells which ids stand for each other.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starmart.llm.byte_bpe import SPLIT_PATTERN
from starmart.llm.common import arrow_slices, picked, stored
from starmart.llm.language_model import most_frequent

#: So many of the most frequent id pairs go to every task; texts find the others by a join.
SHARED_PAIRS = 500_000
#: A worker forgets its words when they have more ids than this.
KNOWN_IDS = 800_000
#: Texts are aligned in calls of about this many bytes, and links counted in calls of so many.
TEXT_BYTES = 200_000
LINK_BYTES = 4_000_000
SPACE_MARK = "▁"
#: A space next to other white space, or at an end: only then can a token reach over the start of a word's space.
TOUCHING_SPACES = r"(^| )([\s\pZ\x{1c}-\x{1f}\x{85}]|$)"


def places(values: np.ndarray, within: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each of ``values`` the place of the first entry of ``within`` that is not smaller.

    ``within`` ascends. Each search gallops in doubling steps from its ``start``, where all
    entries before are smaller, and then halves the bracket that it has found.
    """
    low, high = start.copy(), np.full(len(values), len(within))
    todo, step = np.arange(len(values)), 1
    while len(todo):
        at = low[todo] + step - 1
        todo, at = todo[at < len(within)], at[at < len(within)]
        smaller = within[at] < values[todo]
        low[todo[smaller]], high[todo[~smaller]] = at[smaller] + 1, at[~smaller]
        todo, step = todo[smaller], 2 * step
    todo = np.flatnonzero(low < high)
    while len(todo):
        middle = (low[todo] + high[todo]) // 2
        smaller = within[middle] < values[todo]
        low[todo[smaller]], high[todo[~smaller]] = middle[smaller] + 1, middle[~smaller]
        todo = todo[low[todo] < high[todo]]
    return low


def common_ends(a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where two strictly ascending lists hold the same values; the shorter one drives the search.

    The lists consist of stretches, known by their sizes, in which both cover the same values.
    """
    if len(a) > len(b):
        in_b, in_a = common_ends(b, a, sizes_b, sizes_a)
        return in_a, in_b
    at = places(a, b, np.repeat(np.cumsum(sizes_b) - sizes_b, sizes_a))
    inside = np.flatnonzero(at < len(b))
    same = inside[b[at[inside]] == a[inside]]
    return same, at[same]


def byte_level_tokens(definition: str) -> dict[bytes, int]:
    """The tokens of a byte-level BPE tokenizer's JSON definition as bytes, without its special tokens."""
    content = json.loads(definition)
    special = {t["id"] for t in content["added_tokens"]}
    # Printable bytes stand for themselves, the others for the characters from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if i not in special}


def piece_bytes(pieces: SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece stands for."""
    names = [pieces.id_to_piece(i) for i in range(len(pieces))]
    return [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace(SPACE_MARK, " ").encode() for i, n in enumerate(names)]


class Aligner:
    """Aligns texts by a byte-level BPE definition (side A) and a piece model (side B)."""

    def __init__(self, definition: str, model: bytes):
        ranks = byte_level_tokens(definition)
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=model)
        self.bytes_a, self.bytes_b = [b""] * (max(ranks.values()) + 1), piece_bytes(self.b)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.length_a, self.length_b = (np.array([*map(len, t)]) for t in (self.bytes_a, self.bytes_b))
        self.forget()
        # How an id is listed inside its group, and as the last one of its side.
        self.names_a, self.names_b = (
            np.array([f"{i}{mark}" for mark in (",", last) for i in range(len(t))], dtype=object)
            for t, last in ((self.bytes_a, "|"), (self.bytes_b, ";"))
        )

    def __call__(self, texts: pd.Series) -> pd.DataFrame:
        """Of each text the number of tokens of A and of B, the listed groups and the links.

        A link is ``a * len(B's vocabulary) + b``. Side B reads a text as if a space came first, and
        so does A. Texts without characters, or that a tokenizer does not give back, have no tokens.
        """
        if len(self.in_a[0]) > KNOWN_IDS:
            self.forget()
        given = pa.array(texts, pa.string(), from_pandas=True).fill_null("")
        whole = pc.match_substring_regex(given, TOUCHING_SPACES)
        texts_alone = given.filter(whole)
        found = pd.concat([
            self.aligned(pc.split_pattern(given.filter(pc.invert(whole)), " ")),
            self.aligned(pa.ListArray.from_arrays(pa.array(range(len(texts_alone) + 1), pa.int32()), texts_alone)),
        ])
        order = np.argsort(whole.to_numpy(zero_copy_only=False), kind="stable")
        return found.set_axis(order).sort_index()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        # Ids and their number for each known word after a space, by A and by B, and whether both give the word back.
        none = np.zeros(0, dtype=np.int64)
        self.in_a, self.in_b, self.exact = (none, none), (none, none), np.zeros(0, dtype=bool)

    def learn(self, words: list[str]) -> None:
        a, b = [self.a.encode_ordinary(f" {w}") for w in words], self.b.encode(words, num_threads=1)
        exact = [
            b"".join([self.bytes_a[i] for i in x]) == b"".join([self.bytes_b[i] for i in y]) == f" {w}".encode()
            for w, x, y in zip(words, a, b, strict=True)
        ]
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.exact = np.concatenate((self.exact, exact))
        self.in_a, self.in_b = (
            (np.append(ids, np.fromiter(chain.from_iterable(new), np.int64)), np.append(sizes, [*map(len, new)]))
            for (ids, sizes), new in ((self.in_a, a), (self.in_b, b))
        )

    def aligned(self, texts: pa.ListArray) -> pd.DataFrame:
        """Align texts given as words that a space precedes; no token spans two words."""
        words = texts.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if new := [w for w in distinct if w not in self.known]:
            self.learn(new)
        wanted = np.array([self.known[w] for w in distinct], dtype=np.int64)[words.indices.to_numpy()]
        text_of = np.repeat(np.arange(len(texts)), np.diff(texts.offsets.to_numpy()))
        given_back = np.ones(len(texts), dtype=bool)
        given_back[text_of[~self.exact[wanted]]] = False
        # An empty text is one empty word.
        given_back &= pc.not_equal(pc.binary_join(texts, " "), "").to_numpy(zero_copy_only=False)
        wanted, text_of = wanted[given_back[text_of]], text_of[given_back[text_of]]

        a, b = picked(*self.in_a, wanted), picked(*self.in_b, wanted)
        sizes_a, sizes_b = self.in_a[1][wanted], self.in_b[1][wanted]
        last_a, last_b = common_ends(np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b]), sizes_a, sizes_b)
        ends_a, ends_b = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
        ends_a[last_a] = ends_b[last_b] = 1
        # A token's place in the list: those of its own side before it, and the other side's in earlier groups (B: also in its own).
        place_a = np.arange(len(a)) + np.concatenate(([0], last_b + 1))[np.cumsum(ends_a) - ends_a]
        place_b = np.arange(len(b)) + np.concatenate((last_a + 1, [0]))[np.cumsum(ends_b) - ends_b]
        listed = np.empty(len(a) + len(b), dtype=object)
        listed[place_a] = self.names_a[a + ends_a * len(self.bytes_a)]
        listed[place_b] = self.names_b[b + ends_b * len(self.bytes_b)]

        n_a, n_b = (np.bincount(text_of, sizes, len(texts)).astype(np.int64) for sizes in (sizes_a, sizes_b))
        n_links = np.bincount(np.repeat(text_of, sizes_a)[last_a], minlength=len(texts))
        names, cuts = listed.tolist(), [0, *np.cumsum(n_a + n_b).tolist()]
        links = np.split(a[last_a] * len(self.bytes_b) + b[last_b], np.cumsum(n_links)[:-1])
        groups = ["".join(names[x:y])[:-1] for x, y in pairwise(cuts)]
        return pd.DataFrame({"n_a": n_a, "n_b": n_b, "n_groups": n_links, "groups": groups, "links": links[: len(texts)]})


def vocabulary_size(model: bytes) -> int:
    return len(SentencePieceProcessor(model_proto=model))


@lru_cache(maxsize=1)
def aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def align(docs: DataFrame, definition: str, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align each whole text: ``key``, ``n_a``, ``n_b``, ``n_groups``, ``groups`` and ``links``.

    ``groups`` lists ids as ``a1,a2|b1;a3|b2,b3``; ``links`` has an array of longs as bytes, see
    :class:`Aligner`. Null and empty texts have no tokens. Each row is a text, also where keys repeat.
    """
    shipped = docs.sparkSession.sparkContext.broadcast((definition, model))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align_texts = aligner(*shipped.value)
        for part in (p for batch in batches for p in arrow_slices(batch, "text", TEXT_BYTES)):
            found = align_texts(part["text"].to_pandas())
            found["links"] = [links.tobytes() for links in found["links"]]
            yield pa.RecordBatch.from_pandas(found, preserve_index=False).append_column("key", part["key"])

    key_type = docs.schema[key].dataType.simpleString()
    given = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = given.mapInArrow(rows, f"n_a long, n_b long, n_groups long, groups string, links binary, key {key_type}")
    return found.select(F.col("key").alias(key), "n_a", "n_b", "n_groups", "groups", "links")


def link_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in tables whose ``links`` stay small."""
    for batch in batches:
        for part in arrow_slices(batch, "links", LINK_BYTES):
            yield part.to_pandas()


def pair_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """How often each ``pair`` is linked (``n``), and whether that is the most for its B id (``best``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in link_tables(batches):
            pair, n = np.unique(np.frombuffer(b"".join(batch["links"]), dtype=np.int64), return_counts=True)
            yield pa.RecordBatch.from_pydict({"pair": pair, "n": n})

    pairs = stored(aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")))
    most = pairs.groupBy((F.col("pair") % b_size).alias("b")).agg(F.max("n").alias("most"))
    return stored(pairs.join(most, F.col("pair") % b_size == F.col("b")).select("pair", "n", (F.col("n") == F.col("most")).alias("best")))


def with_link_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """Replace ``links`` by ``n_links``, ``n_best`` (links that are the most frequent of their B id) and ``count_sum`` (of all links' counts).

    ``aligned`` comes from :func:`align`, stored; ``b_size`` is the size of B's vocabulary.
    """
    table = stored(aligned.withColumn("_row", F.monotonically_increasing_id()))
    pairs = pair_counts(table, b_size)
    shared = most_frequent(pairs, SHARED_PAIRS).sort_values("pair")
    shipped = aligned.sparkSession.sparkContext.broadcast(tuple(shared[c].to_numpy(dtype=np.int64) for c in ("pair", "n", "best")))

    def known(links: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pair = np.frombuffer(links, dtype=np.int64)
        at = np.searchsorted(shipped.value[0], pair)
        at[at == len(shipped.value[0])] = 0
        return pair, at, shipped.value[0][at] == pair if len(shipped.value[0]) else np.zeros(len(pair), dtype=bool)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in link_tables(batches):
            found = []
            for links in batch["links"]:
                pair, at, here = known(links)
                found.append((len(pair), *(int(v[at[here]].sum()) for v in (shipped.value[2], shipped.value[1]))))
            sizes = pd.DataFrame(found, columns=["n_links", "n_best", "count_sum"]).assign(_row=batch["_row"])
            yield pa.RecordBatch.from_pandas(sizes, preserve_index=False)

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in link_tables(batches):
            pair, _, here = known(b"".join(batch["links"]))
            row = np.repeat(batch["_row"].to_numpy(), batch["links"].str.len() // 8)
            yield pa.RecordBatch.from_pydict({"_row": row[~here], "pair": pair[~here]})

    rows = table.select("_row", "links")
    here = rows.mapInArrow(sums, "n_links long, n_best long, count_sum long, _row long")
    rest = rows.mapInArrow(others, "_row long, pair long").join(pairs, "pair")
    rest = rest.select(F.lit(0).cast("long").alias("n_links"), F.col("best").cast("long").alias("n_best"), F.col("n").alias("count_sum"), "_row")
    total = here.union(rest).groupBy("_row").agg(*(F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")))
    return table.drop("links").join(total, "_row").drop("_row")
