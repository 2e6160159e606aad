"""How the tokens of two tokenizers stand to each other in the same texts, and which pairs go together corpus-wide.

Places where tokens of both end cut a text into groups; the tokens of one group are linked, each with each. A part
of a text gives a fragment: the tokens before the first such place, the closed groups, and the tokens behind the
last one. Neighbours are joined by grouping what is open between them, with the same result in any order, so very
long texts are cut into parts of about ``PART`` characters, read by different tasks, and put together in a tree.

The first tokenizer is a byte-level BPE model whose ids follow the order of its merges; the second is a SentencePiece
BPE model without line ends inside its pieces. Others are refused.

Texts are read with a space before them, as SentencePiece does. Texts that are null or empty, or that either tokenizer
doesn't give back byte for byte, have no tokens. Each row counts as a document, also where ids repeat or are null.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.byte_text import blocks
from storepulse.llm.stage_tables import keep

BYTE_MODEL, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
PART = 1 << 16
JOINED = 16                  # neighbours that one task puts together
FREQUENT = 500_000           # pairs in at least this share of all documents' pairs are looked up without a shuffle
WIDE = 4096                  # links from which on a group's equal ids are counted before they are paired
# How byte-level models divide texts before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TOKENS = "n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>"
FRAGMENT = f"row long, doc_id long, part int, exact boolean, ahead long, closed boolean, open array<array<int>>, {TOKENS}"


class TokenizerPair:
    """A byte-level BPE tokenizer (A) and a SentencePiece one (B), with the bytes that each token stands for."""

    def __init__(self, byte_model: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        model = json.loads(byte_model)["model"]
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        # The characters that byte-level models write for bytes: printable ones as they are, the others from U+0100 on.
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
        merges = [merge if isinstance(merge, str) else " ".join(merge) for merge in model["merges"]]
        ranks = {bytes(byte_of[c] for c in name): i for name, i in model["vocab"].items() if all(c in byte_of for c in name)
                 and i < 256 + len(merges)}
        if any(model["vocab"][merge.replace(" ", "")] != 256 + i for i, merge in enumerate(merges)):
            raise ValueError("the byte-level model's ids don't follow the order of its merges")
        self.a = Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b = SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(pieces)]
        texts = [piece.replace("▁", " ") for i, piece in enumerate(pieces) if not self.b.is_byte(i)]
        if any("\n" in text for text in texts) or len(self.b.encode("\n")) != 2:
            raise ValueError("a SentencePiece model with line ends inside its pieces can't read parts of texts")
        self.neighbours = {text[i:i + 2] for text in texts for i in range(len(text) - 1)}
        self.a_sizes, self.b_sizes = (np.array([len(token) for token in side]) for side in (self.a_bytes, self.b_bytes))
        numbers = [b"%d" % i for i in range(max(len(self.a_bytes), len(self.b_bytes)))]
        self.digits = np.array(numbers).view(np.uint8).reshape(len(numbers), -1)

    def encode_b(self, texts: list[str]) -> list[list[int]]:
        """Ids as in the middle of a text: behind a line end, which no piece goes across."""
        return [ids[2:] for ids in self.b.encode(["\n" + text for text in texts], num_threads=1)]

    def fragment(self, a_text: str, b_text: str, ahead: int = 0) -> Fragment:
        """The fragment of a part whose B tokens begin ``ahead`` bytes behind its A tokens."""
        a, b = self.a.encode_ordinary(a_text), self.encode_b([b_text])[0]
        groups, rest = self.groups(a, b, ahead)
        exact = self.gives_back(a_text, b_text, a, b)
        return Fragment.of(groups, rest, len(self.b_bytes), ahead, exact)

    def join(self, one: Fragment, other: Fragment) -> Fragment:
        """Two neighbouring parts as one.

        The tokens left over between them are grouped anew: where one tokenizer's parts end later than the other's,
        only both parts together know all ends.
        """
        exact, size = one.exact and other.exact, len(self.b_bytes)
        if one.groups is None:
            found, rest = self.groups(*_joined(one.head, other.head), one.ahead)
            whole = Fragment.of(found, rest, size, one.ahead, exact)
        else:
            found, rest = self.groups(*_joined(one.tail, other.head))
            whole = Fragment(one.head, one.groups + Groups.of(found, size), rest, one.ahead, exact)
        if other.groups is None:
            return whole
        return Fragment(whole.head, whole.groups + other.groups, other.tail, one.ahead, exact)

    def gives_back(self, a_text: str, b_text: str, a: list[int], b: list[int]) -> bool:
        return (b"".join(map(self.a_bytes.__getitem__, a)) == a_text.encode()
                and b"".join(map(self.b_bytes.__getitem__, b)) == b_text.encode())

    def groups(self, a: list[int], b: list[int], b_at: int = 0) -> tuple[list, tuple]:
        """The ids of each group, and those behind the last place where tokens of both end."""
        groups, a_at, i, j, a_first, b_first = [], 0, 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if i < len(a) and (a_at <= b_at or j == len(b)):
                a_at += len(self.a_bytes[a[i]])
                i += 1
            else:
                b_at += len(self.b_bytes[b[j]])
                j += 1
            if a_at == b_at:
                groups.append((a[a_first:i], b[b_first:j]))
                a_first, b_first = i, j
        return groups, (a[a_first:], b[b_first:])

    def align(self, texts: list[str]) -> list:
        """Columns of ``TOKENS`` for texts that are read whole, all at once."""
        a, b = [self.a.encode_ordinary(" " + text) if text else [] for text in texts], self.b.encode(texts, num_threads=1)
        for at, text in enumerate(texts):
            if not (text and self.gives_back(" " + text, " " + text, a[at], b[at])):
                a[at] = b[at] = []
        (a, a_text), (b, b_text) = _flat(a), _flat(b)
        a_end, b_end = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        a_ends, b_ends = (np.zeros(a_end[-1] + 1 if len(a) else 1, dtype=bool) for _ in range(2))
        a_ends[a_end] = b_ends[b_end] = True
        a_last, b_last = b_ends[a_end], a_ends[b_end]  # tokens that end a group
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        groups = int(a_last.sum())
        a_count, b_count = np.bincount(a_group, minlength=groups), np.bincount(b_group, minlength=groups)
        a_before, b_before = np.cumsum(a_count) - a_count, np.cumsum(b_count) - b_count

        # Each A token beside each B token of its group; of wide groups only distinct ids with their counts.
        wide = a_count * b_count > WIDE
        times = np.where(wide, 0, b_count)[a_group]
        other = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(b_before[a_group], times)
        pairs, owner = np.repeat(a, times) * len(self.b_bytes) + b[other], np.repeat(a_text, times)
        weight = np.ones(len(pairs), dtype=np.int64)
        for group in np.flatnonzero(wide):
            first, second = a_before[group], b_before[group]
            links = Groups.of([(a[first:first + a_count[group]].tolist(), b[second:second + b_count[group]].tolist())],
                              len(self.b_bytes)).links
            pairs, weight = np.append(pairs, list(links)), np.append(weight, list(links.values()))
            owner = np.append(owner, np.full(len(links), a_text[first]))
        key = owner * (len(self.a_bytes) * len(self.b_bytes)) + pairs
        order = np.argsort(key)
        new = np.flatnonzero(np.diff(key[order], prepend=-1))
        offsets = pa.array(np.searchsorted(owner[order][new], np.arange(len(texts) + 1)), pa.int32())
        weight = np.add.reduceat(weight[order], new) if len(new) else weight

        # The groups as text: the digits of each id and a sign behind it, without the empty places of short numbers.
        signs = np.zeros((len(a) + len(b), self.digits.shape[1] + 1), dtype=np.uint8)
        for ids, place, last, sign in ((a, np.arange(len(a)) + b_before[a_group], a_last, "|"),
                                       (b, np.arange(len(b)) + (a_before + a_count)[b_group], b_last, ";")):
            signs[place, :-1] = self.digits[ids]
            signs[place, -1] = np.where(last, ord(sign), ord(","))
        tokens = np.bincount(a_text, minlength=len(texts)), np.bincount(b_text, minlength=len(texts))
        ends = np.cumsum([0, *np.count_nonzero(signs, axis=1)])[np.cumsum([0, *(tokens[0] + tokens[1])])]
        written = signs[signs > 0].tobytes().decode()
        return [pa.array(tokens[0]), pa.array(tokens[1]), pa.array(np.bincount(a_text[a_last], minlength=len(texts))),
                pa.array([written[i:max(i, j - 1)] for i, j in zip(ends, ends[1:])], pa.string()),
                pa.ListArray.from_arrays(offsets, pa.array(pairs[order][new], pa.int64())),
                pa.ListArray.from_arrays(offsets, pa.array(weight, pa.int64()))]

    def cut(self, text: str, size: int = PART) -> Iterator[tuple[str, str, int]]:
        """Parts of a text for each tokenizer, and by how many bytes B's part begins behind A's.

        A cut lies where no token can go across: for A where a run of letters or digits ends, for B between two
        characters that no piece holds side by side.
        """
        import regex

        text, a_at, b_at = " " + text, 0, 0
        edge = regex.compile(r"(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})")
        while a_at < len(text) or b_at < len(text):
            goal = max(a_at, b_at) + size
            found = edge.search(text, goal) if goal < len(text) else None
            a_end, b_end = found.start() if found else len(text), min(goal, len(text))
            while b_end < len(text) and text[b_end - 1:b_end + 1] in self.neighbours:
                b_end += 1
            low, high = min(a_at, b_at), max(a_at, b_at)
            ahead = len(text[low:high].encode())
            yield text[a_at:a_end], text[b_at:b_end], ahead if b_at > a_at else -ahead
            a_at, b_at = a_end, b_end


@dataclass
class Groups:
    """Closed groups: their ids as text, numbers of tokens and groups, and how often each pair of ids is linked."""

    text: str = ""
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    links: Counter = field(default_factory=Counter)

    @classmethod
    def of(cls, groups: list[tuple], b_size: int) -> Groups:
        links: Counter = Counter()
        for a, b in groups:
            if len(a) == len(b) == 1:
                links[a[0] * b_size + b[0]] += 1
            else:
                counts = Counter(b).items()
                for one, n in Counter(a).items():
                    for other, m in counts:
                        links[one * b_size + other] += n * m
        return cls(";".join([f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups]),
                   sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), links)

    def __add__(self, other: Groups) -> Groups:
        return Groups(";".join(filter(None, (self.text, other.text))), self.n_a + other.n_a, self.n_b + other.n_b,
                      self.n_groups + other.n_groups, Counter(self.links) + other.links)


@dataclass
class Fragment:
    """A part of a text: ids up to the first place where tokens of both end, the groups behind it, and the ids left over.

    Without such a place ``groups`` is None and all ids are in ``head``.
    """

    head: tuple[list[int], list[int]]
    groups: Groups | None
    tail: tuple[list[int], list[int]]
    ahead: int = 0  # by how many bytes B's tokens begin behind A's
    exact: bool = True

    @classmethod
    def of(cls, groups: list[tuple], rest: tuple, b_size: int, ahead: int, exact: bool) -> Fragment:
        if not groups:
            return cls(rest, None, ([], []), ahead, exact)
        return cls(groups[0], Groups.of(groups[1:], b_size), rest, ahead, exact)

    def whole(self, b_size: int) -> Groups:
        """All groups of a fragment that is a whole text."""
        if not self.exact or self.groups is None:
            return Groups()
        return Groups.of([self.head], b_size) + self.groups


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, and the number of the text that each belongs to."""
    sizes = [len(some) for some in ids]
    return np.fromiter(chain.from_iterable(ids), dtype=np.int64, count=sum(sizes)), np.repeat(np.arange(len(ids)), sizes)


def _joined(one: tuple, other: tuple) -> tuple[list[int], list[int]]:
    return [*one[0], *other[0]], [*one[1], *other[1]]


@lru_cache(maxsize=1)
def _pair(byte_model: str, piece_model: bytes) -> TokenizerPair:
    """Made once per Python process."""
    return TokenizerPair(byte_model, piece_model)


def _short_texts(models):
    """Groups and pairs of texts that one task reads whole."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in blocks(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(part)), *_pair(*models.value).align(part.to_pylist())],
                    ["doc_id", "n_a", "n_b", "n_groups", "groups", "pairs", "times"])
                at += len(part)

    return read


def _row(row: int, doc_id: int | None, part: int, one: Fragment) -> dict:
    groups = one.groups or Groups()
    return {"row": row, "doc_id": doc_id, "part": part, "exact": one.exact, "ahead": one.ahead, "closed": one.groups is not None,
            "open": [*one.head, *one.tail], "n_a": groups.n_a, "n_b": groups.n_b, "n_groups": groups.n_groups,
            "groups": groups.text, "pairs": list(groups.links), "times": list(groups.links.values())}


def _fragment(row: dict) -> Fragment:
    groups = Groups(row["groups"], row["n_a"], row["n_b"], row["n_groups"], Counter(dict(zip(row["pairs"], row["times"]))))
    return Fragment(tuple(row["open"][:2]), groups if row["closed"] else None, tuple(row["open"][2:]), row["ahead"], row["exact"])


def _long_texts(texts: DataFrame, models, size: int) -> DataFrame:
    """The same for long texts: parts are read by different tasks, and neighbours are joined in a tree."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for part, (a_text, b_text, ahead) in enumerate(_pair(*models.value).cut(row["text"], size)):
                    yield pa.RecordBatch.from_pylist([{"row": row["row"], "doc_id": row["doc_id"], "part": part,
                                                       "a_text": a_text, "b_text": b_text, "ahead": ahead}], parts)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                one = _pair(*models.value).fragment(row["a_text"], row["b_text"], row["ahead"])
                yield pa.RecordBatch.from_pylist([_row(row["row"], row["doc_id"], row["part"], one)], fragments)

    def join(rows: pa.Table) -> pa.Table:
        ordered = sorted(rows.to_pylist(), key=lambda row: row["part"])
        whole = _fragment(ordered[0])
        for row in ordered[1:]:
            whole = _pair(*models.value).join(whole, _fragment(row))
        return pa.Table.from_pylist([_row(ordered[0]["row"], ordered[0]["doc_id"], ordered[0]["part"] // JOINED, whole)], fragments)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                groups = _fragment(row).whole(len(_pair(*models.value).b_bytes))
                out = _row(row["row"], row["doc_id"], 0, Fragment(([], []), groups, ([], [])))
                yield pa.RecordBatch.from_pylist([out], done)

    numbers, ids = pa.int64(), pa.list_(pa.int64())
    parts = pa.schema({"row": numbers, "doc_id": numbers, "part": pa.int32(), "a_text": pa.string(), "b_text": pa.string(),
                       "ahead": numbers})
    done = pa.schema({"doc_id": numbers, "n_a": numbers, "n_b": numbers, "n_groups": numbers, "groups": pa.string(),
                      "pairs": ids, "times": ids})
    fragments = pa.schema([("row", numbers), ("doc_id", numbers), ("part", pa.int32()), ("exact", pa.bool_()),
                           ("ahead", numbers), ("closed", pa.bool_()), ("open", pa.list_(pa.list_(pa.int32()))), *list(done)[1:]])
    found = keep(texts.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
                 .mapInArrow(cut, "row long, doc_id long, part int, a_text string, b_text string, ahead long")
                 .repartition("row", "part").mapInArrow(read, FRAGMENT), "token-fragments")
    last = found.agg(F.max("part")).first()[0] or 0
    while last:
        found = keep(found.groupBy("row", F.floor(F.col("part") / JOINED)).applyInArrow(join, FRAGMENT), "token-fragments")
        last //= JOINED
    return found.mapInArrow(finish, f"doc_id long, {TOKENS}")


def align(documents: DataFrame, byte_model: str | None = None, piece_model: str | None = None, part: int = PART) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, groups, pairs, times`` of every document.

    ``groups`` lists the ids of each group, as in ``a1,a2|b1;a3|b2,b3``. ``pairs`` holds the linked ids as A id times B's
    vocabulary size plus B id, ``times`` how often each is linked. The models are paths on the driver; without one, the
    file of that kind in the folder that the environment variable TOKENIZER_DIR names. Texts of more than ``part``
    characters are read in parts.
    """
    models = documents.sparkSession.sparkContext.broadcast(_models(byte_model, piece_model))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    is_long = F.length("text") > part
    return (texts.where(F.coalesce(~is_long, F.lit(True))).mapInArrow(_short_texts(models), f"doc_id long, {TOKENS}")
            .union(_long_texts(texts.where(is_long), models, part)))


def _models(byte_model: str | None, piece_model: str | None) -> tuple[str, bytes]:
    if not (byte_model and piece_model) and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name both tokenizer models, or their folder in the environment variable TOKENIZER_DIR")
    folder = Path(os.environ.get("TOKENIZER_DIR", ""))
    return (Path(byte_model or folder / BYTE_MODEL).read_text(encoding="utf-8"),
            Path(piece_model or folder / PIECE_MODEL).read_bytes())


def pair_counts(links: DataFrame, b_size: int) -> DataFrame:
    """``pair, count, best``: documents with each pair, and whether no other pair of its A id is in more."""
    counts = keep(links.groupBy("pair").agg(F.count(F.lit(1)).alias("count")), "token-pairs")
    token = F.floor(F.col("pair") / b_size).alias("a")
    most = counts.groupBy(token).agg(F.max("count").alias("most"))
    return counts.select("*", token).join(most, "a").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def alignment_report(documents: DataFrame, byte_model: str | None = None, piece_model: str | None = None) -> DataFrame:
    """One row per document: tokens of both tokenizers, groups, links, and how usual these links are corpus-wide.

    ``n_best`` counts the links whose pair is its A id's most frequent, ``count_sum`` adds up in how many documents each
    link's pair is found. Frequent pairs are few and looked up in place; the others are shuffled, and none of them is hot.
    """
    from sentencepiece import SentencePieceProcessor

    b_size = SentencePieceProcessor(model_proto=_models(byte_model, piece_model)[1]).get_piece_size()
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    found = keep(align(documents, byte_model, piece_model).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", digest, "pairs", "times"), "aligned")
    links = found.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("_")).select(
        "row", F.col("_.pairs").alias("pair"), F.col("_.times").alias("times"))
    counts = keep(pair_counts(links, b_size), "token-pair-counts")
    enough = (counts.agg(F.sum("count")).first()[0] or 0) // FREQUENT + 1  # at most FREQUENT pairs have so many documents
    looked_up = links.join(F.broadcast(counts.where(F.col("count") >= enough)), "pair", "left")
    rare = looked_up.where("count IS NULL").select("row", "pair", "times").join(counts.where(F.col("count") < enough), "pair")
    usual = looked_up.where("count IS NOT NULL").unionByName(rare).groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    none = F.lit(0).cast("long")
    return found.drop("pairs", "times").join(usual, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *(F.coalesce(c, none).alias(c) for c in ("n_links", "n_best", "count_sum")),
        "groups_sha256")
