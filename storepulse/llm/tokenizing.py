"""SentencePiece ids of texts, by a Viterbi search that needs only a short stretch of text at a time.

A piece-merging (BPE) model splits a text so that no merge joins two neighbouring pieces. The search
keeps for each position the last piece of the only split up to there that satisfies this, and a pointer to
where that piece begins. Only positions within one longest piece of the current one can still be
continued: once their pointers lead back to one common boundary, the ids before it are final and the
stretch is let go. The ids are those of the SentencePiece library, and decoding them restores the text.

No piece has a word's beginning or a line end inside it, nor a letter before most punctuation, so all
paths meet there. Ids of words are remembered for that reason, up to a fixed number of words.

A null or empty text has no ids. The mark U+2581 stands for a space and is decoded as one.
"""

from __future__ import annotations

import os
import re
import string
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
REMEMBERED = 700_000
HEAD = 7  # words that begin with the same characters share the search up to there
LETTERS = "A-Za-z\u00c0-\u024f"


def load_vocabulary(path: str) -> dict:
    """Pieces, their ranks and the ids of single bytes, from a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return {"pieces": {model.id_to_piece(i): i for i in plain}, "scores": {i: model.get_score(i) for i in plain},
            "bytes": [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], "size": len(ids)}


class Encoder:
    """Splits texts into the pieces of a vocabulary."""

    def __init__(self, vocabulary: dict):
        self.pieces, self.scores, self.bytes = vocabulary["pieces"], vocabulary["scores"], vocabulary["bytes"]
        self.longest = max(map(len, self.pieces), default=1)
        self.names = {i: piece for piece, i in self.pieces.items()}
        closing = "".join(sorted(set(string.punctuation) - {
            pair[1] for piece in self.pieces for pair in re.findall(f"(?=([{LETTERS}][^{LETTERS}]))", piece)}))
        self.stretches = re.compile(f"{MARK}*[{LETTERS}]++(?=[{re.escape(closing)}{MARK}\\n]|$)|{MARK}*[^{MARK}\n]+|{MARK}+|\n").findall
        self.backwards: dict = {}  # the pieces by their characters from the last to the first; "" leads to the id
        for piece, i in self.pieces.items():
            node = self.backwards
            for char in reversed(piece):
                node = node.setdefault(char, {})
            node[""] = i
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.edges: dict[tuple[int, bool], list[int]] = {}
        self.apart: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}
        self.heads: dict[str, tuple[list[int], list[int]]] = {}
        self.text = [b""] * vocabulary["size"]
        for piece, i in self.pieces.items():
            self.text[i] = piece.replace(MARK, " ").encode()
        for value, i in enumerate(self.bytes):
            self.text[i] = bytes([value])

    def merged(self, text: str, below: float = float("inf")) -> list[str]:
        """Join the best pair of neighbours, the first of equals, until none is left. ``below`` leaves out merges of that rank and later."""
        parts = list(text)
        while len(parts) > 1:
            best, at = -float("inf"), -1
            for i in range(len(parts) - 1):
                score = self.scores.get(self.pieces.get(parts[i] + parts[i + 1]), -float("inf"))
                if score > best and -score < below:
                    best, at = score, i
            if at < 0:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge(self, piece: int, right: bool) -> list[int]:
        """The pieces at one end of ``piece`` while it is put together, from a single character to itself."""
        key = piece, right
        if key not in self.edges:
            name, inner = self.names[piece], []
            if len(name) > 1:
                parts = self.merged(name, below=-self.scores[piece])
                inner = self.edge(self.pieces[parts[-1 if right else 0]], right) if parts[-1 if right else 0] in self.pieces else []
            self.edges[key] = inner + [piece]
        return self.edges[key]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves the boundary between two pieces in place.

        The pieces grow from their inner ends outwards, the better merge first. The boundary falls if what
        stands on both sides of it at some time can be joined by a merge better than either's next.
        """
        key = left, right
        if key not in self.apart:
            if len(self.apart) > 4 * REMEMBERED:
                self.apart.clear()
            a, b = self.edge(left, True), self.edge(right, False)
            i = j = 0
            never, result = -float("inf"), None
            while result is None:
                next_a = self.scores[a[i + 1]] if i + 1 < len(a) else never
                next_b = self.scores[b[j + 1]] if j + 1 < len(b) else never
                across = self.scores.get(self.pieces.get(self.names[a[i]] + self.names[b[j]]), never)
                if across > next_a and across >= next_b and across > never:
                    result = False
                elif next_a == next_b == never:
                    result = True
                elif next_a >= next_b:
                    i += 1
                else:
                    j += 1
            self.apart[key] = result
        return self.apart[key]

    def search(self, text: str) -> list[int]:
        """Ids of a stretch of text without line ends, with pointers for a few of its longest pieces at most."""
        ids: list[int] = []
        begin, last, done = [0], [-1], 0  # for each position from `done` on: where its last piece begins, and its id
        head = text[:HEAD]
        if head in self.heads:
            begin, last = map(list, self.heads[head])
        apart, limit = self.apart, 4 * self.longest
        for at in range(len(begin), len(text) + 1):
            if at == HEAD + 1 and len(self.heads) < REMEMBERED // 4:
                self.heads.setdefault(head, (begin[:], last[:]))
            node, start, ends = self.backwards, at - 1, []
            while start >= done and (node := node.get(text[start])):
                if "" in node:
                    ends.append((start - done, node[""]))
                start -= 1
            while ends:  # only one of them goes with what stands before it
                start, piece = ends.pop()
                before = last[start]
                if before < 0 or (apart[before, piece] if (before, piece) in apart else self.stay_apart(before, piece)):
                    begin.append(start)
                    last.append(piece)
                    break
            else:  # a character without a piece: its bytes, which nothing merges with
                begin.append(at - done - 1)
                last.append(-2)
            if at - done >= limit:
                open_at = set(range(at - done - self.longest + 1, at - done + 1))
                while len(open_at) > 1:
                    latest = max(open_at)
                    open_at.remove(latest)
                    open_at.add(begin[latest])
                final = open_at.pop()
                if final > 0:
                    ids += self.path(text[done:done + final], begin, last)
                    done += final
                    begin, last = [0] + [b - final for b in begin[final + 1:]], last[final:]
        return ids + self.path(text[done:], begin, last)

    def path(self, text: str, begin: list[int], last: list[int]) -> list[int]:
        """The ids that the pointers give for ``text``, from its end back to its beginning."""
        back: list[int] = []
        at = len(text)
        while at > 0:
            back += [last[at]] if last[at] >= 0 else [self.bytes[b] for b in reversed(text[begin[at]:at].encode())]
            at = begin[at]
        return back[::-1]

    def spaces(self, count: int) -> list[int]:
        """Ids of a run of marks: its merges come last and give the longest piece there is, over and over."""
        ids = []
        while count:
            size = next(n for n in range(min(count, self.longest), 0, -1) if MARK * n in self.pieces)
            ids += [self.pieces[MARK * size]] * (count // size)
            count %= size
        return ids

    def word(self, text: str) -> bytes:
        """Ids of a stretch between two boundaries, as 32-bit numbers."""
        rest = text.lstrip(MARK)
        marks = len(text) - len(rest)
        ids = self.search(text[marks - 1:] if marks and rest else rest)
        if marks and rest:
            free = ids[0] == self.pieces.get(MARK)  # nothing in the word took its mark, so it joins those before it
            ids = self.spaces(marks - 1 + free) + ids[free:]
        else:
            ids = self.spaces(marks) + ids
        found = array("i", ids).tobytes()
        if len(text) <= 64:
            if len(self.words) >= REMEMBERED:
                self.words.clear()
            self.words[text] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a text, as 32-bit numbers."""
        if not text:
            return b""
        known, word = self.words, self.word
        return b"".join([known.get(part) or word(part) for part in self.stretches(MARK + text.replace(" ", MARK))])

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for."""
        return b"".join(map(self.text.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


def _encode(vocabulary: dict):
    """Arrow function: ids of each text, and whether decoding them gives the text again."""
    encoder = None

    def run(texts: pa.Array) -> pa.Array:
        nonlocal encoder
        encoder = encoder or Encoder(vocabulary)
        ids, counts, same = [], [0], []
        for text in texts:
            text = text.as_py() or ""
            found = np.frombuffer(encoder.encode(text), dtype=np.int32)
            ids.append(found)
            counts.append(len(found))
            same.append(encoder.decode(found) == text.replace(MARK, " "))
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()),
                                         pa.array(np.concatenate([np.zeros(0, dtype=np.int32), *ids])))
        return pa.StructArray.from_arrays([lists, pa.array(same, pa.bool_())], ["ids", "restored"])

    return run


def encode(documents: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id, ids, restored`` of every document.

    ``model`` is the path of a SentencePiece model of the BPE kind on the driver; without one, the file
    ``MODEL_FILE`` in the folder that the environment variable TOKENIZER_DIR names.
    """
    vocabulary = load_vocabulary(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    pieces = F.arrow_udf(_encode(vocabulary), "ids array<int>, restored boolean")
    return (documents.where(F.col("doc_id").isNotNull()).select("doc_id", pieces("text").alias("_"))
            .select("doc_id", "_.ids", "_.restored"))


def token_report(documents: DataFrame) -> DataFrame:
    """One row per document: number of ids, the ids, and whether they decode to the text."""
    return encode(documents).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "restored", "ids")
