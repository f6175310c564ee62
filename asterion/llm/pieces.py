"""Encode and decode texts as subword pieces by a unigram Viterbi over a double-array trie.

A piece's score is its log probability; the best segmentation has the highest sum. White
space is written as the marker letter ``▁``, and pieces hold it only at their start, so a
text falls into words that are segmented one by one. Each Python worker segments the new
words of a batch together, step by step for all of them at once, and keeps the results.
Letters that no piece covers fall back to one piece for each of their bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MARKER = "▁"
#: How far below the lowest piece a letter scores that falls back to bytes.
FALLBACK_PENALTY = 10.0
MAX_WORDS = 500_000
#: Longer words, in bytes, are hardly repeated and not kept.
LONGEST_KEPT = 100
#: So many bytes of words at most are segmented together; a longer word is segmented for itself.
LETTERS_AT_ONCE = 1 << 20
_MARKER_BYTES = MARKER.encode()
_INNER_SPACE = re.compile(r"[ ▁][ ▁]|[ ▁]\Z|▁")
_WORDS = re.compile(r"▁*[^▁]+|▁+")


@dataclass
class DoubleArray:
    """Trie over bytes in two arrays: child = base[node] + byte + 1, if check[child] is the node."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, keys: dict[bytes, int]) -> DoubleArray:
        tree: dict = {}
        for key, value in keys.items():
            node = tree
            for byte in key:
                node = node.setdefault(byte, {})
            node[-1] = value
        size = 1 << 20
        base, check, value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        taken = bytearray(size)
        taken[0] = 1
        todo, free = [(0, tree)], 1
        for at, node in todo:
            value[at] = node.get(-1, -1)
            children = sorted(b for b in node if b >= 0)
            if not children:
                base[at] = size - 257  # no slot there has a parent
                continue
            start = free
            while taken[start] or any(taken[start + b - children[0]] for b in children):
                start += 1
            base[at] = start - children[0] - 1
            for b in children:
                child = int(base[at]) + b + 1
                taken[child], check[child] = 1, at
                todo.append((child, node[b]))
            while taken[free]:
                free += 1
        return cls(base, check, value)

    def step(self, nodes: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The children of ``nodes`` by one byte each; -1 where there is none."""
        child = self.base[nodes] + letters + 1
        return np.where((child > 0) & (self.check[child] == nodes), child, -1)


@dataclass
class PieceModel:
    """Pieces with scores, and the id of the piece for each byte."""

    pieces: list[str]
    scores: np.ndarray
    byte_ids: np.ndarray
    words: dict[str, bytes] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read pieces and scores from a SentencePiece model file with byte fallback."""
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        pieces = [None if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) else model.id_to_piece(i) for i in ids]
        if any(p and MARKER in p.lstrip(MARKER) for p in pieces):
            raise ValueError("a piece holds the white-space marker after other letters, so words can't be told apart")
        scores = np.array([model.get_score(i) for i in ids])
        return cls(pieces, scores, np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.uint32))

    @cached_property
    def trie(self) -> DoubleArray:
        return DoubleArray.build({p.encode(): i for i, p in enumerate(self.pieces) if p})

    @cached_property
    def texts(self) -> list[bytes]:
        """What each piece stands for when decoded."""
        texts = [(p or "").replace(MARKER, " ").encode() for p in self.pieces]
        for byte, i in enumerate(self.byte_ids.tolist()):
            texts[i] = bytes([byte])
        return texts

    def segment(self, words: list[bytes]) -> list[np.ndarray]:
        """Best pieces of words of similar length, found for all of them at once."""
        sizes = np.array([len(w) for w in words])
        width, count = int(sizes.max()), len(words)
        letters = np.zeros((width + 1, count), np.int32)
        letters[:width] = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(count, width).T
        best = np.full((width + 1, count), -np.inf)
        best[0] = 0
        back = np.zeros((width + 1, count), np.int32)
        piece = np.full((width + 1, count), -1, np.int32)
        fallback = self.scores.min() - FALLBACK_PENALTY
        for start in range(width):
            lead = letters[start]
            rows = np.flatnonzero((start < sizes) & (lead & 0xC0 != 0x80))
            letter = 1 + (lead >= 0xC0).astype(int) + (lead >= 0xE0) + (lead >= 0xF0)
            single = np.zeros(count, bool)
            nodes, at, live = np.zeros(len(rows), np.int32), start, rows
            while len(live):
                nodes = self.trie.step(nodes, letters[at, live])
                at += 1
                keep = (nodes >= 0) & (at <= sizes[live])
                nodes, live = nodes[keep], live[keep]
                found = self.trie.value[nodes]
                ends = live[found >= 0]
                found = found[found >= 0]
                score = best[start, ends] + self.scores[found]
                single[ends] |= letter[ends] == at - start
                better = score > best[at, ends]
                ends, found = ends[better], found[better]
                best[at, ends], back[at, ends], piece[at, ends] = score[better], start, found
                if at == width:
                    break
            rows = rows[~single[rows]]
            ends = start + letter[rows]
            score = best[start, rows] + fallback
            better = score > best[ends, rows]
            rows, ends = rows[better], ends[better]
            best[ends, rows], back[ends, rows], piece[ends, rows] = score[better], start, -1
        return self._walk_back(words, sizes, back, piece)

    def _walk_back(self, words: list[bytes], sizes: np.ndarray, back: np.ndarray, piece: np.ndarray) -> list[np.ndarray]:
        back, piece = back.T.tolist(), piece.T.tolist()
        out = []
        for word, end, starts, pieces in zip(words, sizes.tolist(), back, piece, strict=True):
            ids: list[int] = []
            while end:
                start, found = starts[end], pieces[end]
                ids += [found] if found >= 0 else self.byte_ids[list(word[start:end])][::-1].tolist()
                end = start
            out.append(np.array(ids[::-1], "<u4"))
        return out

    def learn(self, words: list[str]) -> dict[str, bytes]:
        """Segment new words, those of similar length together. Short ones are kept, long ones returned."""
        encoded = sorted(((w.encode(), w) for w in words), key=lambda x: len(x[0]))
        at, long = 0, {}
        while at < len(encoded):
            size = len(encoded[at][0])
            end, most = at + 1, max(1, LETTERS_AT_ONCE // (size + size // 8 + 1))
            while end < len(encoded) and len(encoded[end][0]) <= size + size // 8 and end - at < most:
                end += 1
            found = self.segment([e for e, _ in encoded[at:end]])
            for (letters, word), ids in zip(encoded[at:end], found, strict=True):
                (self.words if len(letters) <= LONGEST_KEPT else long)[word] = ids.tobytes()
            at = end
        return long

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed little-endian unsigned 32-bit ids of every text; an empty text has none."""
        split = []
        for text in texts:
            if _INNER_SPACE.search(text) or text.startswith(" "):
                split.append(_WORDS.findall(MARKER + text.replace(" ", MARKER)))
            else:
                split.append((MARKER + text.replace(" ", f" {MARKER}")).split(" ") if text else [])
        if len(self.words) > MAX_WORDS:
            self.words = {}
        long = self.learn([w for w in set(chain.from_iterable(split)) if w not in self.words])
        return [b"".join([self.words[w] if w in self.words else long[w] for w in words]) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that aren't text become replacement signs."""
        texts = self.texts
        return b"".join([texts[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode(errors="replace")[1:]


def encode_pieces(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", keep_source: bool = False, texts_at_once: int = 500
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_pieces``, ``ids`` and the text ``decoded`` from them.

    With ``keep_source`` a last column ``source`` holds the text as it came.

    A null or empty text has no pieces. The marker letter itself decodes to a space.
    Repeated rows are encoded each for itself; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = worker_model(model_path)
        for batch in batches:
            for at in range(0, batch.num_rows, texts_at_once):
                part = batch.slice(at, texts_at_once)
                found = model.encode([t or "" for t in part[1].to_pylist()])
                size = pa.array([len(ids) // 4 for ids in found], pa.int64())
                bounds = np.concatenate([[0], np.cumsum(size.to_numpy())]).astype(np.int32)
                flat = pa.array(np.frombuffer(b"".join(found), "<i4"))
                ids = pa.ListArray.from_arrays(pa.array(bounds), flat)
                texts = pa.array([model.decode(ids) for ids in found], pa.string())
                columns = [part[0], size, ids, texts, part[1]][: 5 if keep_source else 4]
                yield pa.record_batch(columns, names=["doc_id", "n_pieces", "ids", "decoded", "source"][: len(columns)])

    chosen = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(encode, "doc_id long, n_pieces long, ids array<int>, decoded string" + ", source string" * keep_source)


_models: dict[str, PieceModel] = {}


def worker_model(path: str) -> PieceModel:
    """This worker's model for ``path``; all tasks that run in a worker share its words."""
    if path not in _models:
        _models[path] = PieceModel.load(path)
    return _models[path]
