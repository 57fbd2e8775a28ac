"""Encoding and decoding with SentencePiece models as weighted transducers.

A model is compiled into a transducer that reads normalised text and writes pieces.  Its state is
the last piece written, and characters without a piece are written as bytes.  Composing it with
a text gives a lattice, and the lattice's shortest path in the tropical semiring is the
encoding.  In unigram models a piece costs its negative score.  In merge (BPE) models an arc is free if
merging would leave the two neighbouring pieces as they are, and impossible otherwise, so that
exactly one path is left; the lattices of all new words are then searched together.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from math import inf

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.words import in_slices

SPACE = "▁"
_BYTES = -1
_UNREACHED = -2
_CHARACTERS = 0x110000
_PAIR_SLOTS = 1 << 19
#: Characters up to which parts are encoded together.
LONG_PART = 64
#: Parts that are encoded together; their lattices take a few megabytes.
PARTS_AT_ONCE = 6000
#: Encoded parts that a worker remembers from slice to slice, and as many again from before.
CACHED = 30_000


def _parts_between_pieces(pieces: dict[str, int]) -> re.Pattern[str]:
    """Pattern that cuts normalised text into parts that no piece spans, so each can be encoded by itself.

    Marks are characters that never share a piece with letters or digits; runs of them are parts.
    """
    if any(SPACE in p.lstrip(SPACE) for p in pieces):
        return re.compile("(?s).+")
    bodies = [set(p.lstrip(SPACE)) for p in pieces]
    marks = {c for body in bodies for c in body if not c.isalnum()} | set("\n\r\t")
    while mixed := [body for body in bodies if body & marks and body - marks]:
        for body in mixed:
            if any(c.isalpha() for c in body):
                marks -= body
            else:
                marks |= body
    inside = "".join(map(re.escape, sorted(marks)))
    return re.compile(f"{SPACE}*[^{SPACE}{inside}]+|{SPACE}*[{inside}]+|{SPACE}+")


class PieceTransducer:
    """A SentencePiece model, from the bytes of its file."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2 as proto

        spec = proto.ModelProto.FromString(model)
        if spec.normalizer_spec.precompiled_charsmap or spec.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models with a character map or with trailing space marks are not supported")
        kinds = proto.ModelProto.SentencePiece
        self.merges = spec.trainer_spec.model_type == proto.TrainerSpec.BPE
        self.prefix = spec.normalizer_spec.add_dummy_prefix
        self.squeeze = spec.normalizer_spec.remove_extra_whitespaces
        self.scores = [p.score for p in spec.pieces]
        self.pieces = [p.piece for p in spec.pieces]
        self.bytes = {int(p.piece[3:5], 16): k for k, p in enumerate(spec.pieces) if p.type == kinds.BYTE}
        self.unknown = next(k for k, p in enumerate(spec.pieces) if p.type == kinds.UNKNOWN)
        normal = {p.piece: k for k, p in enumerate(spec.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
        #: Piece of a string, or None if the string only starts longer pieces.
        self.arcs: dict[str, int | None] = {p[:n]: None for p in normal for n in range(1, len(p))} | normal
        #: What each piece stands for in decoded text; control pieces stand for nothing.
        self.output = [bytes([int(p.piece[3:5], 16)]) if p.type == kinds.BYTE else
                       p.piece.replace(SPACE, " ").encode() if p.piece in normal else b"" for p in spec.pieces]
        self.output[self.unknown] = " ⁇ ".encode()
        self.byte_cost = 0.0 if self.merges else 10 - min(self.scores)
        self.parts = _parts_between_pieces(normal)
        #: Encoded parts, and those of the time before; parts in use move from one to the other.
        self.encoded: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.pairs: dict[int, bool] = {}
        self.edge_parts: dict[int, tuple[list[tuple[str, float]], list[tuple[str, float]]]] = {}
        if self.merges:
            self._number_states()

    def _number_states(self) -> None:
        """The arcs as arrays: a state for every string, the piece it writes, and the state each character leads to."""
        states = {s: k for k, s in enumerate(sorted(self.arcs, key=len))}
        self.state_piece = np.array([_BYTES if self.arcs[s] is None else self.arcs[s] for s in states], np.int64)
        self.first_state = np.full(_CHARACTERS, -1, np.int32)
        keys, ends = np.zeros(len(states), np.int64), np.zeros(len(states), np.int32)
        for text, state in states.items():
            if len(text) == 1:
                self.first_state[ord(text)] = state
            before = states.get(text[:-1], -1)
            keys[state], ends[state] = before * _CHARACTERS + ord(text[-1]), state
        order = np.argsort(keys)
        self.step_keys, self.step_states = keys[order], ends[order]
        #: Pairs of pieces looked up lately, each in the slot of its hash, and whether the second may follow the first.
        self.pair_slots = np.full(_PAIR_SLOTS, -1, np.int64)
        self.pair_allowed = np.zeros(_PAIR_SLOTS, bool)

    def _lattice(self, codes: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and piece of every arc over the characters ``codes``; an arc from ``k`` ends by ``stops[k]``."""
        start = np.arange(len(codes))
        state = self.first_state[codes]
        alone = np.where(state < 0, _BYTES, self.state_piece[state])
        arcs = [(start, start + 1, alone)]
        start, state = start[state >= 0], state[state >= 0]
        length = 1
        while len(start):
            inside = start + length < stops[start]
            start, state = start[inside], state[inside]
            keys = state.astype(np.int64) * _CHARACTERS + codes[start + length]
            at = np.minimum(np.searchsorted(self.step_keys, keys), len(self.step_keys) - 1)
            goes_on = self.step_keys[at] == keys
            start, state = start[goes_on], self.step_states[at[goes_on]]
            length += 1
            piece = self.state_piece[state]
            arcs.append((start[piece >= 0], start[piece >= 0] + length, piece[piece >= 0]))
        return tuple(map(np.concatenate, zip(*arcs)))

    def _all_allowed(self, last: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """``allowed`` for many pairs."""
        out = (last < 0) | (piece < 0)
        asked = np.flatnonzero(~out)
        pairs = last[asked] * len(self.pieces) + piece[asked]
        slots = (pairs * 0x9E3779B1 >> 12) % _PAIR_SLOTS
        known = self.pair_slots[slots] == pairs
        out[asked] = known & self.pair_allowed[slots]
        new, place = np.unique(pairs[~known], return_inverse=True)
        answers = np.array([self.stays_apart(*divmod(p, len(self.pieces))) for p in new.tolist()], bool)
        out[asked[~known]] = answers[place]
        slots = (new * 0x9E3779B1 >> 12) % _PAIR_SLOTS
        self.pair_slots[slots] = new
        # Of several pairs in one slot the last is kept, here as there.
        self.pair_allowed[slots] = answers
        return out

    def shortest_paths(self, texts: list[str]) -> list[bytes | None]:
        """Piece numbers of many normalised parts of a merge model; None where characters are written as bytes.

        The paths of all texts grow together, from the front.  Only one path without an impossible arc leads to
        each place, so it is enough to note the arc that ends it.
        """
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum([len(t) for t in texts])
        begins = np.concatenate([[0], ends[:-1]])
        own = np.repeat(np.arange(len(texts)), ends - begins)
        start, end, piece = self._lattice(codes, ends[own])
        order = np.argsort((end - begins[own[start]]).astype(np.int16), kind="stable")
        start, end, piece = start[order], end[order], piece[order]
        groups = np.searchsorted(end - begins[own[start]], np.arange(1, int((ends - begins).max()) + 2))
        # What is known of the place behind each character: the last piece and where it began.
        last, before = np.full(len(codes), _UNREACHED, np.int64), np.zeros(len(codes), np.int64)
        for low, high in zip(groups, groups[1:]):
            s, e, p = start[low:high], end[low:high], piece[low:high]
            previous = np.where(s == begins[own[s]], _BYTES, last[s - 1])
            reached = previous != _UNREACHED
            s, e, p, previous = s[reached], e[reached], p[reached], previous[reached]
            passed = self._all_allowed(previous, p)
            last[e[passed] - 1], before[e[passed] - 1] = p[passed], s[passed]
        text, place, found = np.arange(len(texts)), ends.copy(), []
        plain = np.ones(len(texts), bool)
        while len(text):
            written = last[place - 1]
            plain[text[written < 0]] = False
            found.append((text, written))
            place = np.where(written == _UNREACHED, begins[text], before[place - 1])
            text, place = text[place > begins[text]], place[place > begins[text]]
        text, written = (np.concatenate(c)[::-1] for c in zip(*found))
        order = np.argsort(text, kind="stable")
        cuts = np.searchsorted(text[order], np.arange(len(texts) + 1)) * 4
        data = written[order].astype(np.int32).tobytes()
        return [data[a:b] if ok else None for a, b, ok in zip(cuts.tolist(), cuts[1:].tolist(), plain.tolist())]

    def forget(self) -> None:
        """Drop all remembered words; the compiled model stays."""
        for known in (self.encoded, self.older, self.pairs, self.edge_parts):
            known.clear()

    def normalise(self, text: str) -> str:
        """Mark spaces, with one in front of the text if the model wants that."""
        if self.squeeze:
            text = " ".join(p for p in text.split(" ") if p)
        return (" " + text if self.prefix and text else text).replace(" ", SPACE)

    def merges_of(self, text: str) -> list[tuple[str, str]]:
        """The merges, in order, that turn a piece's characters into the piece: best-scored first, then leftmost."""
        parts, out = list(text), []
        while len(parts) > 1:
            scored = [(self.scores[piece], -k) for k in range(len(parts) - 1)
                      if (piece := self.arcs.get(parts[k] + parts[k + 1])) is not None]
            if not scored:
                return []
            at = -max(scored)[1]
            out.append((parts[at], parts[at + 1]))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return out

    def edges(self, piece: int) -> tuple[list[tuple[str, float]], list[tuple[str, float]]]:
        """What stood at the left and the right edge of a piece while it was merged, and the score that ended it."""
        if piece not in self.edge_parts:
            text = self.pieces[piece]
            left, right = [(text, -inf)], [(text, -inf)]
            for a, b in reversed(self.merges_of(text)):
                score = self.scores[self.arcs[a + b]]
                if a + b == left[-1][0]:
                    left.append((a, score))
                if a + b == right[-1][0]:
                    right.append((b, score))
            self.edge_parts[piece] = left, right
        return self.edge_parts[piece]

    def allowed(self, last: int, piece: int) -> bool:
        """Whether a merge model can write ``piece`` after ``last``: no merge across their border comes first."""
        pair = last * len(self.pieces) + piece
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) >= 4 * CACHED:
                self.pairs.clear()
            known = self.pairs[pair] = self.stays_apart(last, piece)
        return known

    def stays_apart(self, last: int, piece: int) -> bool:
        """``allowed``, worked out from the merges inside both pieces."""
        for b, b_ends in self.edges(piece)[0]:
            for a, a_ends in self.edges(last)[1]:
                across = self.arcs.get(a + b)
                if across is not None and self.scores[across] > a_ends and self.scores[across] >= b_ends:
                    return False
        return True

    def arcs_from(self, text: str, start: int) -> list[tuple[int, int]]:
        """End and piece of every arc that reads ``text`` from ``start``, the shortest first."""
        arcs, out = self.arcs, []
        if arcs.get(text[start]) is None:
            out.append((start + 1, _BYTES))
        for end in range(start + 1, len(text) + 1):
            piece = arcs.get(text[start:end], _BYTES)
            if piece is None:
                continue
            if piece < 0:
                break
            out.append((end, piece))
        return out

    def free_path(self, text: str) -> list[tuple[int, int]]:
        """The path of a merge model: the only one without an impossible arc, found depth first."""
        n, at, last = len(text), 0, _BYTES
        path, seen = [(0, _BYTES)], {0}
        arcs = self.arcs_from(text, 0)
        ahead = [arcs]
        while at < n:
            while arcs:
                end, piece = arcs.pop()
                if end not in seen and (last < 0 or piece < 0 or self.allowed(last, piece)):
                    seen.add(end)
                    path.append((end, piece))
                    arcs = self.arcs_from(text, end) if end < n else []
                    ahead.append(arcs)
                    break
            else:
                path.pop()
                ahead.pop()
                arcs = ahead[-1]
            at, last = path[-1]
        return path

    def cheapest_path(self, text: str) -> list[tuple[int, int]]:
        """The path of a unigram model with the lowest sum of costs."""
        best = [(0.0, 0, _BYTES)] + [(inf, 0, _BYTES)] * len(text)
        for start in range(len(text)):
            for end, piece in self.arcs_from(text, start):
                cost = best[start][0] + (self.byte_cost if piece == _BYTES else -self.scores[piece])
                if cost < best[end][0]:
                    best[end] = cost, start, piece
        path, end = [], len(text)
        while end:
            path.append((end, best[end][2]))
            end = best[end][1]
        return [(0, _BYTES), *reversed(path)]

    def shortest_path(self, text: str) -> list[int]:
        """Pieces of one normalised part."""
        whole = self.arcs.get(text)
        if self.merges and whole is not None:
            return [whole]
        path = self.free_path(text) if self.merges else self.cheapest_path(text)
        out: list[int] = []
        for (start, _), (end, piece) in zip(path, path[1:]):
            out += [piece] if piece != _BYTES else [self.bytes.get(b, self.unknown) for b in text[start:end].encode()]
        return out

    def learn(self, parts: set[str]) -> None:
        """Encode parts that are not remembered yet; the short ones of a merge model all at once."""
        if len(self.encoded) >= CACHED:
            self.older, self.encoded = self.encoded, {}
        new = parts - self.encoded.keys()
        for part in new & self.older.keys():
            self.encoded[part] = self.older[part]
        new = [p for p in new if p not in self.encoded]
        short = [p for p in new if len(p) <= LONG_PART] if self.merges else []
        for first in range(0, len(short), PARTS_AT_ONCE):
            at_once = short[first:first + PARTS_AT_ONCE]
            self.encoded.update(zip(at_once, self.shortest_paths(at_once)))
        for part in new:
            if self.encoded.get(part) is None:
                self.encoded[part] = np.array(self.shortest_path(part), np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Piece numbers of a whole text."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Piece numbers of whole texts."""
        cut = [self.parts.findall(self.normalise(text)) for text in texts]
        self.learn(set().union(*cut))
        known = self.encoded.__getitem__
        out = [np.frombuffer(b"".join(map(known, parts)), np.int32) for parts in cut]
        for part in [p for p in self.encoded if len(p) > LONG_PART]:
            del self.encoded[part]
        return out

    def decode(self, ids: np.ndarray) -> str:
        """Text of piece numbers; bytes that are no UTF-8 become replacement characters."""
        text = b"".join(map(self.output.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.prefix and text[:1] == " " else text


_compiled: dict[str, PieceTransducer] = {}


def transducer(model: bytes) -> PieceTransducer:
    """The compiled model; a worker compiles each model once."""
    name = hashlib.sha256(model).hexdigest()
    if name not in _compiled:
        _compiled[name] = PieceTransducer(model)
    return _compiled[name]


def _by_slices(model: Broadcast[bytes], make: Callable[[PieceTransducer, pa.Array], pa.Array],
               columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Apply ``make`` to the texts of one task; what it remembers of them goes when the task ends."""
    own = transducer(model.value)
    try:
        for texts in columns:
            yield in_slices(lambda part: make(own, part), texts)
    finally:
        own.forget()


def _lists(ids: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))


class Pieces:
    """Encode and decode text columns with the model file at ``path``, which only the driver reads."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        with open(path, "rb") as file:
            self.model = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """Piece numbers of each whole text; null and empty texts have none."""
        model = self.model

        def lists(own: PieceTransducer, texts: pa.Array) -> pa.Array:
            return _lists(own.encode_all([t.as_py() or "" for t in texts]))

        @F.arrow_udf("array<int>")
        def encoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _by_slices(model, lists, columns)

        return encoded(text)

    def encode_and_check(self, text: Column) -> Column:
        """``piece_ids`` of each whole text, and ``round_trip``: whether decoding them gives the text back.

        Null texts count as empty.  One pass does both, so the numbers need not be sent to a second worker.
        """
        model = self.model

        def checked(own: PieceTransducer, texts: pa.Array) -> pa.Array:
            plain = [t.as_py() or "" for t in texts]
            ids = own.encode_all(plain)
            same = pa.array([own.decode(i) == t for i, t in zip(ids, plain)], pa.bool_())
            return pa.StructArray.from_arrays([_lists(ids), same], ["piece_ids", "round_trip"])

        @F.arrow_udf("struct<piece_ids:array<int>,round_trip:boolean>")
        def encoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _by_slices(model, checked, columns)

        return encoded(text)

    def decode(self, ids: Column) -> Column:
        """Text of each array of piece numbers."""
        model = self.model

        @F.arrow_udf("string")
        def decoded(rows: pa.Array) -> pa.Array:
            own = transducer(model.value)
            values = rows.values.to_numpy(zero_copy_only=False)
            ends = rows.offsets.to_numpy()
            return pa.array([own.decode(values[a:b]) for a, b in zip(ends, ends[1:])], pa.string())

        return decoded(ids)
