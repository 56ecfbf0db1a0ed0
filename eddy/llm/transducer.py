"""Byte-level BPE as a deterministic finite-state transducer.

A byte-pair tokenizer reads a piece of text between two split points and gives
a unique row of tokens. Two facts make that a finite-state job:

- a row of tokens is the right one exactly when each neighbouring pair is, that
  is, when no merge of lower rank would have crossed the border between them;
- every prefix of a piece has its own right row, so the row of a longer prefix
  is the row of a shorter one plus one token.

A state therefore only needs, for each place where the next token may begin,
the trie node reached since, the token before it, and how many tokens the row
up to there has, relative to now. Reading a byte leads to one next state, and
the transition is annotated with the number of tokens it emits (net of those
it takes back when a longer token forms).

States and transitions are compiled when a text first needs them and kept in a
hash table that numpy reads for thousands of chunks at a time. Chunks are cut
at split points, where the transducer restarts: the state map of all that came
before is constant there, so composing the maps of the chunks is a prefix sum
over their token counts. A long piece is cut inside as well. There the maps of
the chunks are worked out for the states that occur, which are few, since a row
of tokens soon forgets where reading began.
"""

from __future__ import annotations

import json
import re
import struct
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import repeat

import numpy as np

NEVER = 1 << 60
OTHER, LETTER, NUMBER, BLANK, SPACE = range(5)
#: Code points with the Unicode property White_Space, besides U+0020.
BLANKS = [*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def character_classes() -> np.ndarray:
    """The class of each code point for splitting text into pieces."""
    kind = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kind.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[BLANKS] = BLANK
    table[0x20] = SPACE
    return table


def byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenTransducer:
    """Counts or lists the tokens of texts for a byte-level BPE ``.json`` file.

    ``chunk`` is the length in bytes at which texts are cut for reading in
    parallel; ``block`` the number of characters taken at a time; after
    ``max_states`` compiled states the table is emptied and compiled afresh,
    which bounds memory and changes no result. A state is kept as the bytes of
    its numbers, which take less memory than a tuple of them.
    """

    def __init__(self, path: str, chunk: int = 128, block: int = 1_000_000, max_states: int = 350_000):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        split = spec["pre_tokenizer"] or {}
        if spec["model"]["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.chunk, self.block, self.max_states = chunk, block, max_states
        names, vocab = byte_names(), spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.ranks: dict[tuple[int, int], int] = {}
        self.made_of: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocab[left], vocab[right]
            self.ranks[pair] = rank
            self.made_of.setdefault(vocab[left + right], (rank, *pair))
        self.children: list[dict[int, int]] = [{}]
        self.token_at = [-1]
        self.lengths = np.zeros(max(vocab.values()) + 1, np.int64)
        for text, token in vocab.items():
            if text in self.special:
                continue
            node = 0
            for ch in text:
                node = self.children[node].setdefault(names[ch], len(self.children))
                if node == len(self.children):
                    self.children.append({})
                    self.token_at.append(-1)
            self.token_at[node] = token
            self.lengths[token] = len(text)
        self.edges: dict[tuple[int, int], tuple] = {}
        self.forget()

    @cached_property
    def classes(self) -> np.ndarray:
        return character_classes()

    def forget(self) -> None:
        """Empty the compiled machine, leaving the start state."""
        start = array("i", (0, -1, 0)).tobytes()
        self.states, self.pending = {start: 0}, [start]
        self.fits: dict[int, bool] = {}
        self.last = np.full(1 << 16, -1, np.int32)
        self.bits, self.used = 20, 0
        self.keys, self.values = np.full(1 << self.bits, -1, np.int64), np.zeros(1 << self.bits, np.int64)

    def edge(self, token: int, side: int) -> tuple:
        """The tokens that stand in turn at one edge of a token while it is
        merged together, each with the rank of the merge that ends it."""
        key = token, side
        if key not in self.edges:
            steps, until, t = [], NEVER, token
            while t in self.made_of:
                steps.append((t, until))
                until, t = self.made_of[t][0], self.made_of[t][1 + side]
            self.edges[key] = ((t, until), *reversed(steps))
        return self.edges[key]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether no merge crosses the border between two tokens."""
        ends, starts, i, j = self.edge(left, 1), self.edge(right, 0), 0, 0
        while True:
            (x, x_until), (y, y_until) = ends[i], starts[j]
            rank = self.ranks.get((x, y), NEVER)
            if rank < x_until and rank <= y_until and rank < NEVER:
                return False
            if x_until == y_until == NEVER:
                return True
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def compile(self, state: int, byte: int) -> int:
        """The transition from a state on a byte: next state and tokens
        emitted, packed in one number."""
        children, token_at, fits = self.children, self.token_at, self.fits
        kept, token, gain = [], -1, 0
        for node, before, ahead in struct.iter_unpack("iii", self.pending[state]):
            node = children[node].get(byte)
            if node is None:
                continue
            t = token_at[node]
            if t >= 0 and token < 0:
                pair = before << 32 | t
                ok = before < 0 or fits.get(pair)
                if ok is None:
                    ok = fits[pair] = self.may_follow(before, t)
                if ok:
                    token, gain = t, ahead + 1
            if children[node]:
                kept.append((node, before, ahead))
        following = []
        for node, before, ahead in kept:
            following += (node, before, ahead - gain)
        following = array("i", (*following, 0, token, 0)).tobytes()
        number = self.states.get(following)
        if number is None:
            number = self.states[following] = len(self.pending)
            self.pending.append(following)
            if number == len(self.last):
                self.last = np.concatenate([self.last, np.full_like(self.last, -1)])
            self.last[number] = token
        return number << 16 | gain + (1 << 15)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def insert(self, keys: np.ndarray, values: np.ndarray) -> None:
        if (self.used + len(keys)) * 3 > len(self.keys):
            old, held = self.keys >= 0, (self.keys, self.values)
            self.bits += 1
            self.keys, self.values, self.used = np.full(1 << self.bits, -1, np.int64), np.zeros(1 << self.bits, np.int64), 0
            self.insert(held[0][old], held[1][old])
            return self.insert(keys, values)
        self.used += len(keys)
        at = self.slots(keys)
        while len(keys):
            free = self.keys[at] < 0
            self.keys[at[free]] = keys[free]  # of several keys for one slot the last stays
            put = self.keys[at] == keys
            self.values[at[put]] = values[put]
            keys, values, at = keys[~put], values[~put], (at[~put] + 1) & (len(self.keys) - 1)

    def read(self, keys: np.ndarray) -> np.ndarray:
        """The transitions for (state, byte) keys, compiling those not seen yet."""
        at = self.slots(keys)
        found = self.values[at]
        rest = np.flatnonzero(self.keys[at] != keys)
        missing = []
        while len(rest):
            slot = at[rest]
            missing.append(rest[self.keys[slot] < 0])
            rest = rest[self.keys[slot] >= 0]
            at[rest] = (at[rest] + 1) & (len(self.keys) - 1)
            found[rest] = self.values[at[rest]]
            rest = rest[self.keys[at[rest]] != keys[rest]]
        if missing and len(missing := np.concatenate(missing)):
            new, back = np.unique(keys[missing], return_inverse=True)
            values = np.array([self.compile(k >> 8, k & 255) for k in new.tolist()], np.int64)
            found[missing] = values[back]
            self.insert(new, values)
        return found

    def piece_starts(self, points: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Where the pieces begin that are tokenized one by one: runs of
        letters, of digits or of other signs, each with one space before it,
        contractions, and blanks. ``starts``: where texts begin."""
        kind = self.classes[points]
        before = np.roll(kind, 1)
        blank = kind >= BLANK
        after_blank = np.roll(blank, 1)
        ends_run = ~np.roll(blank, -1)
        text_start = np.zeros(len(points), bool)
        text_start[starts] = True
        ends_run &= ~np.roll(text_start, -1)
        cut = np.where(blank, ~after_blank | ends_run, (kind != before) & (before != SPACE))
        cut |= text_start
        quotes = np.flatnonzero(points == 39)
        quotes = quotes[text_start[quotes] | ((before[quotes] != OTHER) & (before[quotes] != SPACE))]
        padded = np.concatenate([points[:], np.zeros(3, points.dtype)])
        fresh = np.concatenate([text_start, np.ones(3, bool)])
        for ending in ("s", "t", "re", "ve", "m", "ll", "d"):
            hit = quotes
            for k, ch in enumerate(ending, 1):
                hit = hit[(padded[hit + k] == ord(ch)) & ~fresh[hit + k]]
            for k in range(1, len(ending) + 1):
                cut[hit + k] = False
            after = hit + len(ending) + 1
            cut[after[after < len(cut)]] = True
        return np.flatnonzero(cut)

    def run(self, texts: list[str], ids: bool) -> tuple[np.ndarray, np.ndarray | None]:
        """Tokens per text and, if asked for, the tokens of all texts in a row.
        Texts must not be empty."""
        if len(self.pending) > self.max_states:
            self.forget()
        joined = "".join(texts)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        data = np.frombuffer(joined.encode(), np.uint8)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        starts = np.cumsum(sizes) - sizes
        cuts = self.piece_starts(points, starts)
        if len(data) != len(points):
            width = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
            offset = np.cumsum(width) - width
            cuts, starts = offset[cuts], offset[starts]
        restart = np.zeros(len(data) + 1, bool)
        restart[cuts] = restart[-1] = True
        at = np.union1d(cuts[np.searchsorted(cuts, np.arange(0, cuts[-1] + 1, self.chunk))], starts)
        ends = np.append(at[1:], len(data))
        long = ends - at > 4 * self.chunk
        if long.any():
            at = np.union1d(at, np.concatenate([np.arange(a, b, self.chunk) for a, b in zip(at[long], ends[long])]))
        trace = np.zeros(len(data), np.int32) if ids else None
        _, tokens = self.walk(data, restart, at, np.diff(np.append(at, len(data))), self.entry_states(data, restart, at), trace)
        counts = np.add.reduceat(tokens, np.searchsorted(at, starts))
        return counts, self.follow_back(self.last[trace], restart) if ids else None

    def walk(self, data: np.ndarray, restart: np.ndarray, at: np.ndarray, length: np.ndarray, entry: np.ndarray,
             trace: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Read chunks side by side, each from its entry state: the states
        reached and the tokens emitted. ``trace`` takes the state after each byte."""
        order = np.argsort(-length, kind="stable")
        position, state, tokens = at[order], entry[order], np.zeros(len(at), np.int64)
        active = len(at) - np.searchsorted(length[order][::-1], np.arange(length.max()), side="right")
        for k in active.tolist():
            here = position[:k]
            keys = state[:k]
            keys[restart[here]] = 0
            found = self.read((keys << 8) | data[here])
            np.right_shift(found, 16, out=state[:k])
            tokens[:k] += (found & 0xFFFF) - (1 << 15)
            if trace is not None:
                trace[here] = state[:k]
            here += 1
        back = np.argsort(order)
        return state[back], tokens[back]

    def entry_states(self, data: np.ndarray, restart: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The state in which each chunk begins.

        Chunks within a piece are first read from the state that a short run-up
        leads to. Going from left to right, the state that arrives is then
        looked up in the map of each chunk, and what is missing is read again.
        Equal chunks share their map, so that repetitive texts, where run-ups
        may be out of step for good, need few readings too.
        """
        entry = np.zeros(len(at), np.int64)
        inner = np.flatnonzero(~restart[at])
        if not len(inner):
            return entry
        lead = np.full(len(inner), min(64, self.chunk))
        entry[inner] = self.walk(data, restart, at[inner] - lead, lead, np.zeros(len(inner), np.int64))[0]
        state, length = entry.tolist(), np.diff(np.append(at, len(data)))
        before = [(i, data[at[i]:at[i + 1]].tobytes()) for i in (inner - 1).tolist()]
        maps: dict[tuple[bytes, int], int] = {}
        while True:
            missing = {}
            for i, content in before:
                reached = maps.get((content, state[i]))
                if reached is None:
                    missing[content, state[i]] = i
                else:
                    state[i + 1] = reached
            if not missing:
                return np.array(state, np.int64)
            unread = np.array(list(missing.values()))
            reached, _ = self.walk(data, restart, at[unread], length[unread], np.array([s for _, s in missing], np.int64))
            maps.update(zip(missing, reached.tolist()))

    def follow_back(self, last: np.ndarray, restart: np.ndarray) -> np.ndarray:
        """The tokens of all pieces in order, from the token that ends at each
        byte: the last token of a piece tells where the one before it ends."""
        ends = np.flatnonzero(restart[1:])
        chosen = np.zeros(len(last), bool)
        while len(ends) > 32:
            chosen[ends] = True
            begin = ends - self.lengths[last[ends]] + 1
            ends = begin[~restart[begin]] - 1
        lengths = memoryview(self.lengths[last]) if len(ends) else None
        for end in ends.tolist():  # the few long pieces left
            found = [end]
            while not restart[begin := end - lengths[end] + 1]:
                end = begin - 1
                found.append(end)
            chosen[found] = True
        return last[chosen]

    def blocks(self, texts: list[str | None]):
        """The texts between special tokens, with the number of their text, in
        blocks of about ``block`` characters; specials as (text, id) pairs."""
        parts, owners, specials, size = [], [], [], 0
        for i, text in enumerate(texts):
            pieces = self.special_pattern.split(text or "") if self.special_pattern else [text or ""]
            for k, piece in enumerate(pieces):
                if k % 2:
                    specials.append((i, len(parts), self.special[piece]))
                elif piece:
                    parts.append(piece)
                    owners.append(i)
                    size += len(piece)
            if size >= self.block:
                yield parts, owners, specials
                parts, owners, specials, size = [], [], [], 0
        if parts or specials:
            yield parts, owners, specials

    def count(self, texts: list[str | None]) -> np.ndarray:
        """The number of tokens of each text; none for null or empty ones."""
        out = np.zeros(len(texts), np.int64)
        for parts, owners, specials in self.blocks(texts):
            if parts:
                np.add.at(out, owners, self.run(parts, False)[0])
            np.add.at(out, [i for i, _, _ in specials], 1)
        return out

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The token ids of each text in turn, held for one block at a time."""
        none, done = np.zeros(0, np.uint32), 0
        for parts, owners, specials in self.blocks(texts):
            split = []
            if parts:
                counts, tokens = self.run(parts, True)
                split = np.split(tokens.astype(np.uint32), np.cumsum(counts)[:-1])
            rows = [(i, k, 1, ids) for k, (i, ids) in enumerate(zip(owners, split))]
            rows += [(i, k, 0, np.array([t], np.uint32)) for i, k, t in specials]
            gathered: dict[int, list[np.ndarray]] = {}
            for i, _, _, ids in sorted(rows, key=lambda r: r[:3]) if specials else rows:
                gathered.setdefault(i, []).append(ids)
            for i, pieces in gathered.items():
                yield from repeat(none, i - done)
                yield pieces[0] if len(pieces) == 1 else np.concatenate(pieces)
                done = i + 1
        yield from repeat(none, len(texts) - done)
