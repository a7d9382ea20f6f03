"""A SentencePiece model compiled into a weighted finite-state transducer over the tropical (min, +) semiring.

    encoder = normaliser ∘ (pieces ∪ fallback)* ∘ merge filter

The normaliser is deterministic, so composing it with a text gives one string. Composing that with the pieces gives
a lattice with a state per character position, and the shortest path through the lattice is the encoding.

In a unigram model, an arc's weight is its piece's negative log-probability. BPE scores only define merge priority,
so summing them would select a different segmentation from the one used in training. However, a piece sequence is a
valid BPE encoding if and only if every adjacent pair is (Berglund and van der Merwe, 2023). The merge filter is an
automaton that enforces this rule: its state is the previous piece, and invalid transitions have infinite weight.

User-defined pieces, such as chat template tokens, bypass normalisation. In a unigram model their arcs have the lowest
weights. In a BPE model they never take part in merges, so each forms a single-arc lattice.
"""

import re
import struct
from array import array
from collections.abc import Iterable
from math import inf

from wearline.llm.piece_model import BYTE, NORMAL, UNKNOWN, USER_DEFINED, PieceModel

SPACE_MARKER = "▁"

# Penalty for an unknown character, added to the weight of the rarest piece in a unigram model.
_UNKNOWN_PENALTY = 10.0

# Weight of each byte after the first in a unigram model's user-defined piece. Rounded to float32 so that its
# multiples sum without rounding error.
[_USER_DEFINED_BYTE_WEIGHT] = array("f", [-0.1])

# Maximum number of cached merge filter arcs.
_MAX_FILTER_ARCS = 1_000_000


class Normaliser:
    """Applies the model's rewrite rules, then normalises whitespace. Space markers are represented as plain spaces."""

    def __init__(self, model: PieceModel):
        self.model = model
        if model.rewrite_rules:
            [trie_bytes] = struct.unpack_from("<I", model.rewrite_rules)
            self.units = struct.unpack_from(
                f"<{trie_bytes // 4}I", model.rewrite_rules, 4
            )
            self.outputs = model.rewrite_rules[4 + trie_bytes :]
            self.protected = re.compile(
                _longest_match_pattern(model.ids_of(USER_DEFINED)).encode()
            )

    def __call__(self, text: str) -> str:
        if not text:
            return text
        if self.model.rewrite_rules:
            text = self._rewrite(text.encode()).decode()
        if self.model.remove_extra_whitespace:
            text = re.sub(" +", " ", text).lstrip(" ")
        text = " " * self.model.add_dummy_prefix + text.replace(SPACE_MARKER, " ")
        return text.rstrip(" ") if self.model.remove_extra_whitespace else text

    def _rewrite(self, data: bytes) -> bytearray:
        """Apply the longest matching rule at each position. Rules are stored in a byte-level double-array trie."""

        def base_offset(unit: int) -> int:
            return (unit >> 10) << (8 if unit & 0x200 else 0)

        result, start = bytearray(), 0
        while start < len(data):
            if protected_match := self.protected.match(data, start):
                result += protected_match[0]
                start = protected_match.end()
                continue
            replacement = data[start : start + 1]
            stop = start + 1
            state = base_offset(self.units[0])
            for pos in range(start, len(data)):
                state ^= data[pos]
                unit = self.units[state]
                if unit & 0x800000FF != data[pos]:
                    break
                state ^= base_offset(unit)
                if unit & 0x100:
                    offset = self.units[state] & 0x7FFFFFFF
                    replacement = self.outputs[offset : self.outputs.index(0, offset)]
                    stop = pos + 1
            result += replacement
            start = stop
        return result


class MergeFilter:
    """Checks whether two adjacent pieces form a valid BPE encoding."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.histories: dict[str, list[tuple[float, str, str]]] = {}

    def weight(self, left: str, right: str) -> float:
        """Return 0 if ``right`` may follow ``left``, otherwise infinity. ``left`` is empty at the start of a segment.

        Replays the merges within both pieces in descending score order, leftmost first on ties. The transition is
        rejected if a merge across the piece boundary would ever take priority.
        """
        right_history = self.histories.get(right) or self._history(right)
        if right_history[-1][1] != right:
            return inf
        if not left:
            return 0.0
        left_history = iter(self.histories.get(left) or self._history(left))
        right_history = iter(right_history)
        (left_score, _, tail), (right_score, head, _) = next(left_history), next(
            right_history
        )
        while True:
            boundary_score = self.scores.get(tail + head, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return inf
            if right_score > left_score:
                right_score, head, _ = next(right_history)
            elif left_score > -inf:
                left_score, _, tail = next(left_history)
            else:
                return 0.0

    def _history(self, piece: str) -> list[tuple[float, str, str]]:
        """Compute and cache ``(next merge score, first symbol, last symbol)`` for each BPE merge step of a piece."""
        symbols, history = list(piece), []
        while True:
            scores = [
                self.scores.get(left + right, -inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            best_score = max(scores, default=-inf)
            history.append((best_score, symbols[0], symbols[-1]))
            if best_score == -inf:
                self.histories[piece] = history
                return history
            pos = scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]


class _TrieState:
    """A state in the trie of reversed pieces. Final states hold a ``piece`` and its token ids."""

    __slots__ = ("arcs", "piece", "ids", "weight", "weight_after")

    def __init__(self):
        self.arcs: dict[str, _TrieState] = {}
        self.piece = ""

    def accept(self, piece: str, ids: tuple[int, ...], weight: float) -> None:
        self.piece, self.ids, self.weight = piece, ids, weight
        # Keyed by the previous piece rather than its state to avoid reference cycles, so the transducer is freed as
        # soon as its task ends.
        self.weight_after: dict[str, float] = {}


class Encoder:
    """The compiled transducer. Fallback and filter arcs are created lazily on first use."""

    def __init__(self, model: PieceModel):
        self.normalise = Normaliser(model)
        normal_ids, user_defined_ids = (
            {
                piece.replace(SPACE_MARKER, " "): token_id
                for piece, token_id in model.ids_of(kind).items()
            }
            for kind in (NORMAL, USER_DEFINED)
        )
        scores = {
            piece: model.scores[token_id] for piece, token_id in normal_ids.items()
        }
        self.byte_ids = {
            int(piece[1:-1], 16): token_id
            for piece, token_id in model.ids_of(BYTE).items()
        }
        self.unknown_id = model.kinds.index(UNKNOWN)
        self.filter = MergeFilter(scores) if model.merges_pairs else None
        self.fallback_weight = _UNKNOWN_PENALTY - min(scores.values(), default=0.0)
        self.start = _TrieState()
        self.finals: list[_TrieState] = []
        self.n_filter_arcs = 0
        for piece, token_id in normal_ids.items():
            self._add_path(piece, (token_id,), -scores[piece])
        self.unmerged = user_defined_ids if model.merges_pairs else {}
        self.unmerged_pattern = re.compile(f"({_longest_match_pattern(self.unmerged)})")
        for piece in user_defined_ids.keys() - self.unmerged.keys():
            n_bytes = len(model.pieces[user_defined_ids[piece]].encode())
            self._add_path(
                piece,
                (user_defined_ids[piece],),
                (n_bytes - 1) * _USER_DEFINED_BYTE_WEIGHT,
            )
        # If no piece spans a word boundary, all paths pass through each word start and the lattice can be split there.
        crosses_words = any(" " in final.piece.lstrip(" ") for final in self.finals)
        self.segment_pattern = re.compile("(?s).+" if crosses_words else " *+[^ ]+| +")

    def segments(self, text: str) -> list[str]:
        """Normalise the text and split it at lattice states shared by all paths."""
        text = self.normalise(text)
        find_segments = self.segment_pattern.findall
        if not self.unmerged:
            return find_segments(text)
        parts = self.unmerged_pattern.split(text)
        return [
            segment
            for part in parts
            for segment in ([part] if part in self.unmerged else find_segments(part))
        ]

    def shortest_paths(self, segments: Iterable[str]) -> tuple[array, array]:
        """Return the concatenated token ids of all segments and each segment's end offset.

        The best path to a position depends only on the preceding characters, so each segment reuses the lattice for
        its common prefix with the previous one. Sorting the segments maximises this reuse. Only one filter state is
        reachable at each position (the last piece of that prefix's encoding), so only one path is tracked.
        """
        ids, ends = array("i"), array("q")
        start, prev_segment = self.start, ""
        distances, backpointers = [0.0], [start]
        for segment in segments:
            if segment in self.unmerged:
                ids.append(self.unmerged[segment])
                ends.append(len(ids))
                continue
            prefix_len = 0
            for prev_char, char in zip(prev_segment, segment):
                if prev_char != char:
                    break
                prefix_len += 1
            del distances[prefix_len + 1 :], backpointers[prefix_len + 1 :]
            for pos in range(prefix_len, len(segment)):
                state = start.arcs.get(segment[pos])
                if state is None or not state.piece:
                    state = self._add_fallback(segment[pos])
                best_distance, best_state = inf, None
                while state is not None:
                    if state.piece:
                        weight = state.weight_after.get(backpointers[pos].piece)
                        if weight is None:
                            weight = self._add_filter_arc(backpointers[pos], state)
                        if distances[pos] + weight <= best_distance:
                            best_distance = distances[pos] + weight
                            best_state = state
                    pos -= 1
                    state = state.arcs.get(segment[pos]) if pos >= 0 else None
                distances.append(best_distance)
                backpointers.append(best_state)
            ids.extend(self._output(backpointers))
            ends.append(len(ids))
            prev_segment = segment
        return ids, ends

    def _output(self, backpointers: list[_TrieState]) -> list[int]:
        """Backtrack to recover the best path's token ids. Consecutive unknown tokens collapse into one."""
        reversed_ids: list[int] = []
        pos = len(backpointers) - 1
        while pos:
            state = backpointers[pos]
            if (
                self.byte_ids
                or state.ids[0] != self.unknown_id
                or reversed_ids[-1:] != [self.unknown_id]
            ):
                reversed_ids += state.ids[::-1]
            pos -= len(state.piece)
        return reversed_ids[::-1]

    def _add_path(self, piece: str, ids: tuple[int, ...], weight: float) -> _TrieState:
        state = self.start
        for char in reversed(piece):
            if char not in state.arcs:
                state.arcs[char] = _TrieState()
            state = state.arcs[char]
        state.accept(piece, ids, weight)
        self.finals.append(state)
        return state

    def _add_fallback(self, char: str) -> _TrieState:
        ids = (
            tuple(self.byte_ids[byte] for byte in char.encode())
            if self.byte_ids
            else (self.unknown_id,)
        )
        return self._add_path(char, ids, self.fallback_weight)

    def _add_filter_arc(self, prev_state: _TrieState, state: _TrieState) -> float:
        self.n_filter_arcs += 1
        if self.n_filter_arcs % _MAX_FILTER_ARCS == 0:
            for final in self.finals:
                final.weight_after.clear()
        weight = state.weight + (
            self.filter.weight(prev_state.piece, state.piece) if self.filter else 0.0
        )
        state.weight_after[prev_state.piece] = weight
        return weight


def _longest_match_pattern(pieces: Iterable[str]) -> str:
    """Build a regex that matches the longest piece at a position. It never matches if ``pieces`` is empty."""
    return "|".join(map(re.escape, sorted(pieces, key=len, reverse=True))) or "(?!)"
