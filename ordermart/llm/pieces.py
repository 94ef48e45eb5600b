"""SentencePiece encoding and decoding by matching all pieces at once in a suffix array.

The texts of a batch are normalised as the model asks and cut before every run of
the blank mark; no piece crosses such a cut.  The distinct parts are set one
after another and indexed by a suffix array.  A binary search finds the range of
suffixes that start with each piece of the vocabulary, so every place where a
piece fits becomes an edge.  With the edges in order of position, a unigram model's
are relaxed: each position keeps the edge that ends its best path, the one that starts
first on ties, and the best path to the end is the encoding.  A model of merges (BPE)
defines its encoding otherwise: neighbouring symbols merge along the edge with the best
score, the leftmost on ties, until no edge joins two neighbours.  Results equal the
library's own; it adds a unigram model's scores over the whole text in single precision,
so in very long texts it may choose otherwise between paths that are all but equal.
Models of whole words or characters are refused.

Characters without a piece become their bytes' pieces, or the unknown piece in a
model without them.

Edge cases: null and empty texts have no tokens; a text may be of any length.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from ordermart.llm.flat import gather, value_ranges

BLANK = "▁"
_PARTS = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
_NONE = np.iinfo(np.int64).max

#: Characters of texts encoded at a time, and of distinct parts indexed at a time.
_TEXTS, _INDEXED = 1 << 22, 1 << 20
#: Distinct parts remembered by a task.
_KNOWN = 1 << 20
#: Longer parts merge one by one.
_LONG = 64


UNIGRAM, BPE = 1, 2
_USER_DEFINED = 4
_UNKNOWN_PENALTY = 10


def _fields(message: bytes):
    """(number, value) of each field of a protocol buffer message; values are integers or bytes."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 2: None, 5: 4}[key & 7]
            size = number() if size is None else size
            yield key >> 3, message[at:at + size]
            at += size


class Vocabulary:
    """The pieces of a model file as arrays."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        own, ids = self.library, range(self.library.get_piece_size())
        parts = list(_fields(model))
        self.kind = next((dict(_fields(value)).get(3, UNIGRAM) for field, value in parts if field == 2), UNIGRAM)
        if self.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        names = [own.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (own.is_byte(i) or own.is_control(i) or own.is_unknown(i) or own.is_unused(i))]
        if any(BLANK in names[i].lstrip(BLANK) for i in plain):
            raise ValueError("a piece spans several words; this encoder needs a model that splits at blanks")
        self.unknown = own.unk_id()
        self.bytes = np.full(256, -1)
        for i in ids:
            if own.is_byte(i):
                self.bytes[int(names[i][1:-1], 16)] = i
        self.ids = np.array(plain)
        lengths = np.array([len(names[i]) for i in plain])
        self.longest = int(lengths.max())
        self.letters = np.zeros((len(plain), self.longest), np.int32)
        for row, i in enumerate(plain):
            self.letters[row, :lengths[row]] = [ord(c) for c in names[i]]
        self.lengths = lengths
        scores = np.array([own.get_score(i) for i in plain])
        fixed = np.array([dict(_fields(value)).get(3) == _USER_DEFINED for field, value in parts if field == 1])
        normal = [i for i in plain if not fixed[i]]
        worth = np.array([own.get_score(i) for i in normal], np.float32)
        self.worth = np.full(len(names) + 1, -np.inf, np.float32)  # the last one stands for no piece
        self.worth[normal] = worth
        for i in np.flatnonzero(fixed):
            self.worth[i] = len(names[i].encode()) * worth.max() - 0.1
        self.unknown_worth = worth.min() - np.float32(_UNKNOWN_PENALTY)
        self.priority = np.full(len(names), _NONE)  # the best score comes first
        self.priority[self.ids] = np.unique(-scores, return_inverse=True)[1]
        spelled = [bytes([int(names[i][1:-1], 16)]) if own.is_byte(i) else b"" if own.is_control(i)
                   else " ⁇ ".encode() if own.is_unknown(i) else names[i].replace(BLANK, " ").encode() for i in ids]
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled_at = np.cumsum([0] + [len(s) for s in spelled])


@lru_cache(maxsize=2)
def _vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of the `depth` characters from there on."""
    _, rank = np.unique(text, return_inverse=True)
    rank, reach = rank.astype(np.int64) + 1, 1
    wide = int(rank.max()).bit_length() if len(rank) else 1
    while True:
        key, add = rank.copy(), 1
        while (add + 1) * wide <= 62 and add * reach < depth:  # as many ranks as fit into one number
            key <<= wide
            key[:len(rank) - min(len(rank), add * reach)] |= rank[add * reach:]
            add += 1
        order = np.argsort(key, kind="stable")
        reach *= add
        if reach >= depth:
            return order
        held = key[order]
        new = np.append(1, held[1:] != held[:-1]).cumsum()
        rank[order] = new
        wide = int(new[-1]).bit_length()


def _edges(text: np.ndarray, words: Vocabulary) -> np.ndarray:
    """edge[p, n - 1]: the piece of n characters at position p, or -1."""
    order = suffix_array(text, words.longest)
    padded = np.append(text, np.zeros(words.longest, np.int32))
    used = np.arange(words.longest)[None] < words.lengths[:, None]

    def search(after: bool) -> np.ndarray:
        low, high = np.zeros(len(words.ids), np.int64), np.full(len(words.ids), len(text))
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            gap = np.where(used[open_], padded[order[middle][:, None] + np.arange(words.longest)] - words.letters[open_], 0)
            sign = np.sign(gap[np.arange(len(open_)), (gap != 0).argmax(1)])  # of the first letter that differs
            right = sign <= 0 if after else sign < 0
            low[open_[right]] = middle[right] + 1
            high[open_[~right]] = middle[~right]
        return low

    first, last = search(False), search(True)
    counts = last - first
    at = order[np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
    edge = np.full((len(text) + 1, words.longest), -1, np.int32)
    edge[at, np.repeat(words.lengths, counts) - 1] = np.repeat(words.ids, counts)
    return edge


def _merge_long(start: int, end: int, rank_of) -> list[int]:
    """Where the tokens of one long part start, merged one by one."""
    after, before = {p: p + 1 for p in range(start, end)}, {p: p - 1 for p in range(start, end)}
    queue = [(rank_of(p, p + 2), p, p + 1, p + 2) for p in range(start, end - 1)]
    heapq.heapify(queue)
    while queue and queue[0][0] != _NONE:
        _, left, right, stop = heapq.heappop(queue)
        if after.get(left) != right or after.get(right) != stop:
            continue
        after[left] = stop
        del after[right]
        if stop < end:
            before[stop] = left
            heapq.heappush(queue, (rank_of(left, after[stop]), left, stop, after[stop]))
        if left > start:
            heapq.heappush(queue, (rank_of(before[left], stop), before[left], left, stop))
    return sorted(after)


def _merge(edge: np.ndarray, offsets: np.ndarray, words: Vocabulary) -> np.ndarray:
    """Whether a token starts at each position, for parts in order of length."""
    count = int(offsets[-1])
    longest = words.longest

    def rank(start, stop):
        size = stop - start
        piece = edge[start, np.minimum(size, longest) - 1]
        return np.where((size <= longest) & (piece >= 0), words.priority[piece], _NONE)

    token = np.ones(count + 1, bool)
    part_end = np.repeat(offsets[1:], np.diff(offsets))
    after, before = np.arange(1, count + 2), np.arange(-1, count)
    best = np.full(count, _NONE)  # the rank of joining the token here with the next one
    inner = np.flatnonzero(np.arange(count) + 1 < part_end)
    best[inner] = rank(inner, inner + 2)
    lengths = np.diff(offsets)
    short = int(np.searchsorted(lengths, _LONG, "right"))
    bits = count.bit_length()
    for merged in range(1, _LONG):
        low = int(np.searchsorted(lengths[:short], merged, "right"))  # shorter parts are one token by now
        if low == short:
            break
        base = offsets[low]
        key = best[base:offsets[short]]
        key = np.where(key == _NONE, _NONE, (key << bits) + np.arange(len(key)))
        least = np.minimum.reduceat(key, offsets[low:short] - base)
        least = least[least != _NONE]
        if not len(least):
            break
        left = (least & ((1 << bits) - 1)) + base
        right = after[left]
        stop = after[right]
        token[right], best[right], after[left] = False, _NONE, stop
        more = stop < part_end[left]
        best[left] = _NONE
        before[stop[more]] = left[more]
        best[left[more]] = rank(left[more], after[stop[more]])
        first = before[left]
        has = (first >= 0) & (part_end[np.maximum(first, 0)] == part_end[left])
        best[first[has]] = rank(first[has], stop[has])
    for start, end in zip(offsets[short:-1].tolist(), offsets[short + 1:].tolist()):
        def rank_of(a, b):
            return int(words.priority[edge[a, b - a - 1]]) if b - a <= longest and edge[a, b - a - 1] >= 0 else _NONE
        token[start:end] = False
        token[_merge_long(start, end, rank_of)] = True
    return token


def _relax(edge: np.ndarray, offsets: np.ndarray, words: Vocabulary) -> np.ndarray:
    """Whether a token starts at each position on the best path of each part, for parts in order of length."""
    count, lengths, reach = int(offsets[-1]), np.diff(offsets), np.arange(1, words.longest + 1)
    best, origin = np.full(count + len(lengths), -np.inf, np.float32), np.zeros(count + len(lengths), np.int64)
    node = offsets[:-1] + np.arange(len(lengths))  # a part of n characters has n + 1 nodes
    best[node] = 0
    for place in range(int(lengths.max(initial=0))):
        low = int(np.searchsorted(lengths, place, "right"))
        here, first = node[low:] + place, offsets[low:-1] + place
        worth = words.worth[edge[first]]
        worth[:, 0] = np.where(edge[first, 0] < 0, words.unknown_worth, worth[:, 0])
        part, size = np.nonzero((worth > -np.inf) & (place + reach <= lengths[low:, None]))
        total, to = best[here[part]] + worth[part, size], here[part] + size + 1
        better = total > best[to]
        best[to[better]], origin[to[better]] = total[better], here[part[better]]
    token = np.zeros(count + 1, bool)
    at, shift = node + lengths, np.arange(len(lengths))
    while len(at):
        open_ = at > node[shift]
        at, shift = origin[at[open_]], shift[open_]
        token[at - shift] = True
    return token


def _encode_parts(parts: list[str], words: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens of distinct parts, one after another, and where each part's start and how many they are."""
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    by_length = np.argsort(lengths, kind="stable")
    ends = np.append(0, np.cumsum(lengths[by_length]))
    tokens, sizes = [], np.zeros(len(parts), np.int64)
    for lo, hi in value_ranges(ends, _INDEXED):
        chosen = by_length[lo:hi]
        text = np.frombuffer("".join(map(parts.__getitem__, chosen.tolist())).encode("utf-32-le", "surrogatepass"), np.int32)
        offsets = ends[lo:hi + 1] - ends[lo]
        edge = _edges(text, words)
        start = np.flatnonzero((_relax if words.kind == UNIGRAM else _merge)(edge, offsets, words)[:-1])
        size = np.diff(np.append(start, len(text)))
        piece = edge[start, np.minimum(size, words.longest) - 1]
        of = np.searchsorted(offsets, start, "right") - 1
        lost = np.flatnonzero(piece < 0)  # single characters without a piece
        if len(lost):
            raw = [chr(text[start[i]]).encode() for i in lost]
            known = (words.bytes >= 0).all()
            repeat = np.ones(len(piece), np.int64)
            if known:
                repeat[lost] = [len(b) for b in raw]
            else:  # neighbours without a piece make one unknown token
                repeat[lost[1:][(np.diff(lost) == 1) & (of[lost[1:]] == of[lost[:-1]])]] = 0
            fill = words.bytes[np.frombuffer(b"".join(raw), np.uint8)] if known else words.unknown
            piece, of = np.repeat(piece, repeat), np.repeat(of, repeat)
            piece[piece < 0] = fill
        tokens.append(piece)
        sizes[chosen] = np.bincount(of, minlength=len(chosen))
    starts = np.zeros(len(parts), np.int64)
    starts[by_length] = np.cumsum(sizes[by_length]) - sizes[by_length]
    return np.concatenate(tokens) if tokens else np.zeros(0, np.int32), starts, sizes


class Encoder:
    """Encodes batches of texts; parts that an earlier batch held are not indexed again."""

    def __init__(self, words: Vocabulary):
        self.words = words
        self._forget()

    def _forget(self) -> None:
        self.code: defaultdict[str, int] = defaultdict()
        self.code.default_factory = self.code.__len__  # a new part gets the next number
        self.tokens, self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts, one after another, and their offsets."""
        if len(self.code) > _KNOWN:
            self._forget()
        code, before = self.code, len(self.code)
        used = []
        for text in texts:
            parts = _PARTS.findall(self.words.library.normalize(text)) if text else []
            used.append(np.fromiter(map(code.__getitem__, parts), np.int32, len(parts)))
        if len(code) > before:
            tokens, starts, sizes = _encode_parts(list(islice(code, before, None)), self.words)
            self.starts = np.append(self.starts, starts + len(self.tokens))
            self.sizes = np.append(self.sizes, sizes)
            self.tokens = np.append(self.tokens, tokens)
        counts = np.cumsum([0] + [len(u) for u in used])
        used = np.concatenate(used) if used else np.zeros(0, np.int32)
        out, ends = gather(self.tokens, self.starts[used], self.sizes[used])
        return out, ends[counts]


def decode_tokens(tokens: np.ndarray, offsets: np.ndarray, words: Vocabulary) -> list[str]:
    """The texts that tokens spell."""
    data, ends = gather(words.spelled, words.spelled_at[tokens], np.diff(words.spelled_at)[tokens])
    whole, cut = data.tobytes(), ends[offsets].tolist()
    lead = words.library.normalize("a").startswith(BLANK)  # the model puts a blank before every text
    texts = (whole[a:b].decode("utf-8", "replace") for a, b in zip(cut, cut[1:]))
    return [t[1:] if lead and t.startswith(" ") else t for t in texts]


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """`doc_id, tokens, n_tokens, restored`: each text's token ids, and whether they decode to the same text.

    The model (a few MB at most) travels with the tasks.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def run(batches):
        words = _vocabulary(model)
        encoder = Encoder(words)
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text").to_pylist()
            at = 0
            while at < len(texts):
                end, size = at, 0
                while end < len(texts) and (end == at or size + len(texts[end] or "") <= _TEXTS):
                    size += len(texts[end] or "")
                    end += 1
                part = [t or "" for t in texts[at:end]]
                tokens, offsets = encoder.encode(part)
                same = [a == b for a, b in zip(decode_tokens(tokens, offsets, words), part)]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(at, end - at), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens, pa.int32())),
                     pa.array(np.diff(offsets)), pa.array(same)], names=["doc_id", "tokens", "n_tokens", "restored"])
                at = end

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, tokens array<int>, n_tokens long, restored boolean")
