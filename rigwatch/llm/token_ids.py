"""Token ids of whole texts, through a cache of the pieces between spaces.

Byte-level BPE first cuts a text into pre-tokens that never reach over a space
followed by a letter or sign. So a text can be cut at its spaces, each distinct
piece encoded once by the tokenizer, and the results joined. Texts for which
that doesn't hold go to the tokenizer whole.
"""

from __future__ import annotations

import json
import sys
from array import array
from collections.abc import Iterable

#: Pieces that a worker remembers; about 60 MB.
CACHED_PIECES = 300_000
#: How byte-level BPE cuts text into pre-tokens.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable
    bytes stand for themselves, the others take letters from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def ranked_vocabulary(model: dict) -> dict[bytes, int] | None:
    """Tokens as bytes with their ids, if ids rise in the order of the merges;
    the lowest id then names the next merge, and no merge list is needed."""
    vocabulary = model["vocab"]
    pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
    ids = [vocabulary["".join(pair)] for pair in pairs]
    if ids != sorted(ids) or len(set(ids)) < len(ids):
        return None
    letters = byte_letters()
    merged = set(ids)
    return {
        bytes(letters[c] for c in token): i
        for token, i in vocabulary.items()
        if i in merged or len(token) == 1
    }


def little_endian(ids: list[int]) -> bytes:
    out = array("I", ids)
    if sys.byteorder == "big":
        out.byteswap()
    return out.tobytes()


class PieceEncoder:
    """Encodes texts to token ids as little-endian unsigned 32-bit numbers.

    ``definition`` is the text of a tokenizer's JSON file. The ids equal those
    of the ``tokenizers`` library without added special tokens; special strings
    inside a text are encoded as the library does by default, or as plain text.
    """

    def __init__(self, definition: str, special_as_text: bool = False) -> None:
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        spec["truncation"] = spec["padding"] = None
        self.library = Tokenizer.from_str(json.dumps(spec))
        self.library.encode_special_tokens = special_as_text
        self.special = [] if special_as_text else [t["content"] for t in spec.get("added_tokens") or []]
        cut = spec.get("pre_tokenizer") or {}
        self.by_piece = (
            spec.get("normalizer") is None
            and cut.get("type") == "ByteLevel"
            and cut.get("use_regex", True)
            and not cut.get("add_prefix_space")
        )
        self.short = None
        if self.by_piece and (ranks := ranked_vocabulary(spec["model"])):
            import tiktoken

            self.short = tiktoken.Encoding(
                "pieces", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={}
            )
        self.pieces: dict[str, bytes] = {}
        self.heads: dict[str, bytes] = {}
        self.open_start: set[str] = set()
        self.open_end: set[str] = set()

    def direct(self, texts: list[str]) -> list[bytes]:
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [little_endian(e.ids) for e in found]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """As ``direct``; for short pieces a lighter encoder with the same merges is faster."""
        if self.short is None:
            return self.direct(pieces)
        return [little_endian(self.short.encode_ordinary(p)) for p in pieces]

    def can_cut(self, text: str) -> bool:
        return self.by_piece and not any(s in text for s in self.special)

    def joins(self, pieces: list[str]) -> bool:
        """Whether white space reaches over a cut, so that pieces depend on each other."""
        return not self.open_start.isdisjoint(pieces) and any(
            a in self.open_end and b in self.open_start
            for a, b in zip(pieces, pieces[1:], strict=False)
        )

    def note_edges(self, pieces: Iterable[str]) -> None:
        for p in pieces:
            if not p or p[0].isspace():
                self.open_start.add(p)
            if not p or p[-1].isspace():
                self.open_end.add(p)

    def learn(self, cut: list[list[str]]) -> None:
        """Encode the pieces of a batch that aren't known yet."""
        known = self.pieces
        if len(known) > CACHED_PIECES:
            used = set().union(*cut)
            self.pieces = known = {p: known[p] for p in used if p in known}
            self.open_start &= used
            self.open_end &= used
        new = list({p for pieces in cut for p in pieces[1:] if p not in known})
        self.note_edges(new)
        known.update(zip(new, self.encode_pieces([" " + p for p in new]), strict=True))
        if len(self.heads) > CACHED_PIECES:
            self.heads = {}
        heads = list({pieces[0] for pieces in cut} - self.heads.keys())
        self.note_edges(heads)
        self.heads.update(zip(heads, self.encode_pieces(heads), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text."""
        cut = {i: t.split(" ") for i, t in enumerate(texts) if self.can_cut(t)}
        self.learn(list(cut.values()))
        out = [b""] * len(texts)
        whole = [i for i in range(len(texts)) if i not in cut]
        for i, pieces in cut.items():
            if self.joins(pieces):
                whole.append(i)
            else:
                known = map(self.pieces.__getitem__, pieces[1:])
                out[i] = self.heads[pieces[0]] + b"".join(known)
        for i, ids in zip(whole, self.direct([texts[i] for i in whole]), strict=True):
            out[i] = ids
        return out


def encoder(shared: dict) -> PieceEncoder:
    """The encoder for ``shared["definition"]``, built once and kept in ``shared``.

    Workers pass a broadcast dictionary. It stays in a worker's memory from task
    to task, and so do the pieces that the encoder has learned.
    """
    if "encoder" not in shared:
        shared["encoder"] = PieceEncoder(shared["definition"])
    return shared["encoder"]


def text_slices(texts: list[str | None], most: int = 4_000_000) -> Iterable[tuple[int, list[str]]]:
    """Runs of texts of about ``most`` characters, null as empty, with their first index."""
    start, size, run = 0, 0, []
    for i, t in enumerate(texts):
        run.append(t or "")
        size += len(run[-1])
        if size >= most:
            yield start, run
            start, size, run = i + 1, 0, []
    if run:
        yield start, run
