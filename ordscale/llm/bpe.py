"""Byte-pair encoding of whole documents by speculation and verification.

For each new word the longest vocabulary entries are taken from left to right.
That split is the true one exactly if no merge rule would have joined the two
sides of any boundary first, so all boundaries of a batch are tested at once by
undoing the merges beside them.  Only words that fail go through the merge rules
one by one.  Words repeat, so a task keeps what it has encoded.

Supports tokenizer files of kind BPE with a word-end suffix whose text handling
is Unicode composition, lower case and a split pattern that drops white space.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordscale.llm import arrays

CACHED_WORDS = 400_000
CACHED_LENGTH = 64


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes follow
    from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(rest)) for b in range(256)]


class WordEncoder:
    """Encodes pieces of text that are bounded by spaces or line breaks."""

    def __init__(self, file_text: str):
        spec = json.loads(file_text)
        model = spec["model"]
        steps = spec["pre_tokenizer"]["pretokenizers"]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or steps[0]["type"] != "Split":
            raise ValueError("a BPE file with a word-end suffix and a split pattern is needed")
        self.pattern = regex.compile(steps[0]["pattern"]["Regex"])
        self.suffix, self.vocab = model["end_of_word_suffix"], model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.bytes = str.maketrans(dict(enumerate(byte_characters())))
        size = max([*self.vocab.values(), *self.special.values()]) + 1
        self.names = [""] * size
        for name, i in [*self.vocab.items(), *self.special.items()]:
            self.names[i] = name
        self.merges = {}
        self.made = np.full(size, -1)  # the rule that makes a token; -1: a single character
        self.left, self.right = np.arange(size), np.arange(size)
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            both, i = (self.vocab[a], self.vocab[b]), self.vocab[a + b]
            self.merges.setdefault(both, (rank, i))
            if self.made[i] < 0:
                self.made[i], self.left[i], self.right[i] = rank, *both
        keys = np.array([a * size + b for a, b in self.merges] or [0], dtype=np.int64)
        order = np.argsort(keys)
        self.rule_keys = keys[order]
        self.rule_ranks = np.array([r for r, _ in self.merges.values()] or [-1])[order]
        #: Entries that their own text encodes to; others are never proposed.
        self.sound = {name: i for name, i in self.vocab.items() if self.merge(self.characters(name)) == [i]}
        #: By the first characters of an entry, the greatest length of such entries.
        self.reach: dict[str, int] = {}
        for name in self.sound:
            self.reach[name[:3]] = max(len(name), self.reach.get(name[:3], 0))
        self.raw = [i.to_bytes(4, "little") for i in range(size)]
        self.special_starts = {name[0] for name in self.special}
        self.special_words = {name: self.raw[i] for name, i in self.special.items()}
        self.words = dict(self.special_words)
        self.known: dict[str, bytes] = {"": b""}

    def characters(self, name: str) -> list[int]:
        """Token ids of the single characters of ``name``, the last with the word end if it has one."""
        if name.endswith(self.suffix) and len(name) > len(self.suffix):
            body = name[: -len(self.suffix)]
            return [*map(self.vocab.__getitem__, body[:-1]), self.vocab[body[-1] + self.suffix]]
        return [self.vocab.get(c, -1) for c in name]

    def merge(self, ids: list[int]) -> list[int]:
        """Apply the merge rules: lowest rank first, leftmost first among equals."""
        if len(ids) > 40:
            return self._merge_long(ids)
        rules, last = self.merges, (1 << 60, -1)
        found = [rules.get(p, last) for p in zip(ids, ids[1:])]
        while found and (best := min(found)) is not last:
            i = found.index(best)
            ids[i : i + 2] = [best[1]]
            del found[i]
            if i:
                found[i - 1] = rules.get((ids[i - 1], ids[i]), last)
            if i < len(found):
                found[i] = rules.get((ids[i], ids[i + 1]), last)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a heap of rules to apply, so that time stays near the length."""
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        rules = self.merges
        heap = [(rules[p][0], i, p) for i, p in enumerate(zip(ids, ids[1:])) if p in rules]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j < 0 or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j], after[i] = rules[pair][1], -2, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (ids[a], ids[b]) in rules:
                    heapq.heappush(heap, (rules[ids[a], ids[b]][0], a, (ids[a], ids[b])))
        return [i for i in ids if i != -2]

    def propose(self, word: str) -> list[int] | None:
        """The longest entries from left to right; None if they don't cover the word."""
        out, at, n = [], 0, len(word)
        sound, reach, ending = self.sound, self.reach, word + self.suffix
        while at < n:
            longest = reach.get(ending[at : at + 3], 2)
            if len(ending) - at <= longest and (i := sound.get(ending[at:])) is not None:
                out.append(i)
                return out
            for to in range(min(n - 1, at + longest), at, -1):
                if (i := sound.get(word[at:to])) is not None:
                    break
            else:
                i = sound.get(ending[at:]) if at == n - 1 else None
                if i is None:
                    return None
                to = n
            out.append(i)
            at = to
        return out

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each pair of neighbours (a, b) stays two tokens under the merge rules.

        Goes back in time from the finished tokens: the two pieces beside the
        boundary lasted until the next rule on either side used one of them, so
        a rule that joins them and comes earlier would have been applied.
        Times are doubled to order equal rules by place, left to right.
        """
        ok = np.ones(len(a), dtype=bool)
        live, until = np.arange(len(a)), np.full(len(a), np.iinfo(np.int64).max)
        a, b = a.copy(), b.copy()
        while len(live):
            keys = a * len(self.names) + b
            at = np.minimum(np.searchsorted(self.rule_keys, keys), len(self.rule_keys) - 1)
            joined = (self.rule_keys[at] == keys) & (2 * self.rule_ranks[at] < until)
            ok[live[joined]] = False
            made_a, made_b = self.made[a], self.made[b]
            on = ~joined & ((made_a >= 0) | (made_b >= 0))
            undo_a = made_a > made_b
            until = np.where(undo_a, 2 * made_a, 2 * made_b + 1)[on]
            a, b = np.where(undo_a, self.right[a], a)[on], np.where(undo_a, b, self.left[b])[on]
            live = live[on]
        return ok

    def pieces(self, part: str) -> list[str]:
        """Words of ``part`` in byte characters; special tokens as they stand."""
        if part.isascii() and part.isalnum() and part.isalpha():
            return [part.lower()]
        out, at = [], 0
        specials = self.special_pattern.finditer(part) if self.special_starts & set(part) else ()
        for found in [*specials, None]:
            text = part[at : found.start() if found else None]
            if text.isascii() and text.isprintable():
                out += self.pattern.findall(text.lower())
            else:
                text = unicodedata.normalize("NFC", text)
                text = text.lower() if "Σ" not in text else "".join(c.lower() for c in text)
                out += [w.encode().decode("latin-1").translate(self.bytes) for w in self.pattern.findall(text)]
            if found:
                out.append(found[0])
                at = found.end()
        return out

    def learn(self, parts: set[str]) -> None:
        """Encode what is not known yet: ids (4 bytes each, little-endian) by part."""
        if len(self.known) > CACHED_WORDS:
            self.known, self.words = {"": b""}, dict(self.special_words)
        self.fresh = new = list(parts - self.known.keys())
        split = [self.pieces(p) for p in new]
        found = self.words
        words = list({w for ws in split for w in ws if w not in found})
        proposed = [self.propose(w) for w in words]
        lengths = np.array([len(ids or ()) for ids in proposed], dtype=np.int64)
        flat = np.array([i for ids in proposed for i in ids or ()], dtype=np.int64)
        owner = np.repeat(np.arange(len(words)), lengths)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        failed = lengths == 0
        failed[owner[inner[~self.apart(flat[inner], flat[inner + 1])]]] = True
        raw = self.raw.__getitem__
        for w, ids, bad in zip(words, proposed, failed.tolist()):
            found[w] = b"".join(map(raw, self.merge(self.characters(w + self.suffix)) if bad else ids))
        self.known.update(
            (p, found[ws[0]] if len(ws) == 1 else b"".join([found[w] for w in ws])) for p, ws in zip(new, split)
        )

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text, 4 bytes each, little-endian (nulls count as empty)."""
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        self.learn(set().union(*split))
        out = [b"".join(map(self.known.__getitem__, ps)) for ps in split]
        for part in [p for p in self.fresh if len(p) > CACHED_LENGTH]:
            del self.known[part]
        return out

    def decode(self, ids: bytes) -> str:
        """The tokens' names with a space between, special ones included."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _encoder(spark: SparkSession, tokenizer_file: str) -> Callable[[], WordEncoder]:
    """Prepare the tables once and hand them to tasks ready for use."""
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(vars(WordEncoder(f.read())))

    def load() -> WordEncoder:
        encoder = object.__new__(WordEncoder)
        vars(encoder).update(shared.value)
        encoder.known, encoder.words = {"": b""}, dict(encoder.special_words)
        return encoder

    return load


def encode_documents(
    documents: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = False
) -> DataFrame:
    """Token ids of every document: its id and ``ids`` (4 bytes each, little-endian).

    With ``decode``, ``decoded`` holds the text that the ids give back.  Null and
    empty texts have no tokens.  Special tokens written out in a text become
    their ids, as usual for such files.
    """
    encoder = _encoder(documents.sparkSession, tokenizer_file)
    id_type = documents.schema[id_col].dataType.simpleString()

    def run(batches):
        words = encoder()
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                ids = words.encode(part.column("text").to_pylist())
                out = [part.column("id"), pa.array(ids, pa.binary())]
                if decode:
                    out.append(pa.array(map(words.decode, ids), pa.string()))
                yield pa.RecordBatch.from_arrays(out, names=[id_col, "ids", "decoded"][: len(out)])

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"{id_col} {id_type}, ids binary" + ", decoded string" * decode)


def encoding_digest(encoded: DataFrame) -> DataFrame:
    """Count and SHA-256 of the ids and of the decoded text of each document."""
    return encoded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
