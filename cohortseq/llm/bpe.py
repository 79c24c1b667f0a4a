"""BPE encoding and decoding of whole texts with reuse of content-defined chunks.

A rolling hash of the last bytes cuts texts into chunks, so passages that
documents share are cut alike wherever they stand.  A chunk that was met before
isn't encoded again, nor is a word within a new one.  A cut may split a word: the
text from the last white space before a join to the next one after it is encoded
anew, as both sides agree with the whole text's encoding from there on.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortseq.llm import words
from cohortseq.llm.packing import byte_symbols

#: Bytes under the rolling hash; mean bytes in a chunk, a power of two.
WINDOW, CHUNK = 16, 512
#: Words and chunks that are remembered at most; a full memory starts anew.
WORDS, CHUNKS = 400_000, 20_000
_GAP, _LAST_GAP = re.compile(rb"\s"), re.compile(rb"(?s)\s(?=\S*\Z)")


def cuts(texts: words.Texts) -> np.ndarray:
    """Byte places where the hash of the ``WINDOW`` bytes before them ends in zeros."""
    at = np.arange(WINDOW, len(texts.data))
    return at[texts.hashes(at - WINDOW, at) % np.uint64(CHUNK) == 0] if len(at) else at


#: ASCII punctuation without apostrophes between a letter and white space, which the splitter sets apart; and words of letters that the normaliser only puts in lower case.
_STOPS = re.compile(rb"(?<=[A-Za-z])([!-&(-/:-@[-`{-~]+)(?=\s)"), re.compile(rb"(?<=\xc3[\x9f-\xb6\xb8-\xbf])([!-&(-/:-@[-`{-~]+)(?=\s)")
#: A capital before a non-ASCII character, which may be a combining mark, and any other capital.
_MARKED, _CAPITAL = re.compile(rb"[A-Z][\x80-\xff]"), re.compile(rb"[A-Z](?![\x80-\xff])")
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


class Encoder:
    """Encodes and decodes with the tokenizers file at ``path``, a BPE vocabulary of lower-case words with word ends.

    White space has to be a border for its normaliser and its splitter.  The model has
    no decoder of its own, so decoding joins its tokens by blanks.  Words of plain
    letters are merged by tiktoken, with the byte 255 as word end: no text contains it.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on each core
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        byte_of, end = byte_symbols(), "</w>"
        ranks = {
            bytes(byte_of[c] for c in t.removesuffix(end)) + b"\xff" * t.endswith(end): i
            for t, i in vocabulary.items()
            if i not in self.tokenizer.get_added_tokens_decoder() and t != "ÿ"
        }
        ranks[b"\xff"] = len(vocabulary)
        self.merge = tiktoken.Encoding("words", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})._encode_single_piece
        self.token = {i: t for t, i in vocabulary.items()}
        self.words: dict[bytes, tuple[int, str, str] | None] = {}
        self.chunks: dict[bytes, tuple[bytes, tuple[int, str, str] | None, bytes, bool]] = {}

    def learn(self, word: bytes) -> tuple[int, str, str] | None:
        """Encode and decode a word, and remember it."""
        text = word.decode()
        if _LETTERS.fullmatch(text):
            ids = self.merge(text.lower().encode() + b"\xff")
            tokens = map(self.token.__getitem__, ids)
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            tokens = map(self.tokenizer.id_to_token, ids)
        if len(self.words) >= WORDS:
            self.words.clear()
        self.words[word] = known = (len(ids), " ".join(map(str, ids)), " ".join(tokens)) if ids else None
        return known

    def joined(self, text: bytes) -> tuple[int, str, str] | None:
        """The encoding of text between white space."""
        if b"<|" not in text:  # else it may hold a special token, whose case matters
            # The normaliser composes characters first, and a capital may compose with a mark otherwise than its small letter.
            text = _CAPITAL.sub(lambda m: m[0].lower(), text) if _MARKED.search(text) else text.lower()
        for stop in _STOPS:
            text = stop.sub(rb" \1", text)
        get, learn = self.words.get, self.learn
        parts = [get(w) or learn(w) for w in text.split()]
        if None in parts:
            parts = [p for p in parts if p]
        if not parts:
            return None
        n, ids, tokens = zip(*parts)
        return sum(n), " ".join(ids), " ".join(tokens)

    def chunk(self, text: bytes) -> tuple[bytes, tuple[int, str, str] | None, bytes, bool]:
        """(word begun before the chunk, encoding of its own words, word that goes on after it, whether it holds white space)."""
        known = self.chunks.get(text)
        if known is None:
            first, last = _GAP.search(text), _LAST_GAP.search(text)
            known = (text[: first.start()], self.joined(text[first.start() : last.end()]), text[last.end() :], True) if first else (text, None, b"", False)
            if len(self.chunks) >= CHUNKS:
                self.chunks.clear()
            self.chunks[text] = known
        return known

    def encode(self, pieces: list[bytes]) -> tuple[int, str, str]:
        """(number of ids, ids, decoded text) of the text that these chunks make up."""
        parts, open_word = [], []
        for piece in pieces:
            head, inner, tail, spaced = self.chunk(piece)
            open_word.append(head)
            if spaced:
                word = b"".join(open_word)
                parts += [self.joined(word) if word else None, inner]
                open_word = [tail]
        word = b"".join(open_word)
        parts = [p for p in (*parts, self.joined(word) if word else None) if p]
        return sum(p[0] for p in parts), " ".join(p[1] for p in parts), " ".join(p[2] for p in parts)


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder for each Python worker, which later tasks go on using."""
    return Encoder(path)


def encoded(docs: DataFrame, tokenizer: str, key: str = "doc_id") -> DataFrame:
    """(key, n_tokens, ids, ids_sha256, decoded, decoded_sha256) of every whole text.

    ``ids`` are the decimal ids, joined by blanks.  A null text counts as empty; an
    empty text has no ids and decodes to an empty text.  Texts are encoded where they
    lie: only their own partition's chunks are reused, and no text is moved.
    """
    kind = docs.schema[key].dataType.simpleString()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        for b in words.slices(batches):
            texts = words.Texts(b.column("text"))
            places = cuts(texts)
            places = places[(texts.data[places] & 0xC0) != 0x80]
            data, rows = texts.data.tobytes(), []
            for start, end in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist()):
                inner = places[np.searchsorted(places, start + WINDOW) : np.searchsorted(places, end)].tolist()
                rows.append(own.encode([data[i:j] for i, j in zip([start, *inner], [*inner, end]) if i < j]))
            n, ids, decoded = zip(*rows)
            columns = [b.column(0), pa.array(n, pa.int64()), pa.array(ids), pa.array(map(digest, ids)), pa.array(decoded), pa.array(map(digest, decoded))]
            yield pa.record_batch(columns, ["key", "n_tokens", "ids", "ids_sha256", "decoded", "decoded_sha256"])

    out = docs.select(key, "text").mapInArrow(run, f"key {kind}, n_tokens long, ids string, ids_sha256 string, decoded string, decoded_sha256 string")
    return out.withColumnRenamed("key", key)
