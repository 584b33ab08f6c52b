"""Token ids of whole texts, for tokenizers that drop white space."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


# Distinct words whose ids a worker remembers at most; beyond that it starts afresh.
REMEMBERED_WORDS = 1 << 20
_PUNCTUATION = ".,;:!?*$%&#"
_LOADED: dict[str, TokenIds] = {}


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's text, to send along with the tasks. The default is word_bpe_49k.json in the
    folder that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def token_ids(model: str) -> TokenIds:
    """The encoder for a tokenizer file's text, loaded once in each worker."""
    if model not in _LOADED:
        _LOADED.clear()
        _LOADED[model] = TokenIds(model)
    return _LOADED[model]


class TokenIds:
    """Encodes each distinct word once with the tokenizers library, and texts by looking their words up.

    This equals encoding whole texts because the tokenizer treats white space as a border and then
    drops it, which is checked on loading."""

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.known: dict[str, bytes] = {}
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        if ids("Some words,\n here") != [i for w in ("Some", "words,", "here") for i in ids(w)]:
            raise ValueError("this tokenizer does not drop white space")
        # Where a word in lower case and its punctuation are encoded apart, the model's own merges can
        # be applied to plain words directly, which skips the costly normalisation of each string.
        self.plain = ids("Wordily,") == [t.id for w in ("wordily", ",") for t in self.tokenizer.model.tokenize(w)]

    def _learn(self, words: list[str]) -> None:
        if len(self.known) + len(words) > REMEMBERED_WORDS:
            self.known.clear()
        rest, merged = [], self.tokenizer.model.tokenize
        tails: dict[str, bytes] = {"": b""}
        for word in words:
            stem = word.rstrip(_PUNCTUATION)
            if not (self.plain and stem.isascii() and stem.isalpha()):
                rest.append(word)
                continue
            if (tail := word[len(stem):]) not in tails:
                tails[tail] = np.array(self.tokenizer.encode(tail, add_special_tokens=False).ids, "<u4").tobytes()
            self.known[word] = np.array([t.id for t in merged(stem.lower())], "<u4").tobytes() + tails[tail]
        for word, encoded in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False), strict=True):
            self.known[word] = np.array(encoded.ids, "<u4").tobytes()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids with `end_id` after each text, and where each text begins in them; null is empty."""
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if new := [w for w in distinct if w not in self.known]:
            self._learn(new)
            if not all(w in self.known for w in distinct):  # the memory was cleared
                self._learn([w for w in distinct if w not in self.known])
        parts = [self.known[w] for w in distinct]
        size = np.array([len(p) // 4 for p in parts] + [1], np.int64)
        flat = np.frombuffer(b"".join([*parts, np.array([end_id], "<u4").tobytes()]), "<u4")
        # The end of a text is one more word, after the text's last.
        codes = words.indices.to_numpy(zero_copy_only=False)
        edges = split.offsets.to_numpy()
        edges = edges - edges[0]
        codes = np.insert(codes, edges[1:], len(distinct))
        edges = edges + np.arange(len(edges))
        begin = (np.cumsum(size) - size)[codes]
        length = size[codes]
        ends = np.cumsum(length)
        at = np.repeat(begin - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)
        return flat[at], np.concatenate([[0], ends])[edges]
