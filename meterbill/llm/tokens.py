"""Token ids of whole texts, by a public tokenizer's vocabulary file."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
# Words whose ids a worker remembers; the frequent ones are seen first.
REMEMBERED_WORDS = 1_000_000
_GAP = re.compile(r"\s\s")


def default_tokenizer() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class Encoder:
    """Encodes texts as little-endian 32-bit ids, each text followed by the end id.

    The vocabulary's split pattern never joins text across a single space between
    two other characters, so such texts are encoded word by word and frequent
    words only once.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.end = np.array([END_ID], "<u4").tobytes()

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, text: str | None) -> bytes:
        if not text:
            return self.end
        if _GAP.search(text):
            return self._ids([text])[0] + self.end
        words = text.replace(" ", "\0 ").split("\0") if "\0" not in text else [text]
        new = list({word for word in words if word not in self.known})
        fresh = dict(zip(new, self._ids(new), strict=True)) if new else {}
        if len(self.known) < REMEMBERED_WORDS:
            self.known |= fresh
            return b"".join(map(self.known.__getitem__, words)) + self.end
        return b"".join([self.known.get(word) or fresh.get(word, b"") for word in words]) + self.end


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder per worker process."""
    return Encoder(path)
