"""Words that a process meets for the first time reach the tokenizer in bounded lots."""

from __future__ import annotations

import pyarrow as pa
from tokenizers import Tokenizer

from vigilo.llm import tokens
from vigilo.llm.jobs import tokenizer_file


def test_new_words_are_encoded_in_lots(monkeypatch):
    # Words invented for the test: more than two lots of them.
    text = " ".join(f"wo{k}rd" if k % 2 else "ab" + "".join(chr(97 + int(d)) for d in str(k)) for k in range(2 * tokens.LOT + 9))
    encoder, lots = tokens.WordEncoder(tokenizer_file()), []
    fresh = encoder.fresh
    monkeypatch.setattr(encoder, "fresh", lambda words: lots.append(len(words)) or fresh(words))
    ids, starts = encoder.encode(pa.array([text, "", text]), 1)
    want = [*Tokenizer.from_file(tokenizer_file()).encode(text, add_special_tokens=False).ids, 1]
    assert ids.tolist() == [*want, 1, *want] and starts.tolist() == [0, len(want), len(want) + 1, 2 * len(want) + 1]
    assert len(lots) > 2 and max(lots) <= tokens.LOT
