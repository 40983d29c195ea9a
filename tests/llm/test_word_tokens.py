"""Token ids of single words."""

import numpy as np
import pyarrow as pa

from keyline.llm import word_tokens


def test_new_words_are_encoded_many_at_a_time(monkeypatch):
    texts, model = [], word_tokens.read_model()
    real = word_tokens.Tokenizer.from_str(model)

    class Counting:
        from_str = classmethod(lambda cls, _: cls())
        encode = staticmethod(real.encode)

        def encode_batch_fast(self, batch, **options):
            texts.extend(batch)
            return real.encode_batch_fast(batch, **options)

    monkeypatch.setattr(word_tokens, "Tokenizer", Counting)
    words = [f"w{i}x" for i in range(1000)] + ["a|b", "|", "||", "\u0301e", "\t"]  # made up, some with the mark
    found = b"".join(word_tokens.WordEncoder(model)(pa.array([" ".join(words)])))
    assert found == np.array([i for w in words for i in real.encode(w, add_special_tokens=False).ids], "<u4").tobytes()
    assert len(texts) < 100
