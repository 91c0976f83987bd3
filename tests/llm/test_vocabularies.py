import numpy as np
import pyarrow as pa
import pytest

from tillstream.llm import vocabularies


@pytest.mark.parametrize(
    ("memory_bytes", "encoded"), [(1 << 20, "ab c d"), (0, "ab c c d ab d")]
)
def test_cached_words_are_not_reencoded(monkeypatch, memory_bytes, encoded):
    cache_misses = []

    def encode_as_bytes(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    monkeypatch.setattr(vocabularies, "MEMORY_BYTES", memory_bytes)
    encoder = vocabularies.WordEncoder(encode_as_bytes)
    for words in (["ab", "c", "ab"], [], ["c", "d", "ab"], ["d"]):
        ids = encoder(pa.array(words, pa.large_string()), np.array([0, 0, len(words)]))
        assert ids.to_pylist() == [[], list("".join(words).encode())]
    assert cache_misses == encoded.split()
