"""Fingerprints of texts and their halves."""

import random

from chartaudit.llm.fingerprints import fingerprint, likeness


def test_a_text_is_like_its_first_half():
    draw = random.Random(2)
    for length in range(2000, 12000, 50):
        text = draw.randbytes(length)
        assert likeness(fingerprint(text), fingerprint(text[:length // 2] + b"end")) > 0.3, length
