"""Statistics of whole texts that classifiers take as features."""

from __future__ import annotations

import numpy as np

_BYTES = np.arange(256)
_CLASSES = {
    "capitals": (_BYTES >= 65) & (_BYTES <= 90),
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "spaces": (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)),
    "line_ends": _BYTES == 10,
    "sentence_marks": np.isin(_BYTES, list(b".,;:?'\"-()")),
    "exclamations": _BYTES == 33,
    "symbols": np.isin(_BYTES, list(b"#$%&*+/<=>@[\\]^_`{|}~")),
    "beyond_ascii": _BYTES >= 128,
}
_MEMBERS = np.stack(list(_CLASSES.values()), axis=1).astype(np.float64)
NAMES = (
    *_CLASSES,
    "log_bytes",
    "log_words",
    "word_length",
    "distinct_words",
    "repeated_lines",
    "longest_word",
    "byte_entropy",
)


def statistics(texts: list[str | None]) -> np.ndarray:
    """One row of finite numbers, named by ``NAMES``, for each text; null counts as empty.

    The first ones are shares of the text's bytes.
    """
    out = np.zeros((len(texts), len(NAMES)))
    for row, text in zip(out, texts):
        if not text:
            continue
        data = text.encode()
        count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
        words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
        share = count / len(data)
        row[: len(_CLASSES)] = share @ _MEMBERS
        row[len(_CLASSES) :] = (
            np.log1p(len(data)),
            np.log1p(len(words)),
            len(data) / (len(words) + 1),
            len(set(words)) / max(1, len(words)),
            1 - len(set(lines)) / max(1, len(lines)),
            np.log1p(max(map(len, words), default=0)),
            -(share[count > 0] * np.log2(share[count > 0])).sum(),
        )
    return out
