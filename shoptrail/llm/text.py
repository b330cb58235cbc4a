"""Word and sentence segmentation."""

import re

# Non-ASCII bytes count as word characters once Latin-1, General Punctuation and CJK spaces and punctuation are removed.
_WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_WIDE_PUNCTUATION = re.compile(
    r"[\u0080-\u00bf\u2000-\u206f\u3000-\u3003\u3008-\u301f\uff01-\uff0f\uff1a-\uff1f]"
)
_SENTENCE_END = re.compile(r"""[.!?…]["'”’»)\]]*\s+|[。！？\n]\s*""")


def split_words(text: str) -> list[bytes]:
    """Split text into lowercase UTF-8 words, dropping whitespace and punctuation."""
    cleaned = text if text.isascii() else _WIDE_PUNCTUATION.sub(" ", text)
    return cleaned.lower().encode().translate(_WORD_BYTES).split()


def sentences(text: str) -> list[str]:
    """Split text into sentences, keeping trailing whitespace. Newlines also end a sentence; blank text has none."""
    content_start = len(text) - len(text.lstrip())
    if content_start == len(text):
        return []
    boundaries = [
        0,
        *(match.end() for match in _SENTENCE_END.finditer(text, content_start)),
        len(text),
    ]
    return [
        text[start:end] for start, end in zip(boundaries, boundaries[1:]) if start < end
    ]
