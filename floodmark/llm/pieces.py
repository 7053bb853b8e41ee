"""Pre-tokenize texts into the pieces that byte-level BPE encodes independently."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from floodmark.llm.arrays import binary_array, flatten_bytes

# The pre-tokenization regex used to build the public 50k rank files, and its contraction suffixes.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the matches of `SPLIT_PATTERN` in valid UTF-8 texts, and each text's offset into them.

    Match boundaries depend only on a few neighbouring characters, so finding them is vectorized.
    This is several times faster than regex matching, which creates a Python string for every piece.
    """
    data, text_offsets = flatten_bytes(texts)
    byte_classes = _classify_bytes(data)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_start = is_text_boundary.copy()
    is_start[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last character of non-trailing whitespace. A space prefixes the next piece.
    last_space_pos = np.flatnonzero(
        (byte_classes == _SPACE) & is_start[1:] & ~is_text_boundary[1:]
    )
    is_start[last_space_pos + 1] = data[last_space_pos] != ord(" ")
    while (is_continuation_byte := data[last_space_pos] >> 6 == 0b10).any():
        last_space_pos -= is_continuation_byte
    is_start[last_space_pos] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for contraction in CONTRACTIONS:
        match_starts = apostrophes
        for offset in range(1, len(contraction)):
            match_starts = match_starts[~is_text_boundary[match_starts + offset]]
            match_starts = match_starts[
                data[match_starts + offset] == contraction[offset]
            ]
        is_start[match_starts + 1], is_start[match_starts + len(contraction)] = (
            False,
            True,
        )

    starts = np.flatnonzero(is_start)
    return binary_array(data, starts), np.searchsorted(starts, text_offsets)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each byte with the class of its UTF-8 character: letter, number, space or other."""

    def masks_to_classes(*class_masks: pa.Array) -> np.ndarray:
        conditions = [mask.to_numpy(zero_copy_only=False) for mask in class_masks]
        return np.select(conditions, [_LETTER, _NUMBER, _SPACE], _OTHER).astype(
            np.uint8
        )

    ascii_chars = pa.array(map(chr, range(128)))
    ascii_classes = masks_to_classes(
        pc.ascii_is_alpha(ascii_chars),
        pc.ascii_is_decimal(ascii_chars),
        pc.ascii_is_space(ascii_chars),
    )
    byte_classes = ascii_classes.take(data, mode="clip")

    non_ascii_pos = np.flatnonzero(data >= 0x80)
    char_offsets = np.append(
        np.flatnonzero(data[non_ascii_pos] >= 0xC0), len(non_ascii_pos)
    )
    non_ascii = binary_array(data[non_ascii_pos], char_offsets).cast(pa.string())
    char_classes = masks_to_classes(
        pc.utf8_is_alpha(non_ascii),
        pc.utf8_is_numeric(non_ascii),
        pc.utf8_is_space(non_ascii),
    )
    byte_classes[non_ascii_pos] = np.repeat(char_classes, np.diff(char_offsets))
    return byte_classes
