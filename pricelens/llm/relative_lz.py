"""Relative Lempel-Ziv parsing of a sequence of words against one reference block.

See Kuruppu, Puglisi and Zobel, "Relative Lempel-Ziv compression of genomes" (2010).
"""

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import count, repeat


class ReferenceBlock:
    """A short word sequence indexed by its sorted suffixes. Each word is encoded as one character."""

    def __init__(self, words: Sequence[bytes]):
        self._letters = dict(zip(words, map(chr, count(1))))
        encoded = self._coded(words)
        self._suffixes = sorted([encoded[start:] for start in range(len(encoded))])

    def _coded(self, words: Sequence[bytes]) -> str:
        return "".join(map(self._letters.get, words, repeat("\0")))

    def _longest_match(self, encoded: str) -> int:
        """Return the length of the longest prefix found in the block. Only the two adjacent suffixes need checking."""
        index = bisect_left(self._suffixes, encoded)
        prev_suffix = self._suffixes[index - 1]
        next_suffix = self._suffixes[index % len(self._suffixes)]

        def is_prefix_missing(length: int) -> bool:
            prefix = encoded[:length]
            return not (
                prev_suffix.startswith(prefix) or next_suffix.startswith(prefix)
            )

        return bisect_left(range(1, len(encoded) + 1), True, key=is_prefix_missing)

    def duplicate_spans(
        self, words: Sequence[bytes], width: int
    ) -> Iterator[tuple[int, int]]:
        """Yield half-open spans covering exactly the n-grams of ``width`` words that also occur in the block.

        Words missing from the block are literals. Segments between literals are parsed greedily by longest match,
        and factors of at least ``width`` words are duplicates. A greedy factor can end in the middle of another
        match, so n-grams that cross a factor boundary are also checked.
        """
        for segment in re.finditer(f"[^\0]{{{width},}}", self._coded(words)):
            encoded = segment.group()
            offset = segment.start()
            start = 0
            last_start = len(encoded) - width
            while start <= last_start:
                end = start + self._longest_match(encoded[start:])
                if end - start >= width:
                    yield offset + start, offset + end
                for ngram_start in range(
                    max(start, end - width) + 1, min(end, last_start + 1)
                ):
                    if (
                        self._longest_match(encoded[ngram_start : ngram_start + width])
                        == width
                    ):
                        yield offset + ngram_start, offset + ngram_start + width
                start = end
