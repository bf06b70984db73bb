"""Column expressions that normalise names and headers, convert slugs to titles, and tokenise rules text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Python treats as whitespace; the highest is the ideographic space, U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
# Bodies of Java character classes. Java's own \w and \s are ASCII only.
WORD_CLASS = r"\p{L}\p{N}_"
SPACE_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"
ASCII_SPACE = "".join(filter(str.isascii, WHITE_SPACE))
# ASCII characters that are neither word characters nor whitespace.
ASCII_PUNCTUATION_PATTERN = "[{}]".format(
    "".join(
        rf"\x{code:02x}"
        for code in range(128)
        if not chr(code).isalnum() and chr(code) not in f"_{ASCII_SPACE}"
    )
)
TERM_PATTERN = f"[{WORD_CLASS}]{{2,}}+"
WIDE_SEPARATOR_PATTERN = rf"[\x80-\x{{10FFFF}}&&[^{WORD_CLASS}]]"
# Matches ASCII text plus typographic spaces, dashes, quotes, box-drawing lines, bullets and stars, all of which are
# caseless non-word characters. Java has a fast loop for greedy classes but not possessive ones, hence the atomic groups.
TYPESET_ASCII_PATTERN = (
    r"\A(?>[\x00-\x7F]*)(?:[\x{2000}-\x{203F}\x{2500}-\x{26FF}](?>[\x00-\x7F]*))*+\z"
)


def strip(text: Column | str) -> Column:
    """Trim Unicode whitespace; Spark's ``trim`` only removes plain spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def name_key(name: Column | str) -> Column:
    """Normalise a name into a join key by removing punctuation, trimming and lowercasing.

    Inner whitespace is preserved, so the key for ``A & B`` has two spaces and the key for ``A-B`` has none.
    ASCII names take a fast path that produces the same key without the slow Unicode character classes.
    """
    ascii_key = F.btrim(
        F.regexp_replace(name, ASCII_PUNCTUATION_PATTERN, ""), F.lit(ASCII_SPACE)
    )
    unicode_key = strip(F.regexp_replace(name, f"[^{WORD_CLASS}{SPACE_CLASS}]+", ""))
    return F.lower(
        F.when(F.length(name) == F.octet_length(name), ascii_key).otherwise(unicode_key)
    )


def normalize_header(cell: Column | str) -> Column:
    """Convert a CSV header cell to snake case: `` NAME `` becomes ``name`` and ``Price ($)`` becomes ``price_``."""
    return F.lower(F.regexp_replace(strip(cell), f"[^{WORD_CLASS}]+", "_"))


def slug_to_title(slug: Column | str, game_suffix: str = "") -> Column:
    """Format a slug as a set name, capitalising every run of letters (``25th`` becomes ``25Th``)."""
    spaced = F.translate(F.replace(slug, F.lit(game_suffix)), "-", " ")
    runs = F.regexp_extract_all(spaced, F.lit(r"\p{L}+|\P{L}+"), 0)

    def capitalize(run: Column) -> Column:
        capitalized = F.concat(
            F.upper(F.left(run, F.lit(1))), F.lower(F.substr(run, F.lit(2)))
        )
        return F.when(run.rlike(r"^\p{L}"), capitalized).otherwise(run)

    return F.array_join(F.transform(runs, capitalize), "")


def text_or_default(text: Column, default: str = "") -> Column:
    """Cast a column to string, replacing nulls with ``default``."""
    return F.coalesce(text.cast("string"), F.lit(default))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column | str) -> Column:
    """Tokenise text into lowercase words of two or more characters."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def spaced_words(text: Column | str) -> Column:
    """Normalise text so that a byte-level tokeniser can extract its ``words``.

    The only non-ASCII characters in the result are typographic marks and lowercased word characters. Text that is
    ASCII apart from those marks is returned unchanged, avoiding slow Unicode case mapping and character classes.
    """
    text = F.col(text) if isinstance(text, str) else text
    normalized = F.regexp_replace(F.lower(text), WIDE_SEPARATOR_PATTERN, " ")
    return F.when(text.rlike(TYPESET_ASCII_PATTERN), text).otherwise(normalized)


def terms(text: Column | str) -> Column:
    """Return the unigrams from ``words``, followed by their bigrams."""

    def append_bigrams(tokens: Column) -> Column:
        next_tokens = F.slice(tokens, 2, F.size(tokens))
        return F.concat(
            tokens,
            F.transform(
                next_tokens, lambda word, i: F.concat_ws(" ", F.get(tokens, i), word)
            ),
        )

    return _let(words(text), append_bigrams)


def term_counts(text: Column | str) -> Column:
    """Count each distinct term in a text, returning ``array<struct<term, term_count>>`` in code point order."""

    def run_length_encode(sorted_terms: Column) -> Column:
        nullable_run_ends = F.transform(
            sorted_terms,
            lambda term, i: F.when(~term.eqNullSafe(F.get(sorted_terms, i + 1)), i),
        )
        return _let(
            F.array_compact(nullable_run_ends),
            lambda run_ends: F.transform(
                run_ends,
                lambda end, run_index: F.struct(
                    F.get(sorted_terms, end).alias("term"),
                    (end - F.coalesce(F.get(run_ends, run_index - 1), F.lit(-1))).alias(
                        "term_count"
                    ),
                ),
            ),
        )

    return _let(F.sort_array(terms(text)), run_length_encode)
