"""Detect secrets by measuring compressibility with a Zstandard dictionary.

Names, words and placeholders resemble their context or common source code identifiers, so they
add few bytes to the compressed output. Randomly generated secrets resemble neither.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.llm.frames import body, with_arrow_columns

# Rules whose matches are reported regardless of novelty. Each entry is (regex, capture group of
# the secret, minimum length of that group).
BASE_RULES = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
NOVEL_KIND = "novel"

# A credential keyword or a URL username marks the rest of the line as sensitive.
_SENSITIVE_KEYWORD_PATTERN = (
    r"(?i:pass(?:word|wd|phrase)|pwd|secret|token|key|auth(?:orization|\b|_)|bearer|credential"
    r"|cookie|session|signature|private|://[a-z0-9_.-]{1,64}:)"
)
# A sensitive line can open a multiline block: an ASCII-armoured key, a triple-quoted string, or a
# value on continuation lines.
_ARMOUR_HEADER_PATTERN = re.compile(r"\bBEGIN [A-Z0-9 ]{0,40}(?:KEY|SIGNATURE)")
_ARMOUR_BODY_PATTERN = re.compile(
    r"(?:\n(?![^\n]*\bEND [A-Z0-9 ]{0,40}(?:KEY|SIGNATURE))[^\n]*+)*+"
)
_TRIPLE_QUOTES = ('"' * 3, "'" * 3)
_CONTINUATION_SUFFIXES = (
    ":",
    "=",
    "(",
    "[",
    "{",
    "\\",
    "|",
    "|-",
    "|+",
    ">",
    ">-",
    ">+",
)
_NEXT_LINE_PATTERN = re.compile(r"(?:\n([^\S\n]*+))++([^\n]++)")

# Each pattern captures a candidate in the "value" group. Patterns that allow symbols run first:
# assigned strings, other quoted strings, URL passwords, unquoted assignments and dotted values.
_FULL_VALUE_PATTERNS = [
    re.compile(pattern, re.ASCII)
    for pattern in (
        r"""[:=][ \t]*+(["'`])(?P<value>(?:\\.|(?!\1).){12,}+)\1""",
        r"""(?<!\w)(["'`])(?P<value>[^\s"'`]{12,}+)\1(?!\w)""",
        r"(?<=:)(?P<value>[^\s:@/]{12,}+)@",
        r"""[:=][ \t]*+(?P<value>[^\s"'`()\[\]{}<>,;]{12,}+)""",
        r"(?<![\w+/@-])(?P<value>[\w+/-]++(?:\.[\w+/-]++)++)",
    )
]
_BARE_TOKEN_PATTERN = re.compile(r"(?<![\w+/-])(?P<value>[\w+/-]{12,}+)", re.ASCII)
_MIN_SECRET_LENGTH = 12

# Identifiers and placeholders that commonly appear in place of a secret.
COMMON_IDENTIFIERS = (
    "your_api_key_here YOUR_API_KEY_HERE your-secret-token-here change_me_please placeholder "
    "example_password default_value environment_variable configuration settings undefined "
    "access_token ACCESS_TOKEN accessToken refresh_token REFRESH_TOKEN refreshToken "
    "client_secret CLIENT_SECRET clientSecret secret_access_key SECRET_ACCESS_KEY "
    "private_key_path PRIVATE_KEY privateKey public_key database_password DATABASE_PASSWORD "
    "authentication authorization credentials connection_string application/json "
    "getPassword getProperty request_headers session_identifier encryption"
)
_COMPOUND_IDENTIFIER_PATTERN = (
    r"\b[A-Za-z][a-z]*+(?:[A-Z][a-z]{2,}+|[A-Z]*+_[A-Za-z]{2,}+)++\b"
)
_MAX_IDENTIFIER_LENGTH = 64

_FINDINGS_SCHEMA = (
    "findings array<struct<kind string, start long, end long, novelty double>>"
)


class Finding(NamedTuple):
    """A secret's code point span (end exclusive) and marginal compressed bytes per character."""

    kind: str
    start: int
    end: int
    novelty: float


def build_identifier_dictionary(docs: DataFrame, size: int = 2000) -> bytes:
    """Build a compression dictionary from corpus identifiers and ``COMMON_IDENTIFIERS``.

    Selects the top ``size`` compound identifiers by document frequency. Only identifiers made of
    whole words qualify, so a secret copied into many documents still scores as novel.
    """
    identifiers = F.regexp_extract_all(body(), F.lit(_COMPOUND_IDENTIFIER_PATTERN), 0)
    top_identifiers = (
        docs.select(F.explode(F.array_distinct(identifiers)).alias("name"))
        .where(F.length("name") <= _MAX_IDENTIFIER_LENGTH)
        .groupBy("name")
        .count()
        .where(F.col("count") > 1)
        .orderBy(F.desc("count"), "name")
        .limit(size)
    )
    return " ".join(
        [*(row.name for row in top_identifiers.collect()), COMMON_IDENTIFIERS]
    ).encode()


def scan_secrets(
    docs: DataFrame,
    dictionary: bytes | None = None,
    min_novelty: float = 0.7,
    context_chars: int = 512,
) -> DataFrame:
    """Add ``findings``: each secret's kind, start, end and novelty, sorted by start, then kind.

    Novelty is the number of compressed bytes per character that a string adds to its context
    (``context_chars`` on each side), using ``dictionary`` (built from ``docs`` by default).
    Strings of 12 or more characters that score at least ``min_novelty`` are reported as ``novel``
    if they follow a sensitive keyword on the same line or in the block that line opens. Quoted,
    assigned and dotted values are scored whole, then by part if the whole value is not novel.
    ``BASE_RULES`` matches (leftmost and non-overlapping per kind) are always reported. A novel
    value may overlap them only if it contains symbols and extends beyond them.

    Each row is scanned independently and in full, in time linear in its length. Null or empty text
    has no findings, ids are ignored, and duplicate rows get identical results.
    Empty input returns an empty DataFrame. Existing columns are kept unless named ``findings``.
    """
    dictionary = build_identifier_dictionary(docs) if dictionary is None else dictionary
    prefilter = "|".join(
        [
            _SENSITIVE_KEYWORD_PATTERN,
            *(pattern for pattern, _, _ in BASE_RULES.values()),
        ]
    )

    def scan_batch(texts: pa.Array):
        scanner = _SecretScanner(dictionary, min_novelty, context_chars)
        findings = [[]] * len(texts)
        for row in np.flatnonzero(pc.match_substring_regex(texts, prefilter)).tolist():
            findings[row] = scanner.findings(texts[row].as_py())
        return [findings]

    return with_arrow_columns(
        docs, _FINDINGS_SCHEMA, scan_batch, body(), block_bytes=None
    )


class _SecretScanner:
    def __init__(self, dictionary: bytes, min_novelty: float, context_chars: int):
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionary, zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compressor = zstandard.ZstdCompressor(
            16, zstd_dict, write_content_size=False
        )
        self._min_novelty = min_novelty
        self._context_chars = context_chars

    def findings(self, text: str) -> list[Finding]:
        results = [
            Finding(kind, *match.span(), self._novelty(text, *match.span(group)))
            for kind, (pattern, group, min_length) in BASE_RULES.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[group]) >= min_length
        ]
        rule_mask = bytearray(len(text))
        novel_mask = bytearray(len(text))
        for _, start, end, _ in results:
            rule_mask[start:end] = b"\1" * (end - start)
        candidates = [
            (start, end)
            for start, end, is_bare_token in _find_secret_candidates(text)
            if not (
                any(rule_mask[start:end])
                if is_bare_token
                else all(rule_mask[start:end])
            )
        ]
        # Adjacent secrets, such as the lines of a key, share an alphabet and lower each other's
        # scores. Rescore the remaining candidates with novel findings excluded from the context.
        for exclude_mask in (None, novel_mask):
            for start, end in candidates:
                if not any(novel_mask[start:end]):
                    novelty = self._novelty(text, start, end, exclude_mask)
                    if novelty >= self._min_novelty:
                        results.append(Finding(NOVEL_KIND, start, end, novelty))
                        novel_mask[start:end] = b"\1" * (end - start)
            if 1 not in novel_mask:
                break
        return sorted(results, key=lambda finding: finding.start)

    def _novelty(
        self, text: str, start: int, end: int, exclude_mask: bytearray | None = None
    ) -> float:
        """Score a span, removing its copies from the context so repeated secrets are detected."""
        value = text[start:end]
        context_chars = self._context_chars
        before = slice(max(0, start - context_chars), start)
        after = slice(end, end + context_chars)
        context_text = text[before] + text[after]
        if exclude_mask:
            mask = exclude_mask[before] + exclude_mask[after]
            context_text = "".join(
                char for char, masked in zip(context_text, mask) if not masked
            )
        context = context_text.replace(value, "").encode()
        compress = self._compressor.compress
        return (len(compress(context + value.encode())) - len(compress(context))) / len(
            value
        )


def _find_secret_candidates(text: str) -> Iterator[tuple[int, int, bool]]:
    """Yield ``(start, end, is_bare_token)`` per candidate, with full values before their parts.

    Skips single plain words and full values that consist only of plain words.
    """
    for region in _find_sensitive_regions(text):
        for pattern in _FULL_VALUE_PATTERNS:
            for match in pattern.finditer(text, *region):
                value = match["value"]
                is_plain = all(map(_is_plain_word, re.findall(r"[^\s.,_/-]+", value)))
                if (
                    len(value) >= _MIN_SECRET_LENGTH
                    and not is_plain
                    and not _BARE_TOKEN_PATTERN.fullmatch(value)
                ):
                    yield *match.span("value"), False
        for match in _BARE_TOKEN_PATTERN.finditer(text, *region):
            if not _is_plain_word(match["value"]):
                yield *match.span("value"), True


def _is_plain_word(value: str) -> bool:
    return value.isalpha() and (value.islower() or value.istitle() or value.isupper())


def _find_sensitive_regions(text: str) -> Iterator[tuple[int, int]]:
    """Yield disjoint spans, each from a sensitive keyword to the end of its line or block."""
    start = end = line_end = 0
    for match in re.finditer(_SENSITIVE_KEYWORD_PATTERN, text, re.ASCII):
        if match.start() < line_end:
            continue
        line_start = text.rfind("\n", 0, match.start()) + 1
        line_end = _find_line_end(text, match.end())
        if match.start() >= end:
            if end:
                yield start, end
            start = match.end()
        # Lines inside a block are already covered, but its last line may open another block.
        if line_end >= end:
            end = _find_block_end(text, text[line_start:line_end], line_end)
    if end:
        yield start, end


def _find_line_end(text: str, position: int) -> int:
    end = text.find("\n", position)
    return len(text) if end < 0 else end


def _find_block_end(text: str, line: str, end: int) -> int:
    """Return the end offset of the block opened by ``line``, or ``end`` if it opens none.

    An unterminated key or string extends to the end of the text.
    """
    if (header := _ARMOUR_HEADER_PATTERN.search(line)) and "END " not in line[
        header.end() :
    ]:
        return _ARMOUR_BODY_PATTERN.match(text, end).end()
    for quotes in _TRIPLE_QUOTES:
        if line.count(quotes) % 2:
            closing_offset = text.find(quotes, end)
            return (
                len(text)
                if closing_offset < 0
                else _find_line_end(text, closing_offset)
            )
    if line.rstrip().endswith(_CONTINUATION_SUFFIXES):
        base_indent = len(line) - len(line.lstrip())
        continues = True
        while next_line := _NEXT_LINE_PATTERN.match(text, end):
            indent, content = next_line.groups()
            if not (continues or len(indent) > base_indent or content.startswith("- ")):
                break
            end = next_line.end()
            continues = content.rstrip().endswith(
                "\\"
            ) or _BARE_TOKEN_PATTERN.fullmatch(content.rstrip())
    return end
